from __future__ import annotations

from collections import Counter

import duckdb
from pyspark.sql.functions import hll_sketch_estimate

from shelfline.llm import boilerplate
from shelfline.llm.boilerplate import merge_sketches, remove_boilerplate, sketch_lines
from tests.llm.corpora import (
    collect_multiset,
    make_edge_case_rows,
    generate_prose,
    table,
)


def test_threshold_counts_distinct_sites_not_occurrences(spark):
    rows = [
        (1, "menu\n\nours\nours\n menu\r", "a"),
        (2, "ours\nmenu", "a"),
        (3, "menu", None),
    ]
    rows += [(4, "\nmenu\nours", "b")]
    assert collect_multiset(
        remove_boilerplate(table(spark, rows), min_sites=3)
    ) == Counter(
        [
            (1, 5, 2, "\nours\nours"),
            (2, 2, 1, "ours"),
            (3, 1, 1, ""),
            (4, 3, 1, "\nours"),
        ]
    )


def test_remove_boilerplate_matches_reference_sql(spark):
    footers = [f"on {site_count} sites" for site_count in range(1, 31)]
    rows = [
        (n, "\n".join([generate_prose(n, 30), *footers[n % 30 :]]), f"s{n % 30}")
        for n in range(90)
    ]
    docs = table(spark, [*rows, *make_edge_case_rows()])
    connection = duckdb.connect()
    connection.register("documents", docs.select("doc_id", "text", "source").toArrow())
    expected = connection.sql(boilerplate.REMOVE_BOILERPLATE_SQL).fetchall()
    assert collect_multiset(remove_boilerplate(docs)) == Counter(expected)


def test_threshold_is_exact_despite_merged_sketch_estimation_error(spark):
    site_counts = [*range(2990, 3010), 100, 4000]
    rows = [
        (n, "\n".join(f"on {k}" for k in site_counts if n < k), f"s{n}")
        for n in range(4000)
    ]
    docs = table(spark, rows)
    sketches = merge_sketches(
        *(sketch_lines(docs.filter(f"doc_id % 2 = {n}")) for n in (0, 1))
    )
    estimates = [
        row[0] for row in sketches.select(hll_sketch_estimate("sketch")).collect()
    ]
    assert sorted(estimates) != sorted(site_counts)
    first_doc = (
        remove_boilerplate(docs, min_sites=3000, sketches=sketches)
        .filter("doc_id = 0")
        .first()
    )
    assert first_doc.text == "\n".join(f"on {k}" for k in site_counts if k < 3000)


def test_remove_boilerplate_handles_empty_input(spark):
    assert remove_boilerplate(table(spark, [])).collect() == []
