"""Tests comparing the generic operators with brute-force Python implementations."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql.functions import col, lit

from shelfline.operators.distinct import (
    preaggregate_ids,
    count_preaggregated_ids,
    count_distinct_ids,
)
from shelfline.operators.merge import upsert
from shelfline.operators.relational import get_latest_per_key
from shelfline.operators.temporal import compute_daily_totals, join_as_of
from shelfline.session import create_local_dataframe
from tests.comparing import assert_same_rows
from tests.rows import day


def test_latest_per_key_returns_whole_row_and_ranks_nulls_lowest(spark):
    rows = [
        ("a", 1, "x"),
        ("a", 2, None),
        ("a", None, "z"),
        (None, 1, "p"),
        (None, 1, "q"),
    ]
    df = create_local_dataframe(spark, rows, "k string, n int, v string")
    latest_df = get_latest_per_key(df, ["k"], ["n", "v"])
    assert_same_rows(latest_df, [("a", 2, None), (None, 1, "q")])


def test_upsert_matches_null_keys(spark):
    target_df = create_local_dataframe(
        spark, [("a", 1), ("b", 1), (None, 1)], "k string, v int"
    )
    updates_df = create_local_dataframe(
        spark, [("b", None), ("c", 2), (None, 2)], "k string, v int"
    )
    assert_same_rows(
        upsert(target_df, updates_df, ["k"]),
        [("a", 1), ("b", None), ("c", 2), (None, 2)],
    )


def test_duplicate_ids_are_counted_once_per_group(spark):
    rng = random.Random(1)
    ids = [*range(300), None]
    rows = [
        (rng.choice(ids), rng.randrange(6), rng.choice([True, False, None]))
        for _ in ids
    ]
    key_groups = {
        (rng.randrange(6), rng.choice(["a", "b", "c", None])) for _ in range(14)
    }
    seen_ids = defaultdict(set)
    flagged_ids = defaultdict(set)
    for row_id, key, flag in rows:
        for group in (
            group
            for join_key, group in key_groups
            if join_key == key and row_id is not None
        ):
            seen_ids[group].add(row_id)
            flagged_ids[group] |= {row_id} if flag else set()
    expected = [
        (group, len(seen_ids[group]), len(flagged_ids[group])) for group in seen_ids
    ]

    df = create_local_dataframe(spark, rows, "id int, key int, flag boolean")
    groups_df = create_local_dataframe(spark, key_groups, "key int, group string")
    count_filters = {"all": None, "flagged": col("flag")}
    preaggregated_df = preaggregate_ids(df, "id").join(groups_df, "key")
    assert_same_rows(
        count_distinct_ids(df.join(groups_df, "key"), ["group"], "id", count_filters),
        expected,
    )
    assert_same_rows(
        count_preaggregated_ids(preaggregated_df, ["group"], "id", count_filters),
        expected,
    )


def test_hot_key_ids_are_preaggregated_into_one_row(spark):
    df = spark.range(100_000).withColumn("key", lit("hot"))
    assert_same_rows(preaggregate_ids(df.union(df), "id"), [(None, "hot", 100_000)])


def test_as_of_join_selects_effective_version(spark):
    rng = random.Random(2)
    versions = {(rng.choice("ab"), day(rng.randrange(5, 30))): n for n in range(12)}
    rows = [
        (rng.choice(["a", "b", "c", None]), day(rng.randrange(35))) for _ in range(150)
    ]

    def get_effective_version(key, as_of):
        candidates = [
            (valid_from, n)
            for (k, valid_from), n in versions.items()
            if k == key and valid_from <= as_of
        ]
        return max(candidates, default=(None, None))

    events_df = create_local_dataframe(spark, rows, "k string, day date")
    version_rows = [(*key, n) for key, n in versions.items()]
    versions_df = create_local_dataframe(
        spark, version_rows, "k string, since date, n int"
    )
    joined_df = join_as_of(events_df, versions_df, ["k"], "day", "since")
    assert_same_rows(joined_df, [(*row, *get_effective_version(*row)) for row in rows])


def test_daily_totals_sum_intervals_covering_each_day(spark):
    rng = random.Random(3)
    days = [*map(day, range(40))]
    intervals = [
        (rng.choice("abcde"), rng.choice(days), rng.choice([None, *days]), 1, n)
        for n in range(25)
    ]
    active_values = defaultdict(list)
    for key, start, end, _, n in intervals:
        for as_of in days[10:31]:
            if start <= as_of and (end is None or as_of < end):
                active_values[key, as_of].append(n)

    df = create_local_dataframe(
        spark, intervals, "k string, valid_from date, valid_to date, spans int, n int"
    )
    totals_df = compute_daily_totals(
        df, ["k"], ["spans", "n"], (day(10), day(30)), "day"
    )
    assert_same_rows(
        totals_df,
        [(*group, len(values), sum(values)) for group, values in active_values.items()],
    )
