"""Remove boilerplate lines shared by many sites, such as cookie notices and licence footers.

Raw line frequency is a poor signal because a single site can repeat its own text many times, so
lines are classified by their distinct site count. A HyperLogLog sketch per line estimates this
count in bounded memory. Exact counts are computed only for estimates close to the threshold.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    posexplode,
    sequence,
    size,
    split,
    transform,
    xxhash64,
)

from shelfline.llm.corpus import documents, identity
from shelfline.operators.relational import look_up
from shelfline.session import materialize

# Sketches have 2**SKETCH_BITS registers.
SKETCH_BITS = 12
# Estimates within five standard errors of the threshold fall back to an exact count.
SKETCH_ERROR_MARGIN = 5 * 1.04 / math.sqrt(2**SKETCH_BITS)
WHITESPACE = " \t\x0b\x0c\r"

# DuckDB SQL equivalent of ``remove_boilerplate`` on the ``documents`` table.
REMOVE_BOILERPLATE_SQL = """
WITH split AS (
    SELECT row_number() OVER () AS row, doc_id, source,
           string_split(coalesce(text, ''), chr(10)) AS lines
    FROM documents
), lines AS MATERIALIZED (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM (
        SELECT row, doc_id, source, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
        FROM split
    )
), shared AS (
    SELECT content, true AS removed
    FROM (SELECT DISTINCT content, source FROM lines WHERE content <> '')
    GROUP BY content HAVING count(*) >= 10
)
SELECT doc_id, count(*) AS n_lines, count(removed) AS n_removed,
       coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (removed IS NULL), '') AS text
FROM lines LEFT JOIN shared USING (content)
GROUP BY row, doc_id
"""


def _explode_lines(docs: DataFrame, site_col: str) -> DataFrame:
    """Return the document key, ``site``, index (``place``) and hash of each non-blank line."""
    df = documents(docs, xxhash64(site_col).alias("site")).select(
        identity(), "site", "text"
    )
    lines = posexplode(split("text", "\n")).alias("place", "line")
    df = df.select("identity", "site", lines)
    content = btrim("line", lit(WHITESPACE))
    return df.filter(content != "").withColumn("line", xxhash64(content))


def sketch_lines(docs: DataFrame, site_col: str = "source") -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the sites for each ``line`` hash.

    Each task shuffles only one sketch per line, even for hot keys.
    """
    sketch = hll_sketch_agg("site", SKETCH_BITS).alias("sketch")
    return _explode_lines(docs, site_col).groupBy("line").agg(sketch)


def merge_sketches(*sketches: DataFrame) -> DataFrame:
    """Merge per-line sketches from several parts of a corpus, such as separate crawls."""
    merged = hll_union_agg("sketch").alias("sketch")
    return reduce(DataFrame.unionByName, sketches).groupBy("line").agg(merged)


def _find_boilerplate_lines(
    lines: DataFrame, sketches: DataFrame, min_sites: int
) -> DataFrame:
    margin = SKETCH_ERROR_MARGIN * min_sites + 1
    estimates = sketches.select("line", hll_sketch_estimate("sketch").alias("sites"))
    estimates = materialize(estimates.filter(col("sites") >= min_sites - margin))
    above_margin = col("sites") >= min_sites + margin
    borderline_df = look_up(lines, estimates.filter(~above_margin), "line", "semi")
    exact_df = borderline_df.groupBy("line").agg(count_distinct("site").alias("sites"))
    result = estimates.filter(above_margin).unionByName(
        exact_df.filter(col("sites") >= min_sites)
    )
    return materialize(result.select("line"))


def remove_boilerplate(
    docs: DataFrame,
    site_col: str = "source",
    min_sites: int = 10,
    sketches: DataFrame | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_removed`` and the cleaned ``text`` for each row.

    A line is boilerplate, regardless of position, if it occurs under at least ``min_sites``
    distinct values of ``site_col``; null counts as one value. Lines are trimmed for comparison,
    and blank lines are preserved. An empty text counts as one blank line. Duplicate rows do not
    increase the site count and are all returned. Pass precomputed ``sketches`` of the same
    documents to skip the first pass.
    """
    lines = _explode_lines(docs, site_col)
    sketches = sketch_lines(docs, site_col) if sketches is None else sketches
    boilerplate_df = lines.join(
        _find_boilerplate_lines(lines, sketches, min_sites), "line", "semi"
    )
    positions_df = boilerplate_df.groupBy("identity").agg(
        collect_set("place").alias("removed")
    )

    df = (
        documents(docs)
        .select(identity(), "text")
        .join(positions_df, "identity", "left")
    )
    removed_indices = coalesce("removed", array().cast("array<int>")).alias("removed")
    df = df.select(
        "identity.doc_id", split("text", "\n").alias("lines"), removed_indices
    )
    kept_indices = array_except(sequence(lit(0), size("lines") - 1), "removed")
    return df.select(
        "doc_id",
        size("lines").cast("long").alias("n_lines"),
        size("removed").cast("long").alias("n_removed"),
        array_join(transform(kept_indices, lambda i: get("lines", i)), "\n").alias(
            "text"
        ),
    )
