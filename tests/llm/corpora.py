"""Helpers for building small test corpora. All texts, addresses and numbers in these tests are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfline.session import create_local_dataframe

SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "sha", "vé", "on", "dri", "ßa", "pe", "zu"]
COMMON_WORDS = ["the", "of", "and", "to", "in"]
# Column names that the operators use internally.
CLASHING_NAMES = (
    """digest identity row size start block key count score kept turn times rows
    number site line lines spans failures label node shard ids good""".split()
)

Row = tuple[int | None, str | None, str | None]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(seed: int, num_words: int = 120) -> str:
    """Generate deterministic synthetic text with a few sentences per line."""
    rng, parts = random.Random(seed), []
    for _ in range(num_words):
        random_word = "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        parts.append(rng.choice(COMMON_WORDS) if rng.random() < 0.25 else random_word)
        parts += rng.choices([" ", ", ", ". ", ".\n"], [20, 1, 1, 1])
    return "".join(parts[:-1]) + "."


def replace_words(text: str, num_edits: int, seed: int, variety: int = 10**6) -> str:
    """Replace ``num_edits`` random words with tokens from a vocabulary of size ``variety``."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(variety)}"
    return " ".join(words)


def make_document_rows(texts: Sequence[str | None]) -> list[Row]:
    return [(doc_id, text, f"site{doc_id % 4}") for doc_id, text in enumerate(texts)]


def make_edge_case_rows() -> list[Row]:
    """Return rows with nulls, empty and very long texts, unusual characters, and duplicate IDs and rows."""
    return [
        (9001, None, None),
        (9002, "", "site0"),
        (9003, " \n\t\r\n\x0b\x0c ", ""),
        (None, generate_prose(9004), "site1"),
        (None, None, None),
        (9005, generate_prose(9005), None),
        (9005, generate_prose(9005), None),
        (9005, generate_prose(9006), "site2"),
        (-(2**63), generate_prose(9004), "Ünï"),
        (2**62, "one", "site3"),
        (9007, "ΟΔΟΣ İ é ́x 漢字。🙂 x y \x00 \x1f z\u0085 it's <|endoftext|>", "🙂"),
        (9008, generate_prose(9008, 90_000), "site0"),
        (9009, "x" * 70_000, "site1"),
        (9010, "ab " * 30_000 + "x" * 99, "site1"),
    ]


def table(spark: SparkSession, rows: Sequence[Row]) -> DataFrame:
    """Create a multi-partition documents DataFrame with extra columns to expose name collisions."""
    docs = create_local_dataframe(
        spark, rows, "doc_id long, text string, source string"
    )
    return docs.withColumns(dict.fromkeys([*CLASHING_NAMES, "odd.name"], lit("extra")))


def collect_multiset(rows: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, rows.select(*columns or "*").collect()))
