"""Tests for parsing malformed and inconsistently formatted text."""

from __future__ import annotations

import csv
from datetime import date, datetime
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, transform, when

from shelfline.functions import csv_lines, dispatch, pack_size, parsing
from shelfline.session import create_local_dataframe

# Synthetic inputs, many deliberately malformed, mapped to each parser's expected output.
CASES = {
    parsing.whole_number: {"7": 7, " +007 ": 7, "-9223372036854775808": -(2**63)}
    | dict.fromkeys(
        ["9223372036854775808", "18.0", "1,200", "1e3", "\t5", "5\n", "٣", "", None]
    ),
    parsing.decimal_number: {"2.5": 2.5, " -.5 ": -0.5, "5.": 5.0, "+1E-2": 0.01}
    | dict.fromkeys(
        ["NaN", "Infinity", "1e999", "1d", "0x1p3", "₱5", "1,5", ".", "", None]
    ),
    parsing.money_amount: {
        "₱2,040.15": 2040.15,
        "PHP 12": 12.0,
        "-5.00": 5.0,
        "64,75": 6475.0,
    }
    | dict.fromkeys(["1.2.3", "free", ".", "", None]),
    parsing.stock_count: {"17": 17, "wala": 0, "-3": -3}
    | dict.fromkeys(["null", "N/A", "WALA", "wala ", "31.0", None]),
    parsing.iso_date: {"2024-2-29": date(2024, 2, 29), "1582-10-10": date(1582, 10, 10)}
    | dict.fromkeys(
        ["2026-2-29", "2026-01", "2026-01-05 ", "2026-01-05T0", "26-1-5", None]
    ),
    parsing.iso_timestamp: {"2026-3-8 02:30:00": datetime(2026, 3, 8, 2, 30)}
    | dict.fromkeys(["2026-03-08", "2026-03-08 24:00:00", "2026-03-08 23:59:60", None])
    | dict.fromkeys(
        ["2026-03-08T02:30:00", "2026-03-08 2:30:00", "2026-03-08 02:30:00Z"]
    ),
    parsing.mixed_date: dict.fromkeys(
        ["2026-1-25", "25-jAN-2026", "1/25/2026"], date(2026, 1, 25)
    )
    | dict.fromkeys(
        ["05/05/2026", "31-Apr-2026", "5-Sept-2026", "5-Xyz-2026", "1/25/26", None]
    ),
    pack_size.pack_quantity: {
        "Oil 1.25l": 1.25,
        "Cups 300ml (80pcs)": 80.0,
        "Tea 5 KG bag": 5.0,
    }
    | dict.fromkeys(["Pear Each", "Cups 12oz", "2 gross", "5g5", None]),
    pack_size.pack_unit: {
        "Oil 1.25l": "L",
        "Cups 16oz (50pcs)": "pcs",
        "3 ML": "ml",
        "Each": None,
    },
    csv_lines.folder_date: {"orders/2026/03/24/orders-1.csv": date(2026, 3, 24)}
    | dict.fromkeys(
        ["orders/2026/02/30/a.csv", "orders/2026/3/4/a.csv", "other/2026/03/24/a.csv"]
    ),
}


def parse_texts(spark, texts, parse_expr) -> dict:
    df = create_local_dataframe(spark, [[text] for text in texts], "text string")
    return dict(df.select("text", parse_expr).collect())


@pytest.mark.parametrize("reader", CASES, ids=lambda reader: reader.__name__)
@pytest.mark.parametrize(
    ("ansi", "zone"), [(True, "UTC"), (False, "America/Los_Angeles")]
)
def test_parsing_is_independent_of_ansi_mode_and_time_zone(spark, reader, ansi, zone):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    session.conf.set("spark.sql.session.timeZone", zone)
    assert parse_texts(session, CASES[reader], reader(col("text"))) == CASES[reader]


def test_slash_date_is_parsed_only_if_unambiguous(spark):
    def parse_candidate_dates(text: str) -> list[date]:
        dates = []
        for date_format in ("%m/%d/%Y", "%d/%m/%Y"):
            try:
                dates.append(datetime.strptime(text, date_format).date())
            except ValueError:
                continue
        return dates

    parts = [*map(str, range(33)), "00", "01", "09"]
    candidates = {
        text: parse_candidate_dates(text)
        for text in map("/".join, product(parts, parts, ["2024"]))
    }
    text_col = col("text")
    assert parse_texts(spark, candidates, parsing.mixed_date(text_col)) == {
        text: dates[0] if len(dates) == 1 else None
        for text, dates in candidates.items()
    }
    assert parse_texts(spark, candidates, parsing.is_ambiguous_date(text_col)) == {
        text: len(dates) == 2 for text, dates in candidates.items()
    }


def test_line_number_is_extracted_from_first_prefix_followed_by_digits(spark):
    expected = {
        "DEL-137-0052": 137,
        "x DEL-DEL-007": 7,
        "del-5": None,
        "DEL-" + "9" * 20: None,
    }
    assert parse_texts(spark, expected, dispatch.line_number("text")) == expected


def test_field_splitting_matches_csv_reader_for_valid_quoting(spark):
    lines = [
        "".join(chars)
        for length in range(1, 7)
        for chars in product('a,"', repeat=length)
    ]
    text_col = col("text")
    fields = transform(csv_lines.split_fields(text_col), csv_lines.field_value)
    parsed = parse_texts(
        spark, lines, when(csv_lines.has_valid_quoting(text_col), fields)
    )

    assert [parsed[line] for line in ['"a', 'a"', '"a"a', 'a,"""']] == [None] * 4
    assert parsed['"a,"""'] == ['a,"']
    for line, actual in parsed.items():
        if actual is not None:
            assert actual == [
                field or None for field in next(csv.reader([line], strict=True))
            ]


def test_long_quoted_field_is_not_truncated(spark):
    line = '"' + 'a"",' * 200_000 + '"'
    text_col = col("text")
    field = csv_lines.field_value(csv_lines.split_fields(text_col)[0])
    length = when(csv_lines.has_valid_quoting(text_col), F.length(field))
    assert parse_texts(spark, [line], length)[line] == 600_000
