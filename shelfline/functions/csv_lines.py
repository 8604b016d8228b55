"""Column expressions for parsing the paths and lines of landed CSV files.

Spark's CSV parser silently repairs malformed quoting, skips blank lines and drops some control
characters, so it can neither preserve raw values nor report which lines are malformed. Lines are
therefore read as text and split here.

All regex repetitions are possessive, so matching takes linear time on lines of any length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    substring,
    substring_index,
    when,
)

from shelfline.feeds import FEEDS

DATE_FOLDER_PATTERN = "(?!0000)[0-9]{4}/[0-9]{2}/[0-9]{2}"

_FEED_NAME_PATTERN = "|".join(feed.name for feed in FEEDS)
_LANDING_PATH_PATTERN = rf"^(?:{_FEED_NAME_PATTERN})/{DATE_FOLDER_PATTERN}/[^/]+\.csv\z"
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'


def parse_path_date(path: Column) -> Column:
    """Parse a path's leading YYYY/MM/DD, returning null if the date is invalid."""
    return replace(substring(path, 1, 10), lit("/"), lit("-")).try_cast("date")


def folder_date(file_path: Column) -> Column:
    """Parse the date in FEED/YYYY/MM/DD/NAME.csv. Other paths return null and are not loaded."""
    relative_path = substring_index(file_path, "/", -4)
    return when(file_path.rlike(_LANDING_PATH_PATTERN), parse_path_date(relative_path))


def extract_feed_name(file_path: Column) -> Column:
    """Extract the feed name from a landed file's top-level folder."""
    return substring_index(file_path, "/", 1)


def parse_path_metadata(file_path: Column) -> dict[str, Column]:
    """Derive the ``feed`` and ``ingest_date`` columns from a landed file's path."""
    return {"feed": extract_feed_name(file_path), "ingest_date": folder_date(file_path)}


def has_valid_quoting(line: Column) -> Column:
    """Check that every double quote encloses a whole field or is escaped (doubled) within one."""
    return ~line.contains('"') | line.rlike(
        rf"^(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"
    )


def split_fields(line: Column) -> Column:
    """Split a validly quoted line into fields, preserving their quotes."""
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),")
    )
    return when(line.contains('"'), quoted_fields).otherwise(split(line, ","))


def field_value(field: Column) -> Column:
    """Unquote and unescape a field, returning null if it is empty."""
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def strip_bom(line: Column) -> Column:
    """Remove a leading byte order mark, if present."""
    return when(line.startswith("\N{BYTE ORDER MARK}"), substr(line, lit(2))).otherwise(
        line
    )
