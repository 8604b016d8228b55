"""Reference queries in plain DuckDB SQL, used to validate the Spark jobs independently.

Each file holds one SELECT, written for clarity rather than scale. A query can reference another by
file name and use the ``@macro(column)`` macros defined below.
"""

from __future__ import annotations

import re
from importlib.resources import files

_DAY_PATTERN = "[0-9]{1,2}"
_YEAR_PATTERN = "(?:[1-9][0-9]{3}|0[1-9][0-9]{2}|00[1-9][0-9]|000[1-9])"


def _build_parse_sql(pattern: str, conversion_sql: str) -> str:
    return f"CASE WHEN regexp_full_match($, '{pattern}') THEN {conversion_sql} END"


_MACROS = {
    "whole": _build_parse_sql(" *[+-]?[0-9]+ *", "try_cast(trim($) AS BIGINT)"),
    "decimal": _build_parse_sql(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *",
        "if(isfinite(try_cast(trim($) AS DOUBLE)), try_cast(trim($) AS DOUBLE), NULL)",
    ),
    "money": "try_cast(regexp_replace($, '[^0-9.]', '', 'g') AS DOUBLE)",
    "ymd": _build_parse_sql(
        f"{_YEAR_PATTERN}-{_DAY_PATTERN}-{_DAY_PATTERN}",
        "try_strptime($, '%Y-%m-%d')::DATE",
    ),
    "mdy": _build_parse_sql(
        f"{_DAY_PATTERN}/{_DAY_PATTERN}/{_YEAR_PATTERN}",
        "try_strptime($, '%m/%d/%Y')::DATE",
    ),
    "dmy": _build_parse_sql(
        f"{_DAY_PATTERN}/{_DAY_PATTERN}/{_YEAR_PATTERN}",
        "try_strptime($, '%d/%m/%Y')::DATE",
    ),
    "named_month": _build_parse_sql(
        f"{_DAY_PATTERN}-[A-Za-z]{{3}}-{_YEAR_PATTERN}",
        "try_strptime($, '%d-%b-%Y')::DATE",
    ),
    "moment": _build_parse_sql(
        f"{_YEAR_PATTERN}-{_DAY_PATTERN}-{_DAY_PATTERN} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}",
        "try_strptime($, '%Y-%m-%d %H:%M:%S')",
    ),
    "line_number": "try_cast(regexp_extract($, 'DEL-([0-9]+)', 1) AS BIGINT)",
}

# Evaluates a query as if the landed files had been appended to the raw tables.
_AFTER_LANDING_SQL = """(
WITH raw_orders AS (FROM all_orders), raw_deliveries AS (FROM all_deliveries),
    raw_inventory AS (FROM all_inventory), raw_products AS (FROM all_products),
    raw_stores AS (FROM all_stores)
SELECT * FROM ($)
)"""


def _expand_macro(call: re.Match) -> str:
    macro_name, argument = call.groups()
    if macro_name == "after_landing":
        return _AFTER_LANDING_SQL.replace("$", build_statement(argument))
    return _MACROS[macro_name].replace("$", argument)


def _collect_dependencies(name: str, queries: dict[str, str]) -> None:
    """Recursively add a query and its dependencies to ``queries``, dependencies first."""
    sql_file = files(__name__) / f"{name}.sql"
    if name in queries or not sql_file.is_file():
        return
    sql = sql_file.read_text(encoding="utf-8")
    tables = re.findall(
        r"(?:FROM|JOIN) (\w+)", sql.replace("@after_landing", _AFTER_LANDING_SQL)
    )
    for table in tables:
        _collect_dependencies(table, queries)
    queries[name] = re.sub(r"@(\w+)\((\w+)\)", _expand_macro, sql)


def build_statement(name: str) -> str:
    """Build a job's self-contained SQL query over the input tables, with dependencies as CTEs."""
    queries: dict[str, str] = {}
    _collect_dependencies(name, queries)
    if not queries:
        raise KeyError(name)
    ctes = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in queries.items())
    return f"WITH {ctes}\nSELECT * FROM {name}"
