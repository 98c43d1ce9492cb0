"""Reference implementations of the queries in plain DuckDB SQL over the input tables.

Each file contains one ``SELECT`` and is named after its result. It may reference the input tables and any other file by
name. The statements favour clear correctness over performance: they join at row level where the Spark jobs
pre-aggregate. Shared scalar expressions are written as ``@name(arguments)`` and expanded from ``MACROS``.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]+"
_DATE_PATTERN = r"\d{4}-\d\d?-\d\d?"
_TIME_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"

# The ``dated_`` statements return a table as of each date in ``run_dates``. Only these queries need historical dates.
_POINT_IN_TIME_QUERIES = (
    *("upsert_billings", "check_ledger_rollup", "close_drift"),
    *("stream_monthly_close", "incremental_close_run", "publish_overlapping_closes"),
)

# DuckDB divides decimals as doubles, so products and ratios use integers scaled by 10^9.
MACROS = {
    "text": f"nullif(regexp_replace($1, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g'), '')",
    "date": f"try_cast(regexp_extract(@text($1), '^{_DATE_PATTERN}$') AS DATE)",
    "time": (
        f"(try_cast(regexp_extract(@text($1), '^({_DATE_PATTERN}[T ]{_TIME_PATTERN}|{_DATE_PATTERN}$)(Z| UTC|[+-]\\d\\d:\\d\\d)?$', 1)"
        " AS TIMESTAMP) - coalesce(try_cast(regexp_extract(@text($1), '[+-]\\d\\d:\\d\\d$').ltrim('+') AS INTERVAL),"
        " INTERVAL 0 SECOND))"
    ),
    "utc": "make_timestamp(epoch_us($1))",
    "number": "try_cast(CAST($1 AS VARCHAR) AS DECIMAL(38,9))",
    "cents": "CAST(CAST($1 AS DECIMAL(19,0)) * 0.01 AS DECIMAL(38,9))",
    "billionths": "CAST(CAST($1 AS DECIMAL(38,9)) * 1000000000 AS HUGEINT)",
    "rounded": (
        "CAST(CAST(sign($1) * sign($2) * ((2 * abs($1) + abs($2)) // (2 * abs(nullif($2, 0)))) AS DECIMAL(28,0))"
        " * 0.000000001 AS DECIMAL(38,9))"
    ),
    "ratio": "@rounded(@billionths($1) * 1000000000, @billionths($2))",
    "product": "@rounded(@billionths($1) * @billionths($2), 1000000000)",
    "float_ratio": "(CAST(@billionths($1) AS DOUBLE) / CAST(nullif(@billionths($2), 0) AS DOUBLE))",
    "total": "CAST(coalesce(sum($1), 0) AS DECIMAL(38,9))",
    "count": "count(*) FILTER (WHERE $1)",
    "two_place_mean": "round(@rounded(@billionths(sum($1)), count($1) * 10000000) * 10000000, 2)",
    "cells": (
        "* FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM $1)"
        " UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))"
    ),
    "month": "CAST(date_trunc('month', $1) AS DATE)",
}


def has_statement(name: str) -> bool:
    """Return whether a SQL file with this name exists."""
    return (_SQL_DIR / f"{name}.sql").exists()


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for a query, including its dependencies as common table expressions."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name):
        if cte_name not in ctes:
            sql = (_SQL_DIR / f"{cte_name}.sql").read_text(encoding="utf-8")
            for dependency in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
                if has_statement(dependency):
                    add_cte(dependency)
            ctes[cte_name] = _expand_macros(sql)

    add_cte(name)
    if "run_dates" in ctes and name not in _POINT_IN_TIME_QUERIES:
        ctes["run_dates"] = (
            f"SELECT * FROM ({ctes['run_dates']}) WHERE NOT isfinite(as_of)"
        )
    definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _expand_macros(sql: str) -> str:
    """Expand macro calls from right to left, so that nested calls are expanded before the enclosing call."""
    while (start := sql.rfind("@")) >= 0:
        open_paren = sql.index("(", start)
        arguments, depth, end = [""], 0, open_paren + 1
        while depth or sql[end] != ")":
            depth += {"(": 1, ")": -1}.get(sql[end], 0)
            if sql[end] == "," and not depth:
                arguments.append("")
            else:
                arguments[-1] += sql[end]
            end += 1
        body = MACROS[sql[start + 1 : open_paren]]
        for position, argument in enumerate(arguments, 1):
            body = body.replace(f"${position}", argument.strip())
        sql = sql[:start] + body + sql[end + 1 :]
    return sql
