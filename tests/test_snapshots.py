"""Tests for snapshot ingestion, using generated SQLite files and a sequential reference reader for the sample data."""

import hashlib
import shutil
import sqlite3
from collections import Counter
from contextlib import closing

import pytest

from tests.support import (
    ScenarioBuilder,
    append_input_file,
    row_multiset,
    index_by,
    read_input_rows,
    run_reference_sql,
)
from wattledger.queries import closes
from wattledger.sources.entities import ENTITIES

LOOSELY_TYPED_SLIPS_SQL = """
    CREATE TABLE finance_boletos (source TEXT, our_number INTEGER, conciliado boolean, tarifa_bancaria DECIMAL(10,2),
                                  comprovante BLOB, conferido_em DATETIME, lote BIGINT, peso DOUBLE PRECISION, anexo);
    INSERT INTO finance_boletos VALUES
        (' a\t', 9223372036854775807, ' Yes ', 39.90, x'00ff', 20250506, -12.75, 9e999, 1),
        ('', NULL, 0, 2, 'não', '2025-05-06', 7, NULL, x'41'),
        (NULL, NULL, 2, NULL, NULL, NULL, NULL, NULL, NULL);
    CREATE VIEW unpaid AS SELECT source FROM finance_boletos;
"""
TYPE_MISMATCH_SQL = """
    CREATE TABLE finance_boletos (lote BIGINT, conciliado BOOLEAN);
    INSERT INTO finance_boletos VALUES ('n/d', 'maybe'), (1e30, ''), (3, 'N');
"""


def build_sqlite_database(script, tables=8):
    with closing(sqlite3.connect(":memory:")) as connection:
        connection.executescript(script)
        for i in range(tables - 1):
            connection.execute(
                f"CREATE TABLE other{i} (id INTEGER PRIMARY KEY AUTOINCREMENT)"
            )
        return connection.serialize()


def digest(content):
    return hashlib.sha256(content).hexdigest()


def test_payout_is_independent_of_column_types_in_other_snapshots(spark, tmp_path):
    declared_types = ("INTEGER", "REAL", "NUMERIC", "TEXT")
    for sql_type in declared_types:
        scenario = ScenarioBuilder()
        scenario.band(0.0, 10.0, 0.25)
        scenario.plant(sql_type, row_state="valid", _snapshot_sha256="valid")
        scenario.billed_customer(
            sql_type, sql_type, amount=10**7, billing_paid_total=10**7
        )
        scenario.billing("unbilled", amount="n/d" if sql_type == "TEXT" else None)
        with closing(
            sqlite3.connect(tmp_path / f"{sql_type}.db")
        ) as connection, connection:
            for table, rows in (
                (entity.raw_name, scenario.tables[entity.raw_name])
                for entity in ENTITIES
            ):
                columns = (
                    [name for name in rows[0] if name != "_ingested_at"]
                    if rows
                    else ["source"]
                )
                column_defs = ", ".join(
                    f"{name} {sql_type}" if name == "amount" else name
                    for name in columns
                )
                connection.execute(f"CREATE TABLE {table} ({column_defs})")
                connection.executemany(
                    f"INSERT INTO {table} VALUES (:{', :'.join(columns)})", rows
                )

    payouts_df = closes.snapshots_to_payouts(
        spark, f"{tmp_path}/*.db", tmp_path / "out", from_files=True
    )
    assert row_multiset(payouts_df, "plant", "revenue", "generator_payout") == {
        (name, 80, 60): 1 for name in declared_types
    }
    (findings_path,) = (tmp_path / "out/findings/unconverted_values").iterdir()
    assert row_multiset(spark.read.parquet(str(findings_path))) == {
        ("finance_billings", "amount", 1): 1
    }


def try_read_tables(content):
    """Return the rows of each table in a SQLite snapshot, or None if it is unreadable or fails validation."""
    with closing(sqlite3.connect(":memory:")) as connection:
        try:
            connection.deserialize(content or b"empty")
            if connection.execute("PRAGMA integrity_check").fetchone() != ("ok",):
                return None
        except sqlite3.DatabaseError:
            return None
        tables = {}
        for name, object_type in connection.execute(
            "SELECT name, type FROM sqlite_master"
        ).fetchall():
            if object_type == "table" and not name.startswith("sqlite_"):
                types = {
                    row[1]: row[2]
                    for row in connection.execute(f'PRAGMA table_info("{name}")')
                }
                rows = connection.execute(f'SELECT * FROM "{name}"')
                tables[name] = [dict(zip(types, row, strict=True)) for row in rows]
                if not all(map(is_usable_name, (name, *types))):
                    return None
                if any(
                    is_text_type_mismatch(value, types[column])
                    for row in tables[name]
                    for column, value in row.items()
                ):
                    return None
        return tables if len(tables) == 8 else None


def is_usable_name(name):
    return name.isascii() and name.isidentifier() and name.lower() != "_ingested_at"


def is_text_type_mismatch(value, declared_type):
    if not isinstance(value, str):
        return False
    if declared_type == "BOOLEAN":
        return value.strip().lower() not in "1 true t yes y 0 false f no n".split()
    return declared_type.startswith(("INTEGER", "BIGINT", "REAL", "DOUBLE", "DECIMAL"))


def test_end_to_end_payouts_match_reference_report(spark, sample, tmp_path):
    downloads = sorted(
        read_input_rows(sample, "snapshot_files"),
        key=lambda row: row["fetched_at"],
        reverse=True,
    )
    raw_tables = {entity.raw_name: [] for entity in ENTITIES}
    for content, fetched_at in {
        row["content"]: row["fetched_at"] for row in downloads
    }.items():
        for table, rows in (try_read_tables(content) or {}).items():
            raw_tables.get(table, []).extend(
                row | {"_ingested_at": fetched_at} for row in rows
            )
    for table, rows in raw_tables.items():
        append_input_file(tmp_path / "plain", table, rows)

    payouts_df = closes.snapshots_to_payouts(spark, sample, tmp_path / "out")
    expected = row_multiset(
        run_reference_sql("payout_report", tmp_path / "plain"), *payouts_df.columns
    )
    assert row_multiset(payouts_df) == expected != Counter()
