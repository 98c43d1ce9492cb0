"""Helpers for comparing results and building small input directories. All scenario data is synthetic."""

import datetime as dt
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from wattledger.queries import sql
from wattledger.sources.raw import INPUT_SCHEMAS


def day(text):
    return dt.date.fromisoformat(text)


def parse_datetime(text):
    return dt.datetime.fromisoformat(text)


def to_records(result):
    """Convert a DataFrame or Arrow table to a list of dicts, with timestamps as naive UTC datetimes."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return [
        {
            name: (
                value.replace(tzinfo=None) if isinstance(value, dt.datetime) else value
            )
            for name, value in row.items()
        }
        for row in table.to_pylist()
    ]


def row_multiset(result, *columns):
    """Return the rows as a multiset of tuples, optionally projected to the given columns."""
    rows = result if isinstance(result, list) else to_records(result)
    return Counter(tuple(row[name] for name in columns or row) for row in rows)


def index_by(key, result):
    """Index the rows by a key column, asserting that the key is unique."""
    rows = to_records(result)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def get_fields(row, names):
    return tuple(row[name] for name in names.split())


def read_input_rows(input_dir, table):
    return to_records(pq.read_table(f"{input_dir}/{table}.parquet"))


def run_reference_sql(name, input_dir):
    """Run the named SQL statement in DuckDB over an input directory and return an Arrow table."""
    with duckdb.connect() as conn:
        for table in INPUT_SCHEMAS:
            path = Path(input_dir) / f"{table}.parquet"
            if path.exists():
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        return conn.sql(sql.build_statement(name)).to_arrow_table()


def append_input_file(input_dir, table, rows):
    """Append the rows to an input table as a new Parquet part file."""
    table_dir = Path(input_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(INPUT_SCHEMAS[table]))
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    )
    return str(input_dir)


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class ScenarioBuilder:
    """Builds consistent raw rows for January 2025. Keyword arguments override individual source columns."""

    LOADED = parse_datetime("2025-02-01")

    def __init__(self):
        self.tables = {name: [] for name in INPUT_SCHEMAS}

    def add(self, table, **row):
        self.tables[table].append({"_ingested_at": self.LOADED} | row)

    def plant(self, name, **overrides):
        row = {
            "gerador": "Gen7",
            "usina": name,
            "disco": "grid",
            "mes_referencia": "2025-01-01",
        }
        energy = {
            "creditos_injetados_k_wh": 1000,
            "geracao_prevista_no_contrato_k_wh": 2000.0,
        }
        self.add("energy_farms", **row | energy | overrides)

    def band(self, low, high, rate, **overrides):
        row = {"id_tr": "T1", "gerador": "Gen7", "disco": "GRID"}
        row |= {"data_inicio": "2024-01-01", "data_final": "2025-12-31"}
        bounds = {"desempenho_min": low, "desempenho_max": high, "tr_percentual": rate}
        self.add("energy_generator_take_rates", **row | bounds | overrides)

    def customer(self, name, plant, credits=100, month="2025-01-01", **overrides):
        row = {
            "numero_instalacao": name,
            "mes_referencia": month,
            "usina": plant,
            "gerador": "Gen7",
            "disco": "Grid",
        }
        self.add(
            "energy_clients",
            **row
            | {"creditos_faturados_k_wh": credits, "gmv_gerador_brl": 80.0}
            | overrides,
        )

    def charge(
        self, charge_id, installation, billing_id, month="2025-01-01", **overrides
    ):
        row = {
            "source": f"charge#{charge_id}",
            "charge_id": charge_id,
            "billing_id": billing_id,
            "place_id": "home",
        }
        row |= {"disco_consumer_unit_id": installation, "reference_month": month}
        row |= {"amount": 10_000, "status": "paid", "payment_date": "2025-02-10"}
        self.add("finance_charges", **row | overrides)
        self.edge(billing_id, f"charge#{charge_id}")

    def billing(self, billing_id, **overrides):
        row = {
            "source": f"billing#{billing_id}",
            "billing_id": billing_id,
            "place_id": "home",
            "status": "paid",
        }
        row |= {
            "create_at": "2025-02-01 08:00:00",
            "due_date": "2025-02-10",
            "billing_payment_date": "2025-02-10",
        }
        self.add(
            "finance_billings",
            **row | {"amount": 10_000, "billing_paid_total": 10_000} | overrides,
        )

    def billed_customer(
        self, name, plant, credits=100, month="2025-01-01", **billing_overrides
    ):
        self.customer(name, plant, credits, month)
        self.charge(name, name, name, month)
        self.billing(name, **billing_overrides)

    def slip(self, slip_id, billing_id, **overrides):
        row = {
            "source": f"boleto#{slip_id}",
            "bank_slip_id": slip_id,
            "place_id": "home",
            "status": "cancelled",
        }
        self.add("finance_boletos", **row | overrides)
        if billing_id:
            self.edge(billing_id, f"boleto#{slip_id}")

    def transfer(self, pix_id, billing_id, **overrides):
        row = {
            "source": f"pix#{pix_id}",
            "pix_id": pix_id,
            "billing_id": billing_id,
            "place_id": "home",
        }
        self.add("finance_pixs", **row | {"status": "cancelled"} | overrides)
        self.edge(billing_id, f"pix#{pix_id}")

    def edge(self, billing_id, target):
        self.add("finance_relations", source=f"billing#{billing_id}", target=target)

    def write(self, input_dir):
        """Write the rows added since the last call as one new file per table."""
        for table, rows in self.tables.items():
            append_input_file(input_dir, table, rows)
            rows.clear()
        return str(input_dir)
