"""Readers for raw inputs. Each table is a file or folder named ``<table>.parquet`` with a fixed schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wattledger.schemas import BINARY, DATE, DECIMAL, LONG, TEXT, TIME, schema
from wattledger.session import configure
from wattledger.sinks.files import escape_glob
from wattledger.sources.entities import ENTITIES

CLOSE_SCHEMA = schema(
    (TEXT, "gerador"),
    (LONG, "id_gerador"),
    (TEXT, "usina"),
    (LONG, "id_usina"),
    (TEXT, "cod_distribuidora"),
    (DATE, "dt_mes_referencia dt_fechamento_competencia"),
    (LONG, "dias_maturacao"),
    (TEXT, "status_fechamento"),
    (LONG, "qtd_instalacoes"),
    (
        DECIMAL,
        "qtd_creditos_injetados_kwh qtd_creditos_faturados_kwh qtd_creditos_faturados_pagos_kwh",
    ),
    (DECIMAL, "qtd_minima_injecao_kwh perc_desempenho_plataforma"),
    (TEXT, "id_take_rate"),
    (DECIMAL, "perc_desempenho_min perc_desempenho_max perc_take_rate_aplicado"),
    (
        DECIMAL,
        "vlr_cobranca_gerador_brl vlr_liquidado_gerador_brl vlr_liquidado_gerador_apos_d60_brl",
    ),
    (
        DECIMAL,
        "vlr_saldo_nao_liquidado_d60_brl vlr_receita_bruta_gerador_brl vlr_receita_multas_brl",
    ),
    (DECIMAL, "vlr_repasse_pre_tusd_gerador_brl"),
    (DATE, "dt_mes_desconto_tusd_gerador"),
    (DECIMAL, "vlr_tusd_descontada_gerador_brl vlr_repasse_gerador_brl"),
    (
        DECIMAL,
        "vlr_repasse_multas_plataforma_brl vlr_repasse_multas_gerador_brl vlr_repasse_plataforma_brl",
    ),
    (TIME, "processado_em"),
)

DOWNLOAD_TABLES = ("snapshot_files", "retyped_snapshots")
DOWNLOAD_SCHEMA = schema(
    (LONG, "download_id"),
    (TEXT, "file_name"),
    (TIME, "fetched_at"),
    (BINARY, "content"),
)

INPUT_SCHEMAS: dict[str, StructType] = {
    entity.raw_name: entity.raw_schema for entity in ENTITIES
} | {
    "stored_closes": CLOSE_SCHEMA,
    **dict.fromkeys(DOWNLOAD_TABLES, DOWNLOAD_SCHEMA),
    "slip_export_lines": schema(
        (LONG, "export_id line_no exported_rows"), (TEXT, "line")
    ),
}


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return (
        configure(spark)
        .read.schema(INPUT_SCHEMAS[table])
        .parquet(f"{data_dir}/{table}.parquet")
    )


def discover_raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the eight raw tables for profiling, inferring each schema from its files."""
    reader = configure(spark).read
    return {
        entity.raw_name: reader.parquet(f"{data_dir}/{entity.raw_name}.parquet")
        for entity in ENTITIES
    }


def stream_input(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read one input table as a file stream that picks up new files as they arrive."""
    reader = configure(spark).readStream.schema(INPUT_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source rejects a literal path to a single file, but accepts a glob matching either a file or a folder.
    return reader.parquet(f"{escape_glob(str(data_dir))}/{{{table}}}.parquet")
