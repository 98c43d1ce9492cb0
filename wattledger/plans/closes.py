"""Build the close table of immutable published plant months, and its presentation view."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from wattledger.functions import alias_columns
from wattledger.functions.decimals import AMOUNT_TYPE, add, zero
from wattledger.operators.joins import skew_aware_join
from wattledger.plans.payout import split_payout
from wattledger.plans.settlement import RECOVERY_CLASS
from wattledger.plans.terms import PLANT_MONTH_KEY

CLOSE_KEY = ["gerador", "usina", "cod_distribuidora", "dt_mes_referencia"]

# Maps each published close table column to its source column in the payout report.
CLOSE_TO_REPORT_COLUMNS = {
    "gerador": "generator",
    "id_gerador": "generator_id",
    "usina": "plant",
    "id_usina": "plant_id",
    "cod_distribuidora": "utility",
    "dt_mes_referencia": "accrual_month",
    "dt_fechamento_competencia": "close_date",
    "dias_maturacao": "grace_days",
    "status_fechamento": "close_status",
    "qtd_instalacoes": "installations",
    "qtd_creditos_injetados_kwh": "injected",
    "qtd_creditos_faturados_kwh": "credits",
    "qtd_creditos_faturados_pagos_kwh": "credits_on_time",
    "qtd_minima_injecao_kwh": "eligible",
    "perc_desempenho_plataforma": "performance",
    "id_take_rate": "schedule_id",
    "perc_desempenho_min": "band_min",
    "perc_desempenho_max": "band_max",
    "perc_take_rate_aplicado": "rate",
    "vlr_cobranca_gerador_brl": "gross_issued",
    "vlr_liquidado_gerador_brl": "settled_on_time",
    "vlr_liquidado_gerador_apos_d60_brl": "settled_late",
    "vlr_saldo_nao_liquidado_d60_brl": "unsettled",
    "vlr_receita_bruta_gerador_brl": "revenue",
    "vlr_receita_multas_brl": "penalties",
    "vlr_repasse_pre_tusd_gerador_brl": "payout_before_fee",
    "dt_mes_desconto_tusd_gerador": "fee_month",
    "vlr_tusd_descontada_gerador_brl": "grid_fee",
    "vlr_repasse_gerador_brl": "generator_payout",
    "vlr_repasse_multas_plataforma_brl": "platform_penalties",
    "vlr_repasse_multas_gerador_brl": "generator_penalties",
    "vlr_repasse_plataforma_brl": "platform_share",
    "processado_em": "processed_at",
}


def to_close_rows(report: DataFrame, processed_at: dt.datetime) -> DataFrame:
    """Project payout report rows onto the close table schema."""
    enriched = report.withColumns(
        {"settled_on_time": col("revenue"), "processed_at": lit(processed_at)}
    )
    return enriched.select(*alias_columns(**CLOSE_TO_REPORT_COLUMNS))


def rename_to_report_columns(closes: DataFrame) -> DataFrame:
    """Rename the close table columns to their payout report names."""
    return closes.toDF(
        *[CLOSE_TO_REPORT_COLUMNS.get(name, name) for name in closes.columns]
    )


def is_frozen() -> Column:
    """Return whether a stored row is final. Rows with a null status come from an older report version and may be replaced."""
    return col("status_fechamento").isNotNull()


def filter_unpublished(existing: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the candidates whose key does not match an existing frozen row."""
    return candidates.join(
        existing.filter(is_frozen()).select(*CLOSE_KEY).distinct(),
        CLOSE_KEY,
        "left_anti",
    )


def merge_closes(existing: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the merged close table: all frozen rows unchanged, plus the candidates with a new key."""
    return existing.filter(is_frozen()).unionByName(
        filter_unpublished(existing, candidates)
    )


def add_row_origin(closes: DataFrame, existing: DataFrame) -> DataFrame:
    """Add an ``origin`` column that labels each row of a merged close table as ``stored`` or ``new``."""
    frozen_keys = (
        existing.filter(is_frozen())
        .select(*CLOSE_KEY)
        .distinct()
        .withColumn("origin", lit("stored"))
    )
    return skew_aware_join(closes, frozen_keys, CLOSE_KEY).fillna({"origin": "new"})


def build_presentation_sql(table_name: str) -> str:
    """Build a query over a close table that converts fractions to percentages and totals each party's payout."""

    def percent_sql(column, places):
        return f"CAST(round({column}, {places + 2}) * 100 AS decimal(38,{places})) AS {column}"

    def party_total_sql(party):
        # Add in thousandths: Spark then preserves all six decimal places, regardless of magnitude.
        thousandths = (
            f"vlr_repasse_{party}_brl * 1000 + vlr_repasse_multas_{party}_brl * 1000"
        )
        return f"CAST(concat({thousandths}, 'E-3') AS {AMOUNT_TYPE}) AS vlr_repasse_total_{party}_brl"

    return f"""
        SELECT id_gerador, gerador, id_usina, usina, dt_mes_referencia, dt_fechamento_competencia, status_fechamento,
               {percent_sql("perc_desempenho_plataforma", places=4)}, {percent_sql("perc_take_rate_aplicado", places=2)},
               vlr_cobranca_gerador_brl, vlr_receita_bruta_gerador_brl, vlr_liquidado_gerador_apos_d60_brl,
               vlr_saldo_nao_liquidado_d60_brl, vlr_receita_multas_brl,
               dt_mes_desconto_tusd_gerador, vlr_tusd_descontada_gerador_brl,
               {party_total_sql("gerador")}, {party_total_sql("plataforma")}
        FROM {table_name}
    """


def allocate_late_recoveries(ledger: DataFrame, closes: DataFrame) -> DataFrame:
    """Allocate payments received after the grace period using the rate frozen in their accrual month's close, if any."""
    first_rate = F.min(struct("processed_at", "rate"))["rate"].alias("rate")
    rates = rename_to_report_columns(closes).groupBy(*PLANT_MONTH_KEY).agg(first_rate)
    recoveries = ledger.filter(col("settlement_class") == RECOVERY_CLASS).withColumns(
        {
            "revenue": col("settled"),
            "penalties": add("interest", "fine"),
            "grid_fee": zero(),
        }
    )
    return split_payout(skew_aware_join(recoveries, rates, PLANT_MONTH_KEY)).select(
        *(*PLANT_MONTH_KEY, "cash_month"),
        when(col("rate").isNull(), "no_close").otherwise("payable").alias("status"),
        *(
            "billings",
            *alias_columns(recovered="revenue"),
            "penalties",
            "rate",
            *alias_columns(generator_share="payout_before_fee"),
        ),
        *("platform_share", "generator_penalties", "platform_penalties"),
        add("payout_before_fee", "generator_penalties").alias("generator_owed"),
    )
