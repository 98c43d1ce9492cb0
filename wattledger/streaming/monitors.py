"""Streaming aggregations for daily cash totals, edge ingestion metrics and bursts of reissued transfers."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    lag,
    lit,
    pmod,
    unix_micros,
    when,
)

from wattledger.functions import is_true, alias_columns
from wattledger.functions.decimals import add, zero_if_null
from wattledger.functions.text import node_type
from wattledger.operators.sets import union_all
from wattledger.plans.settlement import classify_payment_aging
from wattledger.plans.terms import GRACE_DAYS
from wattledger.plans.vocabulary import get_column_mapping
from wattledger.schemas import DATE, DECIMAL, LONG, TEXT, schema
from wattledger.sinks.upserts import UpsertTable
from wattledger.sources.entities import BILLINGS
from wattledger.streaming.runner import run_available_batches, deduplicate_stream
from wattledger.streaming.winners import stream_version_changes

SLOW_DELAY_THRESHOLD = dt.timedelta(hours=1)
BURST_GAP = dt.timedelta(hours=24)

_MICROSECOND = dt.timedelta(microseconds=1)
_CASH_KEY = ["paid_on", "receiver"]
_CASH_SCHEMA = schema(
    (DATE, "paid_on"),
    (TEXT, "receiver"),
    (LONG, "billings late_count"),
    (DECIMAL, "paid_total principal penalties late_principal"),
)
_CASH_MEASURES = [name for name in _CASH_SCHEMA.names if name not in _CASH_KEY]


def track_daily_cash(
    raw_billings: DataFrame, output_dir: str, grace_days: int = GRACE_DAYS
) -> DataFrame:
    """Maintain cash totals per day and receiver. An updated billing retracts its previous version's contribution.

    The previous version comes from the state store, so each micro-batch reads only its own rows and the totals.
    """
    deltas_df = _build_cash_deltas(
        stream_version_changes(BILLINGS, raw_billings), grace_days
    )
    totals_table = UpsertTable(
        raw_billings.sparkSession,
        f"{output_dir}/current/daily_cash",
        _CASH_SCHEMA,
        _CASH_KEY,
    )

    def upsert_totals(batch_df, batch_id):
        updated_df = (
            union_all(
                [
                    batch_df.withColumn("touched", lit(True)),
                    totals_table.read(before=batch_id),
                ]
            )
            .groupBy(*_CASH_KEY)
            .agg(
                *[F.sum(name).alias(name) for name in _CASH_MEASURES],
                bool_or("touched").alias("touched"),
            )
        )
        totals_table.upsert(updated_df.filter(col("touched")), batch_id)

    run_available_batches(deltas_df, output_dir, "daily_cash", upsert_totals)
    return totals_table.read().filter(col("billings") > 0)


def track_edge_arrivals(
    edges: DataFrame,
    output_dir: str,
    slow_threshold: dt.timedelta = SLOW_DELAY_THRESHOLD,
) -> DataFrame:
    """Maintain row counts, distinct counts and ingestion delays of cleaned edges, per creation date and target type."""
    key_cols = ["created_on", "target_type"]
    arrivals_df = edges.dropna(subset=["source", "target", "create_at"]).select(
        *alias_columns(
            created_on=col("create_at").cast("date"), target_type=node_type("target")
        ),
        *alias_columns(
            source="source",
            target="target",
            delay=unix_micros("ingestion_time") - unix_micros("create_at"),
        ),
    )
    # Streaming does not support exact distinct counts, so add each edge's first occurrence as a separate flagged row.
    distinct_edges_df = deduplicate_stream(arrivals_df.drop("delay")).withColumn(
        "first_sighting", lit(True)
    )
    metrics_df = (
        union_all([arrivals_df, distinct_edges_df])
        .groupBy(*key_cols)
        .agg(
            *alias_columns(
                arrivals=count_if(col("first_sighting").isNull()),
                edges=count("first_sighting"),
                early=count_if(col("delay") < 0),
                slow=count_if(col("delay") > slow_threshold // _MICROSECOND),
                max_delay_micros=F.max("delay"),
            )
        )
    )
    table = UpsertTable(
        edges.sparkSession,
        f"{output_dir}/current/edge_arrivals",
        metrics_df.schema,
        key_cols,
    )
    run_available_batches(metrics_df, output_dir, "edge_arrivals", table.upsert)
    return table.read()


def track_reissue_bursts(
    transfers: DataFrame, output_dir: str, gap: dt.timedelta = BURST_GAP
) -> DataFrame:
    """Find bursts of two or more cleaned transfers for the same billing, each issued within ``gap`` of the previous one.

    A session window would need a watermark and send all transfers of a heavily skewed billing to one task. Instead, the
    stream counts transfers per billing in fixed time buckets of length ``gap``, so transfers in the same bucket always
    belong to the same burst. Buckets are sessionized on read, so a late transfer that bridges two bursts only needs to
    upsert one bucket.
    """
    gap_micros = gap // _MICROSECOND
    created_micros = unix_micros("create_at")
    buckets_df = (
        deduplicate_stream(
            transfers.select("billing_id", "pix_id", "create_at").dropna()
        )
        .groupBy(
            "billing_id",
            (created_micros - pmod(created_micros, lit(gap_micros))).alias("slot"),
        )
        .agg(
            *alias_columns(
                first_created=F.min("create_at"),
                last_created=F.max("create_at"),
                issues=count("*"),
            )
        )
    )
    table = UpsertTable(
        buckets_df.sparkSession,
        f"{output_dir}/current/issue_slots",
        buckets_df.schema,
        ["billing_id", "slot"],
    )
    run_available_batches(buckets_df, output_dir, "issue_slots", table.upsert)

    billing_window = Window.partitionBy("billing_id").orderBy("slot")
    micros_since_previous = unix_micros("first_created") - unix_micros(
        lag("last_created").over(billing_window)
    )
    return (
        table.read()
        .withColumn("starts_burst", ~is_true(micros_since_previous <= gap_micros))
        .withColumn("burst", count_if("starts_burst").over(billing_window))
        .groupBy("billing_id", "burst")
        .agg(
            *alias_columns(
                first_created=F.min("first_created"),
                last_created=F.max("last_created"),
                issues=F.sum("issues"),
            )
        )
        .filter(col("issues") > 1)
        .drop("burst")
    )


def _build_cash_deltas(changes_df: DataFrame, grace_days: int) -> DataFrame:
    """Return signed cash deltas for paid, valid billing versions: positive when added, negative when superseded."""
    billings_df = changes_df.filter(BILLINGS.table.is_complete()).select(
        *alias_columns(**get_column_mapping(BILLINGS)), "sign"
    )
    aging_df = classify_payment_aging(
        billings_df,
        grace_days,
        alias_columns(receiver="billing_receiver_id", sign="sign"),
    )
    measures = {
        "billings": lit(1).cast("bigint"),
        "late_count": col("late").cast("bigint"),
        "paid_total": zero_if_null("paid_total"),
        "principal": zero_if_null("principal"),
        "penalties": add(zero_if_null("interest"), zero_if_null("fine")),
        "late_principal": zero_if_null(when(col("late"), col("principal"))),
    }
    signed_measures = {
        name: when(col("sign") > 0, value).otherwise(-value)
        for name, value in measures.items()
    }
    return aging_df.dropna(subset="paid_on").select(
        *_CASH_KEY, *alias_columns(**signed_measures)
    )
