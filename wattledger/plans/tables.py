"""Definitions of the tables derived from the source entities."""

from dataclasses import replace

from wattledger.plans.closes import CLOSE_KEY
from wattledger.plans.instruments import split_nodes
from wattledger.plans.performance import (
    PENALTY_PARTS,
    RATIOS,
    ROLLUP_AMOUNTS,
    ROLLUP_COUNTS,
)
from wattledger.plans.settlement import LEDGER_KEY
from wattledger.plans.terms import CUSTOMER_MONTH_KEY, PLANT_KEY, PLANT_MONTH_KEY
from wattledger.schemas import DATE, DECIMAL, BOOLEAN, LONG, TEXT, TIME, schema
from wattledger.sinks.tables import MONTHLY, TableSpec
from wattledger.sources.entities import EDGES, PAYMENT_AMOUNTS
from wattledger.sources.raw import CLOSE_SCHEMA

_PLANT_MONTH_FIELDS = ((TEXT, "generator plant utility"), (DATE, "accrual_month"))

PARSED_EDGES = replace(
    EDGES.table,
    schema=schema(
        (TEXT, "source source_type source_id target target_type target_id"),
        (TIME, "create_at ingestion_time _ingested_at"),
    ),
    cluster_by=("target_type", "source_id"),
    varied=("source", "source_id", "target", "target_id"),
    finish=split_nodes,
)

INSTRUMENT_KEY = ("instrument_type", "instrument_id")
INSTRUMENTS = TableSpec(
    name="payment_instruments",
    schema=schema(
        (TEXT, "instrument_type instrument_id source billing_id place_id status"),
        (TIME, "create_at"),
        (DATE, "due_date payment_date"),
        (DECIMAL, " ".join(["amount", *PAYMENT_AMOUNTS])),
        (TEXT, "receiver_id receiver_type"),
        (TIME, "ingestion_time _ingested_at"),
    ),
    required=(*INSTRUMENT_KEY, "source", "billing_id", "place_id"),
    partition_by="due_date",
    cluster_by=("billing_id", "instrument_type", "status"),
    varied=("instrument_id", "source", "billing_id", "place_id"),
)

# Columns shared by bank slips and instant payments, excluding their identifiers and billing ID.
INSTRUMENT_DETAILS = INSTRUMENTS.schema.names[
    INSTRUMENTS.schema.names.index("place_id") :
]

# Lineage columns stored alongside the settlement figures to trace each row back to its sources.
SETTLEMENT_LINEAGE_SCHEMA = schema(
    (TEXT, "place_id charge_status billing_status"),
    (TIME, "charge_created_at billing_created_at"),
    (DATE, "due_date original_due_date"),
    (DECIMAL, "official_gross credits_received"),
    (LONG, "instruments"),
    (BOOLEAN, "not_paid_on_time multi_paid out_of_range"),
)

SETTLEMENT = TableSpec(
    name="customer_settlement",
    schema=schema(
        (TEXT, "installation"),
        (DATE, "accrual_month"),
        (TEXT, "generator plant utility charge_id billing_id"),
        (DATE, "due_on deadline paid_on cash_month"),
        (LONG, "days_to_pay"),
        (TEXT, "bucket"),
        (BOOLEAN, "issued paid on_time late"),
        (
            DECIMAL,
            "gross charge_amount billing_amount paid_total interest fine principal",
        ),
        (
            DECIMAL,
            "settled settled_on_time settled_late credits credits_paid credits_on_time",
        ),
        (LONG, "slips pixs paid_instruments"),
        (TIME, "ingested_at"),
        *[(field.dataType, field.name) for field in SETTLEMENT_LINEAGE_SCHEMA],
    ),
    required=tuple(CUSTOMER_MONTH_KEY),
    partition_by="accrual_month",
    period=MONTHLY,
    cluster_by=(*PLANT_KEY, "billing_status"),
    bulky=True,
    varied=("installation", "charge_id", "billing_id", "place_id"),
    rejected_if="out_of_range",
)

# Settlement rows underlying the cash ledger's rejected rows. Each has a null required column, so all are quarantined.
UNBOOKED_RECEIPTS = TableSpec(
    "unbooked_receipts", SETTLEMENT.schema, required=tuple(PLANT_KEY)
)

CASH_LEDGER = TableSpec(
    name="cash_ledger",
    schema=schema(
        *_PLANT_MONTH_FIELDS,
        (DATE, "cash_month"),
        (TEXT, "settlement_class"),
        (LONG, "billings installations"),
        (DECIMAL, "credits_paid billing_amount principal settled interest fine"),
        (TIME, "ingested_at"),
    ),
    required=(*LEDGER_KEY, "settled"),
    partition_by="cash_month",
    period=MONTHLY,
    cluster_by=tuple(PLANT_MONTH_KEY),
)

PERFORMANCE = TableSpec(
    name="plant_performance",
    schema=schema(
        *_PLANT_MONTH_FIELDS,
        (LONG, " ".join(ROLLUP_COUNTS)),
        (DECIMAL, "injected contracted generated eligible"),
        (DECIMAL, " ".join([*ROLLUP_AMOUNTS, *PENALTY_PARTS, *RATIOS])),
        (
            DECIMAL,
            "fee_incurred grid_fee property_rent equipment_rent maintenance_cost",
        ),
        (DATE, "fee_month close_date"),
        (BOOLEAN, "closed has_customers has_billings out_of_range"),
        (TIME, "ingested_at"),
    ),
    required=tuple(PLANT_MONTH_KEY),
    partition_by="accrual_month",
    period=MONTHLY,
    cluster_by=tuple(PLANT_KEY),
    rejected_if="out_of_range",
)

WITHHELD = TableSpec(
    name="withheld_plant_months",
    schema=schema(
        *_PLANT_MONTH_FIELDS,
        (DECIMAL, "performance"),
        (BOOLEAN, "closed"),
        (LONG, "bands"),
        (BOOLEAN, "out_of_range"),
    ),
)

CLOSES = TableSpec(
    name="closes",
    schema=CLOSE_SCHEMA,
    required=(
        *CLOSE_KEY,
        "id_take_rate",
        "perc_desempenho_min",
        "perc_desempenho_max",
        "perc_take_rate_aplicado",
        "processado_em",
    ),
    partition_by="dt_mes_referencia",
    period=MONTHLY,
    cluster_by=("gerador", "usina", "cod_distribuidora"),
)

# Closes that a run prepared but discarded because a concurrent run published the same plant months first.
DISCARDED_CLOSES = replace(CLOSES, name="discarded_closes")
