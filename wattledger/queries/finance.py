"""Data profiling for the finance records and their graph, and late payment risk scoring."""

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wattledger.models import late_payment
from wattledger.operators.sets import union_with_label
from wattledger.plans.books import Books
from wattledger.plans.settlement import classify_payment_aging
from wattledger.plans.terms import CUSTOMER_MONTH_KEY, DEFAULT_RUN_DATE
from wattledger.plans.vocabulary import get_column_mapping
from wattledger.profiling import finance, graph
from wattledger.session import materialize
from wattledger.sources import entities

DEFAULT_SCORING_START = dt.date(2025, 4, 1)

_AMOUNT_COLUMNS = (
    "amount",
    "amount_without_discounts",
    "temporary_discount_amount",
    *entities.PAYMENT_AMOUNTS,
)


def profile_billing_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile billings by status, receiver, reschedule count and the month encoded in their ID."""
    return finance.summarize_billing_segments(
        Books.read(spark, data_dir).trusted(entities.BILLINGS)
    )


def monthly_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each month's installations, plants and generators, and the installations that were charged."""
    books = Books.read(spark, data_dir)
    customers = books.trusted(
        entities.CUSTOMER_MONTHS, "accrual_month", "plant", "generator"
    )
    return finance.monthly_portfolio(
        customers, books.trusted(entities.CHARGES, *CUSTOMER_MONTH_KEY, "status")
    )


def payment_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the charges, bank slips and instant payments with a missing payment date or totals, by status."""
    payment_columns = (
        "status",
        "payment_date",
        "expected_total",
        "paid_total",
        "cancelled_at",
    )
    records = _read_records_by_type(
        Books.read(spark, data_dir),
        (*entities.INSTRUMENT_TYPES, "charge"),
        *payment_columns
    )
    return union_with_label(
        {
            node_type: finance.payment_completeness(df)
            for node_type, df in records.items()
        },
        "entity",
    )


def profile_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range, mean and total of the amounts in each finance table, by status and overall."""
    records = _read_records_by_type(
        Books.read(spark, data_dir), entities.NODE_ENTITIES, "status", "amount"
    )
    return union_with_label(
        {node_type: finance.summarize_amounts(df) for node_type, df in records.items()},
        "entity",
    )


def amount_identity_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the finance records whose amounts do not reconcile to the cent."""
    records = _read_records_by_type(
        Books.read(spark, data_dir), entities.NODE_ENTITIES, *_AMOUNT_COLUMNS
    )
    violations = {
        node_type: finance.find_amount_violations(
            df,
            entities.NODE_ENTITIES[node_type].key[0],
            finance.build_amount_rules(node_type),
        )
        for node_type, df in records.items()
    }
    return union_with_label(violations, "entity")


def payment_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare payment timeliness between bank slips and instant payments."""
    records = _read_records_by_type(
        Books.read(spark, data_dir),
        entities.INSTRUMENT_TYPES,
        "due_date",
        "payment_date",
    )
    return finance.summarize_punctuality(union_with_label(records, "instrument_type"))


def linked_record_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure consistency across linked charges, billings, customers and instruments."""
    books = Books.read(spark, data_dir)
    common_columns = ("amount", "status", "place_id")
    return finance.compare_linked_records(
        books.trusted(
            entities.CHARGES,
            *CUSTOMER_MONTH_KEY,
            "billing_id",
            "payment_date",
            *common_columns
        ),
        books.receivables,
        books.trusted(entities.CUSTOMER_MONTHS, *CUSTOMER_MONTH_KEY, "official_gross"),
        books.instruments(*common_columns, "paid_total", "paid_interest", "paid_fine"),
    )


def approx_payment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of payment delay and billing amount per due month."""
    return finance.estimate_payment_quantiles(
        classify_payment_aging(Books.read(spark, data_dir).receivables)
    )


def late_payment_risk(
    spark: SparkSession,
    data_dir: str,
    start: dt.date = DEFAULT_SCORING_START,
    run_date: dt.date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Score billings due on or after ``start`` and before ``run_date``, training only on those due before ``start``."""
    aging_df = classify_payment_aging(
        Books.read(spark, data_dir).receivables, keep=["place_id"]
    )
    labelled_df = late_payment.label_overdue(
        aging_df, last_due=run_date - dt.timedelta(days=1)
    )
    is_training = col("due_on") < lit(start)
    scored_df = late_payment.predict_risk(
        labelled_df.filter(is_training), labelled_df.filter(~is_training)
    )
    return scored_df.select("billing_id", "overdue", "risk")


def edge_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count edges and their endpoint nodes by edge type."""
    return graph.edge_census(Books.read(spark, data_dir).edges)


def edge_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """List invalid prefixes, dangling edges, orphan records and edges that conflict with a record's billing ID."""
    books = Books.read(spark, data_dir)
    targets = _read_records_by_type(
        books, graph.TARGET_NODE_TYPES, "source", "billing_id"
    )
    return graph.find_broken_links(
        materialize(books.edges, "edges"),
        books.trusted(entities.BILLINGS, "source"),
        targets,
    )


def billing_degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count billings by their number of linked charges, bank slips and instant payments."""
    return graph.compute_degree_distribution(Books.read(spark, data_dir).edges)


def instrument_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count billings by status and by their combination of paid, pending and cancelled instruments."""
    books = Books.read(spark, data_dir)
    instruments = union_with_label(
        _read_records_by_type(books, entities.INSTRUMENT_TYPES, "source", "status"),
        "instrument_type",
    )
    return graph.summarize_instrument_statuses(
        books.trusted(entities.BILLINGS, "source", "status"), books.edges, instruments
    )


def finance_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the finance graph so that linked billings can be reconciled together."""
    # Duplicate edges do not affect connected components, so skip deduplication.
    edges = (
        Books.read(spark, data_dir)
        .versions(entities.EDGES)
        .select("source", "target")
        .dropna()
    )
    return graph.find_graph_components(materialize(edges, "edges"))


def installation_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster installations that share backend identifiers, directly or transitively."""
    charges = Books.read(spark, data_dir).trusted(
        entities.CHARGES, "installation", *graph.BACKEND_IDENTIFIERS
    )
    return graph.find_identity_clusters(charges)


def _read_records_by_type(
    books: Books, node_types: Iterable[str], *columns: str
) -> dict[str, DataFrame]:
    """Return the trusted records of each node type, selecting its key and whichever requested columns it has."""
    records = {}
    for node_type in node_types:
        entity = entities.NODE_ENTITIES[node_type]
        available_columns = [
            name
            for name in get_column_mapping(entity)
            if name in (*entity.key, *columns)
        ]
        records[node_type] = books.trusted(entity, *available_columns)
    return records
