"""Data profiling queries for the raw tables: columns, dates, keys and joins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, count, lit

from wattledger.functions import alias_columns
from wattledger.functions.text import has_node_type
from wattledger.operators.joins import skew_aware_join
from wattledger.operators.sets import union_with_label, union_all
from wattledger.plans.books import Books
from wattledger.plans.controls import repeated_keys
from wattledger.plans.terms import CUSTOMER_MONTH_KEY, PLANT_MONTH_KEY
from wattledger.profiling import columns, keys
from wattledger.profiling.graph import BACKEND_IDENTIFIERS
from wattledger.sources import entities
from wattledger.sources.raw import discover_raw_tables, read_input

CANDIDATE_KEYS = {
    "energy_clients": [["numero_instalacao"], ["numero_instalacao", "mes_referencia"]],
    "energy_farms": [["usina"], ["usina", "mes_referencia"]],
    "energy_generator_take_rates": [["id_tr"], ["id_tr", "desempenho_min"]],
    "finance_billings": [["source"], ["billing_id"], ["place_id"]],
    "finance_charges": [
        ["charge_id"],
        ["billing_id"],
        ["disco_consumer_unit_id", "reference_month"],
    ],
    "finance_boletos": [["bank_slip_id"], ["our_number"]],
    "finance_pixs": [["pix_id"], ["tx_id"], ["billing_id"]],
    "finance_relations": [["source"], ["target"], ["source", "target"]],
}
# The join keys most likely to be skewed.
SKEW_PRONE_COLUMNS = {
    "energy_clients": "gerador",
    "finance_charges": "subscriber_id",
    "finance_boletos": "place_id",
    "finance_relations": "source",
}
# For each entity, the amount column to sum and the dimensions to segment it by.
SEGMENTS = {
    entities.CUSTOMER_MONTHS: (
        "gross",
        ("accrual_month", "utility", "etapa", "status"),
    ),
    entities.CHARGES: (
        "amount",
        ("accrual_month", "status", "product", "type", "subscriber_type"),
    ),
    entities.BANK_SLIPS: ("amount", ("status", "receiver_type", "receiver_id")),
    entities.INSTANT_PAYMENTS: ("amount", ("status", "receiver_type", "receiver_id")),
}


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column in the raw files, including its null and blank counts."""
    tables = discover_raw_tables(spark, data_dir)
    return union_with_label(
        {name: columns.describe_columns(table) for name, table in tables.items()},
        "table_name",
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of every raw column to identify candidate keys and constant columns."""
    tables = discover_raw_tables(spark, data_dir)
    return union_with_label(
        {name: columns.estimate_cardinality(table) for name, table in tables.items()},
        "table_name",
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: join key values that account for over 1% of a table's rows."""
    heavy_hitters = {
        name: columns.find_heavy_hitters(read_input(spark, data_dir, name), column)
        for name, column in SKEW_PRONE_COLUMNS.items()
    }
    return union_with_label(heavy_hitters, "table_name")


def profile_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the range and parseability of every date column stored as a string in the raw tables."""
    date_profiles = {
        entity.raw_name: columns.describe_dates(
            entity, read_input(spark, data_dir, entity.raw_name)
        )
        for entity in entities.ENTITIES
    }
    return union_with_label(date_profiles, "table_name")


def required_value_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, before loading, which required columns have missing values and how many keys would be rejected."""
    books = Books.read(spark, data_dir)
    missing_counts = {
        entity.raw_name: columns.count_missing_required_values(
            entity, books.versions(entity)
        )
        for entity in entities.ENTITIES
    }
    return union_with_label(missing_counts, "table_name")


def population_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each table's raw rows by outcome: missing key, superseded, rejected or trusted."""
    books = Books.read(spark, data_dir)
    counts = {
        entity.raw_name: columns.count_row_outcomes(entity, books.versions(entity))
        for entity in entities.ENTITIES
    }
    return union_with_label(counts, "table_name")


def profile_source_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customer months, charges, bank slips and Pix payments by month, status, product and receiver."""
    books = Books.read(spark, data_dir)
    segment_profiles = {}
    for entity, (amount_col, dimensions) in SEGMENTS.items():
        measures = alias_columns(
            row_count=count("*"),
            null_amounts=count("*") - count(amount_col),
            amount=F.sum(amount_col),
        )
        trusted_df = books.trusted(entity, amount_col, *dimensions)
        segment_profiles[entity.raw_name] = columns.aggregate_by_segment(
            trusted_df, {name: name for name in dimensions}, measures
        )
    return union_with_label(segment_profiles, "table_name")


def profile_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the raw tables' candidate keys for uniqueness using exact distinct and duplicate counts."""
    key_profiles = {
        name: keys.profile_candidate_keys(read_input(spark, data_dir, name), candidates)
        for name, candidates in CANDIDATE_KEYS.items()
    }
    return union_with_label(key_profiles, "table_name")


def duplicate_source_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw table's duplicate keys after cleaning, with composite keys pipe-delimited."""
    books = Books.read(spark, data_dir)
    duplicates = {
        entity.raw_name: repeated_keys(
            books.versions(entity).dropna(subset=list(entity.key)), entity.key
        ).select(concat_ws("|", *entity.key).alias("key_value"), "row_count")
        for entity in entities.ENTITIES
    }
    return union_with_label(duplicates, "table_name")


def duplicate_customer_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate customer months, distinguishing exact duplicates from corrections and conflicts."""
    entity = entities.CUSTOMER_MONTHS
    return keys.find_duplicate_keys(
        entity, Books.read(spark, data_dir).versions(entity)
    )


def profile_id_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that raw node IDs, billing IDs and transaction IDs match the columns they are derived from."""
    expected_billing_id = concat("billing_plan_id", lit("#"), "reference_month")
    extra_rules = {
        "charge": {"billing_id": col("billing_id") == expected_billing_id},
        "pix": {"tx_id": col("tx_id") == col("pix_id")},
    }
    rule_counts = []
    for node_type, entity in entities.NODE_ENTITIES.items():
        expected_node_id = concat(
            lit(f"{node_type}#"), col(entity.key[0]).cast("string")
        )
        rules = {
            f"{node_type}_node": col("source") == expected_node_id
        } | extra_rules.get(node_type, {})
        output_cols = ("rule", "row_count", "matching", "differing", "undecided")
        rule_counts.append(
            columns.count_rule_outcomes(
                read_input(spark, data_dir, entity.raw_name), rules, output_cols
            )
        )
    return union_all(rule_counts)


def identifier_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether installations map one-to-one to backend identifiers, and backend plant IDs to plants."""
    books = Books.read(spark, data_dir)
    charges_df = books.trusted(
        entities.CHARGES, *CUSTOMER_MONTH_KEY, "billing_id", *BACKEND_IDENTIFIERS
    )
    billings_df = books.trusted(
        entities.BILLINGS, "billing_id", "billing_energy_farm_id"
    )
    customers_df = books.trusted(
        entities.CUSTOMER_MONTHS, *CUSTOMER_MONTH_KEY, "plant"
    ).withColumnRenamed("plant", "usina")
    joined_df = skew_aware_join(
        skew_aware_join(charges_df, billings_df, ["billing_id"], "inner"),
        customers_df,
        CUSTOMER_MONTH_KEY,
        "inner",
    )
    installation_col = "disco_consumer_unit_id"
    return keys.check_functional_dependencies(
        charges_df.withColumnRenamed("installation", installation_col),
        installation_col,
        BACKEND_IDENTIFIERS,
    ).unionByName(
        keys.check_functional_dependencies(
            joined_df, "billing_energy_farm_id", ["usina"]
        )
    )


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trusted rows with zero, one or multiple matches in each settlement join."""
    books = Books.read(spark, data_dir)
    tables = {
        "customer": books.trusted(
            entities.CUSTOMER_MONTHS, "installation", *PLANT_MONTH_KEY
        ),
        "plant": books.trusted(entities.PLANT_MONTHS, *PLANT_MONTH_KEY),
        "charge": books.trusted(entities.CHARGES, *CUSTOMER_MONTH_KEY, "billing_id"),
        "billing": books.trusted(entities.BILLINGS, "billing_id"),
        "pix": books.trusted(entities.INSTANT_PAYMENTS, "billing_id"),
    }
    joins = [
        ("customer", "plant", PLANT_MONTH_KEY),
        ("plant", "customer", PLANT_MONTH_KEY),
        ("customer", "charge", CUSTOMER_MONTH_KEY),
        ("charge", "customer", CUSTOMER_MONTH_KEY),
        ("charge", "billing", ["billing_id"]),
        ("billing", "pix", ["billing_id"]),
    ]
    histograms = {
        f"{left}_{right}": keys.build_match_histogram(
            tables[left].select(*join_keys), tables[right].select(*join_keys)
        )
        for left, right, join_keys in joins
    }
    return union_with_label(histograms, "join_name")


def join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact output row counts of joins between raw tables without running the joins."""

    def read_raw_columns(entity, *column_names):
        return read_input(spark, data_dir, entity.raw_name).select(*column_names)

    def read_edge_sources(target_type):
        return (
            read_raw_columns(entities.EDGES, "source", "target")
            .filter(has_node_type("target", target_type))
            .drop("target")
        )

    joins = {
        "customer_charge": (
            read_raw_columns(
                entities.CUSTOMER_MONTHS, "numero_instalacao", "mes_referencia"
            ),
            read_raw_columns(
                entities.CHARGES, "disco_consumer_unit_id", "reference_month"
            ),
        ),
        "charge_billing": (
            read_raw_columns(entities.CHARGES, "billing_id"),
            read_raw_columns(entities.BILLINGS, "billing_id"),
        ),
        "billing_edge": (
            read_raw_columns(entities.BILLINGS, "source"),
            read_raw_columns(entities.EDGES, "source"),
        ),
        "slip_pix": (
            read_raw_columns(entities.BANK_SLIPS, "place_id"),
            read_raw_columns(entities.INSTANT_PAYMENTS, "place_id"),
        ),
        "slip_edge_pix_edge": (read_edge_sources("boleto"), read_edge_sources("pix")),
    }
    return union_with_label(
        {name: keys.predict_join_size(*sides) for name, sides in joins.items()},
        "join_name",
    )
