"""Tests for deduplication, quarantine, atomic publishing and incremental merges."""

import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, expr, input_file_name

from tests.support import (
    ScenarioBuilder,
    append_input_file,
    row_multiset,
    index_by,
    read_input_rows,
    parse_datetime,
    get_fields,
    to_records,
    run_reference_sql,
)
from wattledger.errors import DataQualityError
from wattledger.jobs.loads import (
    get_entity_table,
    load_entity,
    merge_increment,
    get_trusted_table,
)
from wattledger.plans import tables
from wattledger.queries import loads, settlement
from wattledger.schemas import DATE, LONG, schema
from wattledger.sinks.editions import Edition
from wattledger.sinks.tables import DAILY, MONTHLY, Table, TableSpec
from wattledger.sources.entities import BILLINGS
from wattledger.sources.raw import read_input

NUMBERS_SPEC = TableSpec(
    "numbers",
    schema((LONG, "id"), (DATE, "day")),
    ("id",),
    partition_by="day",
    cluster_by=("id",),
)


def create_numbers_df(spark, count):
    return spark.range(count).withColumn("day", expr("DATE '2025-01-30' + int(id)"))


@pytest.fixture
def versions(tmp_path):
    scenario = ScenarioBuilder()
    scenario.billing("load", status="old", ingestion_time="2025-06-01")
    scenario.billing(
        " load\xa0", status="new", _ingested_at=parse_datetime("2025-03-01")
    )
    scenario.billing("time", status="z", ingestion_time="junk")
    scenario.billing("time", status="a", ingestion_time="2025-01-01")
    for amount in (None, 900, 1000, 1000):
        scenario.billing("tie", amount=amount)
    scenario.billing("rejected")
    scenario.billing(
        "rejected", place_id=" ", _ingested_at=parse_datetime("2025-03-01")
    )
    scenario.billing("", amount=1)
    scenario.billing(None, amount=2)
    return scenario.write(tmp_path / "in")


def test_deduplicates_by_load_time_then_source_time_then_values_and_quarantines_invalid_rows(
    spark, versions, tmp_path
):
    billings_by_id = index_by(
        "billing_id", loads.load_billings(spark, versions, tmp_path / "out")
    )
    assert {
        key: get_fields(row, "status amount") for key, row in billings_by_id.items()
    } == {
        "load": ("new", 100),
        "time": ("a", 100),
        "tie": ("paid", 10),
    }
    quarantine_df = get_entity_table(
        Edition(spark, tmp_path / "out"), BILLINGS
    ).quarantine()
    missing_columns = row_multiset(
        quarantine_df.select("billing_id", array_join("missing", ","))
    )
    assert missing_columns == {("rejected", "place_id"): 1, (None, "billing_id"): 2}


def test_strict_load_fails_on_unlinked_bank_slip_and_preserves_existing_table(
    spark, tmp_path
):
    scenario = ScenarioBuilder()
    output_dir = str(tmp_path / "out")
    scenario.slip(1, "b1")
    scenario.edge("b2", "boleto#1")
    settlement.payment_instruments(
        spark, scenario.write(tmp_path / "in"), output_dir, strict=True
    )
    scenario.slip(2, None)
    scenario.slip(3, "b3")
    with pytest.raises(DataQualityError):
        settlement.payment_instruments(
            spark, scenario.write(tmp_path / "in"), output_dir, strict=True
        )
    table = get_trusted_table(Edition(spark, output_dir), tables.INSTRUMENTS)
    assert row_multiset(table.read(), "instrument_id", "billing_id") == {("1", "b2"): 1}


def test_failed_and_unpublished_writes_are_not_visible_to_readers(spark, tmp_path):
    table = Table(Edition(spark, tmp_path), "layer", NUMBERS_SPEC)
    assert table.read().count() == 0
    table.replace(create_numbers_df(spark, 2))
    table.stage(create_numbers_df(spark, 5))
    with pytest.raises(Exception, match="task lost"):
        table.replace(
            create_numbers_df(spark, 9).withColumn(
                "id", expr("if(id = 8, raise_error('task lost'), id)")
            )
        )
    assert Table(Edition(spark, tmp_path), "layer", NUMBERS_SPEC).read().count() == 2
    assert table.replace(create_numbers_df(spark, 0)).count() == 0
    assert table.read().columns == ["id", "day"]


def test_replace_rejects_schema_or_partitioning_changes(spark, tmp_path):
    Table(Edition(spark, tmp_path), "layer", NUMBERS_SPEC).replace(
        create_numbers_df(spark, 1)
    )
    with pytest.raises(DataQualityError, match="other columns"):
        Table(
            Edition(spark, tmp_path),
            "layer",
            TableSpec("numbers", schema((LONG, "id"))),
        ).replace(spark.range(1))
    with pytest.raises(DataQualityError, match="other periods"):
        Table(
            Edition(spark, tmp_path), "layer", replace(NUMBERS_SPEC, period=MONTHLY)
        ).replace(create_numbers_df(spark, 1))


@pytest.mark.parametrize(("period", "folders"), [(MONTHLY, 2), (DAILY, 5)])
def test_tables_are_partitioned_by_month_or_day(spark, tmp_path, period, folders):
    table = Table(
        Edition(spark, tmp_path), "layer", replace(NUMBERS_SPEC, period=period)
    )
    table.replace(create_numbers_df(spark, 5))
    assert (
        len(list(tmp_path.glob("layer/numbers/*/row-state=accepted/row-period=2025-*")))
        == folders
    )
    assert table.read(months=["2025-02"]).count() == 3


def test_replace_rejects_missing_columns(spark, tmp_path):
    with pytest.raises(DataQualityError, match="day"):
        Table(Edition(spark, tmp_path), "layer", NUMBERS_SPEC).replace(spark.range(1))


def test_files_are_clustered_and_include_column_comments(spark, sample, tmp_path):
    path = max(
        loads.load_plant_months(spark, sample, tmp_path).inputFiles(),
        key=lambda file_path: "accepted" in file_path,
    )
    stored_df = spark.read.parquet(path)
    cluster_keys = [
        get_fields(row, "mes_referencia gerador usina") for row in to_records(stored_df)
    ]
    assert len(cluster_keys) > 1 and cluster_keys == sorted(cluster_keys)
    assert (
        stored_df.schema["tusd_brl"].metadata["comment"]
        == "Grid fee incurred in the month"
    )


def test_merging_increments_in_any_order_matches_full_load(spark, sample, tmp_path):
    rows = read_input_rows(sample, BILLINGS.raw_name)
    random.Random(2).shuffle(rows)
    first_batch_df, second_batch_df = (
        read_input(
            spark,
            append_input_file(
                tmp_path / f"in{batch}", BILLINGS.raw_name, rows[batch::2]
            ),
            BILLINGS.raw_name,
        )
        for batch in (0, 1)
    )
    output_dir = str(tmp_path / "out")
    expected = row_multiset(run_reference_sql("load_billings", sample))
    load_entity(BILLINGS, first_batch_df, output_dir)
    assert (
        row_multiset(merge_increment(BILLINGS, second_batch_df, output_dir)) == expected
    )
    assert (
        row_multiset(merge_increment(BILLINGS, second_batch_df, output_dir)) == expected
    )


def test_late_arriving_older_version_does_not_restore_quarantined_key(
    spark, versions, tmp_path
):
    raw_df = read_input(spark, versions, BILLINGS.raw_name)
    output_dir = str(tmp_path / "out")
    load_entity(BILLINGS, raw_df.filter("month(_ingested_at) = 3"), output_dir)
    assert "rejected" not in index_by(
        "billing_id",
        merge_increment(BILLINGS, raw_df.filter("month(_ingested_at) = 2"), output_dir),
    )


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    def merge_batch(batch_name, **month_by_billing_id):
        scenario = ScenarioBuilder()
        scenario.billing(None)
        for billing_id, month in month_by_billing_id.items():
            scenario.billing(
                billing_id,
                create_at=f"2025-{month}-09",
                _ingested_at=parse_datetime(f"2025-{month}-10"),
            )
        raw_df = read_input(
            spark, scenario.write(tmp_path / batch_name), BILLINGS.raw_name
        )
        return merge_increment(BILLINGS, raw_df, str(tmp_path))

    before_df = merge_batch("first", untouched="01", moved="02", neighbour="03")
    after_df = merge_batch("second", moved="03", new="04")
    (reused_file,) = set(before_df.inputFiles()) & {
        row[0] for row in after_df.select(input_file_name()).collect()
    }
    assert "row-period=2025-01-09" in reused_file
    expected = {
        ("untouched", 1): 1,
        ("moved", 3): 1,
        ("neighbour", 3): 1,
        ("new", 4): 1,
    }
    assert row_multiset(after_df.select("billing_id", F.month("create_at"))) == expected
    table = get_entity_table(Edition(spark, tmp_path), BILLINGS)
    assert (table.quarantine().count(), len(table.in_use())) == (1, 2)

    assert (
        row_multiset(
            merge_batch("again", new="04").select("billing_id", F.month("create_at"))
        )
        == expected
    )
    assert get_entity_table(Edition(spark, tmp_path), BILLINGS).version == table.version
