"""Tests that incremental closes match a full close and do not reprocess unaffected data."""

import pytest
from pyspark.sql.functions import col

from tests.support import (
    ScenarioBuilder,
    row_multiset,
    day,
    parse_datetime,
    run_reference_sql,
)
from wattledger.jobs import close, increments
from wattledger.jobs.loads import get_trusted_table
from wattledger.jobs.published import TRUSTED_LOADS
from wattledger.plans import settlement, tables
from wattledger.plans.reach import History
from wattledger.plans.timeline import (
    FIRST_CLOSE,
    Timeline,
    close_number,
    first_visible_close,
)
from wattledger.sinks.editions import Edition
from wattledger.sources.entities import BILLINGS, ENTITIES
from wattledger.sources.raw import read_input, stream_input
from wattledger.streaming.closing import close_months

UNCHANGED_PLANTS = ("quiet", "maturing", "no band")


def add_initial_plant(world, name, **billing):
    """Add a plant with one customer and two charges. The charge with the newer billing or instrument takes precedence."""
    world.plant(name)
    world.customer(name, name)
    for suffix, paid_cents in (("a", 2500), ("b", 10_000)):
        world.charge(f"{name} {suffix}", name, f"{name} {suffix}")
        world.billing(
            f"{name} {suffix}",
            billing_paid_total=paid_cents,
            **{"due_date": "2025-06-20"} | billing,
        )


# Every way a later load can affect a plant month, keyed by the name of the affected plant.
CHANGES = {
    "repaid": lambda world: world.billing(
        "repaid b", billing_paid_total=5000, billing_payment_date="2025-08-30"
    ),
    "rejected": lambda world: world.billing("rejected b", place_id=None),
    "restored": lambda world: world.charge("restored c", "restored", "restored a"),
    "moved": lambda world: world.customer("moved", "host", 30),
    "homeless": lambda world: world.customer("homeless", None),
    "recharged": lambda world: world.charge(
        "recharged b", "recharged", "recharged b", "2025-02-01"
    ),
    "transferred": lambda world: world.transfer("p1", "transferred a"),
    "taken": lambda world: world.transfer("p2", "nobody"),
    "reissued": lambda world: world.slip(1, None, status="paid"),
    "claimed": lambda world: world.edge("claimed a", "boleto#2"),
    "outbid": lambda world: world.edge("someone greater", "boleto#3"),
    "renamed": lambda world: world.slip(4, None, source="boleto#elsewhere"),
    "sold": lambda world: world.plant("sold", gerador="Gen8"),
    "remeasured": lambda world: world.plant("remeasured", creditos_injetados_k_wh=120),
    "host": lambda world: world.billing(None),
}


def earlier_loads(world):
    world.band(0.0, 0.5, 0.25)
    world.band(0.5, 10.0, 0.5)
    for name in (*CHANGES, *UNCHANGED_PLANTS):
        add_initial_plant(
            world, name, **({"due_date": "2025-02-10"} if name == "quiet" else {})
        )
    world.customer("no band", "no band", 99_000)
    world.charge("restored c", "restored", "restored a", place_id=None)
    world.LOADED = parse_datetime("2025-03-01")
    world.transfer("p2", "taken a")
    for slip_id, billing_id in ((2, None), (3, "outbid a"), (4, "renamed a")):
        world.slip(slip_id, billing_id)
    world.slip(1, "reissued a", _ingested_at=ScenarioBuilder.LOADED)
    return world


def last_load(world):
    world.LOADED = parse_datetime("2025-09-01")
    for apply_change in CHANGES.values():
        apply_change(world)
    world.billing(
        "quiet b", billing_paid_total=1, _ingested_at=parse_datetime("2025-01-15")
    )
    return world


@pytest.fixture(scope="module")
def folders(tmp_path_factory):
    root = tmp_path_factory.mktemp("loads")
    earlier_loads(ScenarioBuilder()).write(root / "all")
    loads_by_folder = {"earlier": earlier_loads, "last": last_load, "all": last_load}
    return {
        name: load(ScenarioBuilder()).write(root / name)
        for name, load in loads_by_folder.items()
    }


def make_raw_reader(spark, input_dir):
    return lambda entity: read_input(spark, input_dir, entity.raw_name)


def read_output_tables(spark, output_dir):
    edition = Edition(spark, output_dir)
    specs = [*(load.table for load in TRUSTED_LOADS.values()), tables.UNBOOKED_RECEIPTS]
    output_tables = [
        *(get_trusted_table(edition, spec) for spec in specs),
        close.get_refined_table(edition, tables.WITHHELD),
    ]
    return {
        table.spec.name: row_multiset(table.read_with_rejected())
        for table in output_tables
    }


def test_incremental_close_matches_full_close_and_settles_only_affected_customers(
    spark, folders, tmp_path, monkeypatch
):
    incremental_dir = str(tmp_path / "out")
    full_dir = str(tmp_path / "full")
    settlement_inputs = []
    close.CloseRun(spark, incremental_dir, day("2025-08-01")).run(
        make_raw_reader(spark, folders["earlier"])
    )
    close.CloseRun(spark, full_dir).run(make_raw_reader(spark, folders["all"]))
    original_settle = settlement.settle_customers
    session = spark.newSession()
    monkeypatch.setattr(
        settlement,
        "settle_customers",
        lambda *inputs: settlement_inputs.append(inputs[0]) or original_settle(*inputs),
    )

    def run_increment():
        return increments.run_incremental_close(
            session,
            make_raw_reader(session, folders["last"]),
            incremental_dir,
            day("2025-09-01"),
        )

    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(increments, "count_instruments", None)
        run_increment()
    assert Edition(spark, incremental_dir).number == 1

    report_df = run_increment()
    assert row_multiset(report_df) == row_multiset(
        run_reference_sql("incremental_close_run", folders["all"])
    )
    assert (
        len(row_multiset(report_df, "action")) == 4
        and len(row_multiset(report_df, "publication")) == 3
    )
    assert read_output_tables(spark, incremental_dir) == read_output_tables(
        spark, full_dir
    )
    assert row_multiset(settlement_inputs[0], "installation") == {
        (name,): 1 for name in CHANGES.keys() - {"sold", "remeasured", "host"}
    }

    assert set(row_multiset(run_increment(), "action")) == {("unchanged",)}
    assert Edition(spark, incremental_dir).number == 2


def test_resumed_streaming_close_propagates_all_changes_and_matches_batch_result(
    spark, folders, tmp_path
):
    def run_streaming_close(load, last_run_date):
        input_dir = load(ScenarioBuilder()).write(tmp_path / "in")
        streams = {
            entity: stream_input(spark, input_dir, entity.raw_name)
            for entity in ENTITIES
        }
        return close_months(
            spark,
            streams.get,
            str(tmp_path / "out"),
            day("2024-10-01"),
            day(last_run_date),
        )

    def last_load_without_late_row(world):
        last_load(world).tables["finance_billings"].pop()
        return world

    first_run = run_streaming_close(earlier_loads, "2025-08-01")
    second_run = run_streaming_close(last_load_without_late_row, "2025-09-01")
    assert list(second_run.standing.values())[:-1] == list(first_run.standing.values())
    assert row_multiset(second_run.published()) == row_multiset(
        run_reference_sql("stream_monthly_close", folders["all"])
    )
    assert row_multiset(second_run.withheld(), "plant", "withheld_on") == {
        ("no band", day("2025-09-01")): 1
    }


def build_history(spark, input_dir):
    cleaned_dfs = {
        entity: entity.clean(make_raw_reader(spark, input_dir)(entity))
        for entity in ENTITIES
    }
    return History(
        {
            entity: df.withColumn(FIRST_CLOSE, first_visible_close())
            for entity, df in cleaned_dfs.items()
        }
    )


def test_later_close_excludes_unchanged_billings(spark, folders):
    history = build_history(spark, folders["all"])
    september_close = close_number(day("2025-09-01"))
    affected_df = history.touched_plant_months(
        lambda df: df.filter(col(FIRST_CLOSE) == september_close)
    )
    assert {plant for (plant,) in row_multiset(affected_df, "plant")} == {
        None,
        *CHANGES,
    } - {"sold", "remeasured"}
    billed_plants = {
        billing_id[:-2]
        for (billing_id,) in row_multiset(
            history.behind(affected_df).versions[BILLINGS], "billing_id"
        )
    }
    assert billed_plants == CHANGES.keys() - {"sold", "remeasured"}


def test_customer_month_is_settled_once_per_change_not_per_close(spark, folders):
    versions = build_history(spark, folders["all"]).versions
    january_close = close_number(day("2025-01-01"))
    intervals_df = (
        Timeline(versions, range(january_close, january_close + 12))
        .settlement()
        .filter("plant IN ('maturing', 'outbid')")
    )
    assert row_multiset(
        intervals_df.selectExpr("plant", "since % 12 + 1", "until % 12 + 1", "settled")
    ) == {
        ("maturing", 2, 12, 80): 1,
        ("outbid", 2, 2, 80): 1,
        ("outbid", 3, 8, 20): 1,
        ("outbid", 9, 12, 80): 1,
    }
