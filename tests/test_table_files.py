"""Tests for the Parquet layout and encoding of trusted tables."""

import pyarrow.parquet as pq

from tests.support import ScenarioBuilder, to_records
from wattledger.jobs.loads import load_entity
from wattledger.sources.entities import CHARGES
from wattledger.sources.raw import read_input


def test_id_columns_skip_dictionary_encoding_and_rows_are_clustered(spark, tmp_path):
    scenario = ScenarioBuilder()
    for i in range(300):
        scenario.charge(f"c{i}", f"home{i % 7}", "b1")
    raw_df = read_input(spark, scenario.write(tmp_path / "in"), CHARGES.raw_name)
    assert load_entity(CHARGES, raw_df, str(tmp_path / "out")).count() == 300
    file = pq.ParquetFile(
        max((tmp_path / "out").rglob("*.parquet"), key=lambda path: path.stat().st_size)
    )
    column_chunks = {
        name: file.metadata.row_group(0).column(index)
        for index, name in enumerate(file.schema.names)
    }
    assert not any(
        column_chunks[name].has_dictionary_page
        for name in ("charge_id", "billing_id", "place_id")
    )
    assert column_chunks["reference_month"].has_dictionary_page
    consumer_unit_ids = [
        row["disco_consumer_unit_id"] for row in to_records(file.read())
    ]
    assert consumer_unit_ids == sorted(consumer_unit_ids)
