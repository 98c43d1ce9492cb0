"""Shared streaming helpers for processing available micro-batches and tracking each record's latest version."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from wattledger.operators.normalize import KEYLESS_ID, Entity

# State is kept for every record and never expires, so it belongs on disk rather than in the executors' heap.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def run_available_batches(
    stream: DataFrame,
    output_dir: str,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call ``process_batch`` on each micro-batch of rows that are new or changed since the last checkpoint."""
    conf = stream.sparkSession.conf
    for key, default in STATE_DEFAULTS.items():
        conf.set(key, conf.get(key, default))
    query = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", get_checkpoint_path(output_dir, name))
        .foreachBatch(process_batch)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def get_checkpoint_path(output_dir: str, name: str) -> str:
    """Return the checkpoint directory for a stream's offsets and state."""
    return f"{output_dir}/progress/{name}"


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row when it first arrives.

    Streaming deduplication has no map-side step, so all copies of a frequently resent row would be shuffled to one
    task. Deduplicating within each Arrow batch first limits that skew.
    """

    def deduplicate_arrow_batches(batches):
        for batch in batches:
            distinct = (
                pa.Table.from_batches([batch])
                .group_by(batch.schema.names, use_threads=False)
                .aggregate([])
            )
            yield from distinct.to_batches()

    return stream.mapInArrow(deduplicate_arrow_batches, stream.schema).dropDuplicates()


def stream_latest_versions(
    entity: Entity, raw_stream: DataFrame, columns: Sequence[str] = ()
) -> DataFrame:
    """Stream each record's latest version, complete or not, emitting it whenever a row for that record arrives.

    The latest version is the maximum by the entity's precedence, so arrival order and duplicates do not affect it, and
    hot keys are partially aggregated before the shuffle. Passing ``columns`` keeps later tie-breakers out of the state.
    """
    output_columns = (
        list(dict.fromkeys([*columns, *entity.required]))
        if columns
        else list(entity.kinds)
    )
    versions = entity.identify_keyless(entity.clean(raw_stream))
    latest_versions = versions.groupBy(*get_record_key_columns(entity)).agg(
        F.max(struct(*entity.tie_breakers(output_columns))).alias("row")
    )
    return latest_versions.select(*get_record_key_columns(entity), "row.*").select(
        *output_columns, KEYLESS_ID
    )


def get_record_key_columns(entity: Entity) -> list[str]:
    """Return the columns that identify a record in the output of ``stream_latest_versions``."""
    return [*entity.key, KEYLESS_ID]
