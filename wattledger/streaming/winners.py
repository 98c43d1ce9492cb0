"""Track each record's latest version in keyed state and emit it with a retraction of the version it replaces.

A streaming aggregate emits only its new value, so downstream totals need a table of all records to look up the old one.
With both in one batch, totals can be updated incrementally by adding the new value and subtracting the old.
"""

import json
import sys
import zlib
from collections.abc import Iterable, Iterator
from decimal import Decimal

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    date_from_unix_date,
    from_json,
    inline,
    pmod,
    struct,
    timestamp_micros,
    to_json,
    unix_date,
    unix_micros,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from wattledger import schemas
from wattledger.operators.normalize import Entity

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A Python call costs as much as ranking hundreds of versions, so the keys in a shard share one call and one state row.
STATE_SHARDS = 16_384

# Dates and timestamps are serialized as numbers so that they sort the same way in Python and Spark.
_TO_NUMBER = {schemas.TIME: unix_micros, schemas.DATE: unix_date}
_FROM_NUMBER = {schemas.TIME: timestamp_micros, schemas.DATE: date_from_unix_date}
_KEEP_NULLS_JSON_OPTIONS = {"ignoreNullFields": "false"}


def stream_version_changes(
    entity: Entity, raw_stream: DataFrame, shards: int = STATE_SHARDS
) -> DataFrame:
    """Stream an entity's changelog, with ``sign`` 1 when a version becomes its key's latest and -1 when it is replaced.

    Latest versions, complete or not, are chosen by precedence as in a full load, so arrival order does not matter.
    Stale, duplicate and null-key versions emit nothing. The state holds one version per key, as JSON with fields in
    precedence order, and a micro-batch accesses only the shards containing its keys. Each task deduplicates by key
    before the shuffle to limit skew from hot keys.

    A task loads a whole shard into memory, at about a kilobyte per key, so increase ``shards`` beyond a few hundred
    million keys. The shard count must not change once a checkpoint exists.
    """
    column_types = {
        name: entity.kinds[name].trusted_type
        for name in (*entity.precedence, *entity.key)
    }
    version_struct = struct(
        *[
            _TO_NUMBER.get(data_type, col)(name).alias(name)
            for name, data_type in column_types.items()
        ]
    )
    versions = (
        entity.clean(raw_stream)
        .dropna(subset=list(entity.key))
        .select(struct(*entity.key), version_struct)
    )
    versions = versions.toDF("key", "version")
    encoded = versions.select(
        *[
            to_json(name, _KEEP_NULLS_JSON_OPTIONS).alias(name)
            for name in versions.columns
        ]
    )
    candidates = encoded.mapInArrow(_deduplicate_batches, encoded.schema).withColumn(
        "shard", pmod(xxhash64("key"), shards)
    )
    changes = candidates.groupBy("shard").applyInPandasWithState(
        _update_shard_state,
        "sign int, version string",
        "winners binary",
        "update",
        GroupStateTimeout.NoTimeout,
    )
    decoded = changes.select(
        "sign", inline(array(from_json("version", versions.schema["version"].dataType)))
    )
    return decoded.select(
        *[
            _FROM_NUMBER.get(column_types[name], col)(name).alias(name)
            for name in entity.kinds
        ],
        "sign",
    )


def _version_sort_key(version: str) -> list[tuple]:
    """Return a sort key for a JSON-encoded version that orders nulls first."""
    return [
        (value is not None, value)
        for value in json.loads(version, parse_float=Decimal).values()
    ]


def _merge_latest_versions(
    latest_by_key: dict[str, str], keys: Iterable[str], versions: Iterable[str]
) -> dict[str, str]:
    """Merge ``versions`` into ``latest_by_key`` in place, keeping the highest-precedence version of each key."""
    for key, version in zip(keys, versions):
        if latest_by_key.setdefault(key, version) != version:
            latest_by_key[key] = max(latest_by_key[key], version, key=_version_sort_key)
    return latest_by_key


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        latest_by_key = _merge_latest_versions(
            {}, batch["key"].to_pylist(), batch["version"].to_pylist()
        )
        yield pa.record_batch(
            [list(latest_by_key), list(latest_by_key.values())], batch.schema
        )


def _update_shard_state(
    _shard: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    previous_by_key = json.loads(zlib.decompress(state.get[0])) if state.exists else {}
    latest_by_key = dict(previous_by_key)
    for pdf in arrivals:
        _merge_latest_versions(
            latest_by_key, pdf["key"].tolist(), pdf["version"].tolist()
        )
    if changed := {
        key: version
        for key, version in latest_by_key.items()
        if version != previous_by_key.get(key)
    }:
        state.update(
            (zlib.compress(json.dumps(latest_by_key).encode(), zlib.Z_BEST_SPEED),)
        )
        retracted = [previous_by_key[key] for key in changed if key in previous_by_key]
        yield pd.DataFrame(
            {
                "sign": [1] * len(changed) + [-1] * len(retracted),
                "version": [*changed.values(), *retracted],
            }
        )
