"""Corpus-wide aggregation by hashed key, with results sent back to the blocks that contain each key.

There is a key for every word in the corpus, so one Spark row per key would be many times larger than the text. Each
block therefore pre-aggregates its entries (a map-side combine) and packs them into one message per hash bucket, stored
in the ``home`` column. A bucket is a range of the hash space with about as many entries as one block. It aggregates by
key and replies only where other blocks changed a value. Even a key in every document costs just one entry per block.

The number of buckets grows with the corpus, so messages would eventually shrink to single entries. Above a fan-out
limit, aggregation runs in two stages: the n buckets form about sqrt(n) groups, and a block sends one message per group,
to a relay bucket chosen by hashing the block id. The relay partially aggregates its input, forwards it, and routes the
replies back. Twelve million blocks then send 3,500 messages each, and no bucket or relay receives many more than that.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wattledger.llm.arrays import (
    from_bytes,
    offsets_to_group_ids,
    find_run_starts,
    mix_hash64,
    to_bytes,
)

MESSAGE_SCHEMA = "block long, home long, doors binary, tags binary, values binary"
_PACKED_COLUMNS = ("doors", "tags", "values")


class Entries(NamedTuple):
    """Key-value pairs in columnar form. A key is a hash bucket (``homes``) plus a fingerprint (``tags``)."""

    homes: np.ndarray
    tags: np.ndarray
    values: np.ndarray

    def take(self, indexer: np.ndarray) -> "Entries":
        """Select entries by index array or boolean mask."""
        return Entries(*(column[indexer] for column in self))


def add_counts(counts: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum each run of counts, saturating at the maximum value of their dtype."""
    sums = np.add.reduceat(counts, starts, dtype=np.int64)
    return np.minimum(sums, np.iinfo(counts.dtype).max).astype(counts.dtype)


@dataclass(frozen=True)
class DistributedAggregator:
    """A keyed aggregation across blocks.

    Messages go through relays if the bucket count (``homes``) exceeds ``fanout``, which does not affect the results.
    ``combine`` reduces runs of values like ``ufunc.reduceat``, and must be commutative and associative.
    """

    homes: int
    fanout: int
    tag_type: type
    value_type: type
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray]

    def entries(
        self,
        hashes: np.ndarray,
        values: np.ndarray | int,
        tags: np.ndarray | None = None,
    ) -> Entries:
        """Build entries from 64-bit hashes.

        The upper 32 bits select the bucket. The lower bits are the fingerprint, unless ``tags`` is given.
        """
        buckets = (hashes >> 32) * self.homes >> 32
        tags = (hashes if tags is None else tags).astype(self.tag_type)
        return Entries(
            buckets.view(np.int64), tags, np.full(len(hashes), values, self.value_type)
        )

    def post(self, block: pa.Table, entries: Entries, memo: bytes = b"") -> dict:
        """Build a block's outgoing messages. ``memo`` is echoed back unchanged through a dedicated negative bucket."""
        sender = block["block"][0].as_py()
        messages = self._send(sender, entries, self._district)
        if memo:
            messages = pa.concat_tables(
                [
                    messages,
                    pa.table(
                        [[sender], [~sender], [b""], [b""], [memo]], messages.schema
                    ),
                ]
            )
        return dict(zip(messages.column_names, messages.columns))

    def replies(self, messages: DataFrame) -> DataFrame:
        """Aggregate the messages from all blocks, and reply to each with the values that differ from what it sent."""

        def aggregate_bucket(received: pa.Table) -> pa.Table:
            return self._answer(received, received.slice(0, 0), 1)

        def relay_messages(received: pa.Table) -> pa.Table:
            relay_id = received["home"][0].as_py()
            return (
                received.slice(0, 0)
                if relay_id < 0
                else self._send(relay_id, self._unpack(received)[1], 1)
            )

        def relay_replies(received: pa.Table, replies: pa.Table) -> pa.Table:
            return self._answer(received, replies, self._district)

        by_bucket = messages.groupBy("home")
        if self._district == 1:
            return by_bucket.applyInArrow(aggregate_bucket, MESSAGE_SCHEMA)
        bucket_replies = (
            by_bucket.applyInArrow(relay_messages, MESSAGE_SCHEMA)
            .groupBy("home")
            .applyInArrow(aggregate_bucket, MESSAGE_SCHEMA)
        )
        return by_bucket.cogroup(bucket_replies.groupBy("block")).applyInArrow(
            relay_replies, MESSAGE_SCHEMA
        )

    def totals(self, entries: Entries, replies: pa.Table) -> np.ndarray:
        """Return the corpus-wide aggregate for each entry that a block sent."""
        keys = _grouping_keys(entries)
        order, starts = _group_by_key(keys)
        totals = self.combine(entries.values[order], starts)
        _, updates = self._unpack(replies.filter(replies["home"].to_numpy() >= 0))
        totals[np.searchsorted(keys[order[starts]], _grouping_keys(updates))] = (
            updates.values
        )
        return _expand_group_totals(totals, order, starts)

    @property
    def _district(self) -> int:
        """The bucket group size: how many buckets share one message from a block."""
        return 1 if self.homes <= self.fanout else math.isqrt(self.homes - 1) + 1

    def _send(self, sender: int, entries: Entries, group_size: int) -> pa.Table:
        order, starts = _group_by_key(_grouping_keys(entries))
        combined = entries.take(order[starts])._replace(
            values=self.combine(entries.values[order], starts)
        )
        return _pack_messages(
            np.full(len(starts), sender),
            combined.take(np.argsort(combined.homes, kind="stable")),
            group_size,
        )

    def _answer(
        self, received: pa.Table, replies: pa.Table, group_size: int
    ) -> pa.Table:
        if received["home"][0].as_py() < 0:
            return received
        senders, entries = self._unpack(received)
        totals = self.totals(entries, replies)
        is_changed = totals != entries.values
        return _pack_messages(
            senders[is_changed],
            entries._replace(values=totals).take(is_changed),
            group_size,
        )

    def _unpack(self, messages: pa.Table) -> tuple[np.ndarray, Entries]:
        (local_ids, _), (tags, offsets), (values, _) = (
            to_bytes(messages[name].combine_chunks()) for name in _PACKED_COLUMNS
        )
        message_ids = offsets_to_group_ids(offsets // np.dtype(self.tag_type).itemsize)
        buckets = messages["home"].to_numpy()[message_ids]
        if len(local_ids):
            buckets = buckets - buckets % self._district + local_ids.view(np.uint16)
        entries = Entries(
            buckets, tags.view(self.tag_type), values.view(self.value_type)
        )
        return messages["block"].to_numpy()[message_ids], entries


def extract_memo(replies: pa.Table) -> bytes:
    """Return the memo that a block sent, or empty bytes if there was none."""
    return b"".join(
        replies["values"].filter(replies["home"].to_numpy() < 0).to_pylist()
    )


def _grouping_keys(entries: Entries) -> np.ndarray:
    return entries.tags ^ entries.homes.view(np.uint64) << 32


def _group_by_key(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    return order, find_run_starts(keys[order])


def _expand_group_totals(
    totals: np.ndarray, order: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    expanded = np.empty(len(order), totals.dtype)
    expanded[order] = np.repeat(totals, np.diff(starts, append=len(order)))
    return expanded


def _pack_messages(
    block_ids: np.ndarray, entries: Entries, group_size: int
) -> pa.Table:
    """Pack one message per run of entries with the same block and bucket group.

    The ``doors`` column holds each entry's bucket index within the group, and is empty for single-bucket groups.
    """
    group_ids, local_ids = np.divmod(entries.homes, group_size)
    starts = find_run_starts(block_ids, group_ids)
    offsets = np.append(starts, len(block_ids))
    relay_ids = group_ids[starts] * group_size + (
        mix_hash64(block_ids[starts].view(np.uint64)) % group_size
    ).view(np.int64)
    buffers = (
        (local_ids.astype(np.uint16), offsets * (group_size > 1)),
        (entries.tags, offsets),
        (entries.values, offsets),
    )
    packed = {
        name: from_bytes(*buffer, pa.binary())
        for name, buffer in zip(_PACKED_COLUMNS, buffers)
    }
    return pa.table({"block": block_ids[starts], "home": relay_ids, **packed})
