"""Sort-based n-gram counting, with the counts processed as sorted streams.

The layout follows Heafield et al., "Scalable modified Kneser-Ney language model estimation" (ACL 2013). A phrase's sort
key is its language and its words, each followed by a space. In key order, a phrase immediately precedes all phrases
that it is a prefix of, so prefix and extension counts can be computed in a sequential scan.

Streams are range-partitioned at sampled boundaries (``Fences``), with one task per range. Boundaries can fall anywhere,
including among phrases that start with the same frequent word, so no language, word or bigram can skew a partition.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat_ws,
    explode,
    lit,
    sequence,
    size,
    split,
    substring,
    unhex,
)
from pyspark.sql.types import StructType

from wattledger.functions import alias_columns
from wattledger.llm.arrays import (
    sizes_to_offsets,
    from_bytes,
    offsets_to_group_ids,
    to_text_array,
    find_run_starts,
    to_bytes,
)
from wattledger.llm.corpus import store
from wattledger.operators.ranking import add_global_row_number

PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
RANGE_ENTRIES = 1 << 19

_SAMPLES_PER_RANGE = 64
# Boundaries are sent to every task, so they are capped at 48 MB. Past _MAX_RANGES, ranges get larger instead.
_MAX_RANGES, _FENCE_BYTES = 1 << 20, 48
_SPACE = ord(" ")
_NORMALIZATION_TABLE = np.frombuffer(
    bytes.maketrans(
        b"\t" + PHRASE_DELIMITERS, b" " + b"\n" * len(PHRASE_DELIMITERS)
    ).lower(),
    np.uint8,
)


@dataclass(frozen=True)
class Fences:
    """Range partition boundaries, stored as key prefixes. Their placement affects only performance."""

    starts: np.ndarray

    @staticmethod
    def from_sample(sample: DataFrame) -> "Fences":
        """Pick boundaries at regular intervals from the sorted ``key`` values of a sample."""
        keys = store(
            sample.select(
                substring(col("key").cast("binary"), 1, _FENCE_BYTES).alias("key")
            ),
            "sample",
        )
        step = max(_SAMPLES_PER_RANGE, math.ceil(keys.count() / _MAX_RANGES))
        boundary_keys = add_global_row_number(keys, [col("key")], "place").filter(
            col("place") % step == 0
        )
        return Fences(
            np.unique(
                np.array(boundary_keys.toArrow()["key"].to_pylist(), f"S{_FENCE_BYTES}")
            )
        )

    def locate(self, keys: pa.Array, pad_byte: bytes = b"\x00") -> np.ndarray:
        """Return each key's range index. Padding with 0xFF gives the last range that can contain it as a prefix."""
        padded = pc.binary_join_element_wise(
            keys.cast(pa.binary()), pad_byte * _FENCE_BYTES, b""
        )
        prefixes, _ = to_bytes(pc.binary_slice(padded, 0, _FENCE_BYTES))
        return np.searchsorted(self.starts, prefixes.view(self.starts.dtype), "right")

    def each_range(
        self,
        df: DataFrame,
        func: Callable[[pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Repartition by ``range``, apply ``func`` to each partition, and materialize the result."""

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if batch_list := list(batches):
                yield from func(
                    pa.Table.from_batches(batch_list).drop_columns("range")
                ).to_batches()

        return store(
            df.repartitionById(len(self.starts) + 1, "range").mapInArrow(
                process_partition, schema
            ),
            "stream",
        )


def count_phrases(
    texts: DataFrame, max_words: int, min_count: int, range_entries: int = RANGE_ENTRIES
) -> DataFrame:
    """Return ``lang``, ``words`` and ``count`` for n-grams of up to ``max_words`` words seen at least ``min_count`` times.

    Each ``text`` has A-Z lowercased and is split at ``PHRASE_DELIMITERS``, which phrases never span. The empty phrase
    holds the total word count. Each word starts a sliding window of ``max_words`` words, and phrases are counted as
    window prefixes. Tasks sort and pre-aggregate their windows map-side, then shuffle sorted runs to each range.
    """
    fields_per_key = max_words + 1

    def sample_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(TaskContext.get().partitionId())
        for tokens in map(_TokenizedBatch, batches):
            sampled_indices = np.flatnonzero(
                rng.random(tokens.size) < _SAMPLES_PER_RANGE / range_entries
            )
            yield pa.record_batch({"key": tokens.windows(sampled_indices, max_words)})

    def build_sorted_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tokens in map(_TokenizedBatch, batches):
            encoded = pc.run_end_encode(
                tokens.windows(np.arange(tokens.size), max_words).sort()
            )
            counts = np.diff(encoded.run_ends.to_numpy(), prepend=0).astype(np.int32)
            (data, offsets), range_ids = to_bytes(encoded.values), boundaries.locate(
                encoded.values
            ).astype(np.int32)
            run_offsets = np.append(find_run_starts(range_ids), len(range_ids))
            keys = from_bytes(data, offsets[run_offsets], pa.binary())
            counts = from_bytes(counts, run_offsets, pa.binary())
            yield pa.record_batch(
                {"range": range_ids[run_offsets[:-1]], "keys": keys, "counts": counts}
            )

    texts = texts.select(F.hex("lang").alias("lang"), "text")
    boundaries = Fences.from_sample(texts.mapInArrow(sample_keys, "key binary"))
    runs = texts.mapInArrow(build_sorted_runs, "range int, keys binary, counts binary")
    range_counts = boundaries.each_range(
        runs,
        lambda table: _merge_range_counts(table, fields_per_key, min_count),
        "key string, count long, cut boolean",
    )
    cross_range_counts = (
        range_counts.filter("cut").groupBy("key").agg(F.sum("count").alias("count"))
    )
    counts = (
        range_counts.filter("NOT cut")
        .drop("cut")
        .union(cross_range_counts)
        .filter(col("count") >= min_count)
    )
    key_parts = split("key", " ")
    words = F.slice(key_parts, 2, size(key_parts) - 2)
    return counts.select(
        *alias_columns(lang=unhex(key_parts[0]).cast("string"), words=words), "count"
    )


def merge_count_streams(
    counts: DataFrame,
    key_words: Column,
    prefixes_col: str,
    extension_col: str,
    range_entries: int = RANGE_ENTRIES,
) -> DataFrame:
    """Sort the output of ``count_phrases`` by ``key_words`` and merge-join the streams of all n-gram lengths.

    Adds two columns: ``prefixes_col`` holds the counts of the phrase's first 0, 1, 2 ... words in ``key_words`` order,
    and ``extension_col`` holds the maximum count of any phrase that extends it, or 0. A phrase whose extensions span
    several ranges is replicated to each of them, which adds one row per n-gram length and boundary.
    """
    keyed = counts.withColumn("key", concat_ws(" ", F.hex("lang"), key_words, lit("")))
    boundaries = Fences.from_sample(
        keyed.sample(min(_SAMPLES_PER_RANGE / range_entries, 1.0), seed=0)
    )

    @arrow_udf("first long, last long")
    def get_range_span(keys: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            [boundaries.locate(keys), boundaries.locate(keys, b"\xff")],
            ["first", "last"],
        )

    def merge_range(stream: pa.Table) -> pa.Table:
        stream = stream.sort_by("key").drop_columns("key")
        prefix_counts, extension_counts = _advance_cursors(
            pc.list_value_length(stream["words"]).to_numpy(), stream["count"].to_numpy()
        )
        return stream.append_column(prefixes_col, prefix_counts).append_column(
            extension_col, extension_counts
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each reference to the result.
    spans = keyed.withColumn("span", get_range_span.asNondeterministic()("key"))
    range_ids = explode(sequence("span.first", "span.last").cast("array<int>"))
    replicated = spans.select(
        *keyed.columns,
        *alias_columns(cut=col("span.first") < col("span.last"), range=range_ids),
    )
    extra_fields = StructType.fromDDL(
        f"cut boolean, {prefixes_col} array<long>, {extension_col} long"
    )
    merged = boundaries.each_range(
        replicated, merge_range, StructType([*counts.schema, *extra_fields])
    )
    cross_range_counts = (
        merged.filter("cut")
        .groupBy(*counts.columns, prefixes_col)
        .agg(F.max(extension_col))
    )
    return merged.filter("NOT cut").drop("cut").union(cross_range_counts)


class _TokenizedBatch:
    """A batch of texts split into words, tracking each word's language and the end of its delimited fragment."""

    def __init__(self, batch: pa.RecordBatch):
        data, offsets = to_bytes(to_text_array(batch["text"]))
        fragments = pc.split_pattern(
            from_bytes(_NORMALIZATION_TABLE[data], offsets, pa.binary()), "\n"
        )
        tokens = pc.split_pattern(fragments.flatten(), " ")
        is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
        fragment_offsets = sizes_to_offsets(is_word)[tokens.offsets.to_numpy()]
        fragment_ids = offsets_to_group_ids(fragment_offsets)
        self.size = len(fragment_ids)
        self._words = pa.concat_arrays(
            [tokens.flatten().filter(is_word), pa.array([b""])]
        )
        self._piece_ends = fragment_offsets[fragment_ids + 1]
        self._texts = offsets_to_group_ids(fragments.offsets.to_numpy())[fragment_ids]
        self._languages = batch["lang"].cast(pa.binary())

    def windows(self, starts: np.ndarray, length: int) -> pa.Array:
        """Return the keys of the windows at word indices ``starts``, padded with empty words past the fragment end."""
        ends = self._piece_ends[starts]
        languages = self._languages.take(self._texts[starts])
        words = [
            self._words.take(np.where(starts + step < ends, starts + step, self.size))
            for step in range(length)
        ]
        return pc.binary_join_element_wise(languages, *words, b"", b" ")


def _merge_range_counts(
    runs: pa.Table, fields_per_key: int, min_count: int
) -> pa.Table:
    """Merge a range's sorted runs and count all key prefixes.

    The first and last prefix of each length are flagged ``cut``, since they may span a boundary and have partial counts.
    """
    data, counts = (
        to_bytes(runs[name].combine_chunks())[0] for name in ("keys", "counts")
    )
    keys = from_bytes(data, _field_offsets(data)[::fields_per_key], pa.binary())
    order = pc.sort_indices(keys).to_numpy()
    data = to_bytes(keys.take(order))[0]
    counts = counts.view(np.int32)[order]
    offsets = _field_offsets(data)
    words = from_bytes(data, offsets, pa.binary())
    differs = (
        pc.not_equal(words[fields_per_key:], words[:-fields_per_key])
        .to_numpy(zero_copy_only=False)
        .reshape(-1, fields_per_key)
    )
    tables = []
    is_group_start = np.arange(len(counts)) == 0
    for length in range(fields_per_key):
        is_group_start[1:] |= differs[:, length]
        starts = np.flatnonzero(is_group_start)
        totals = np.add.reduceat(counts, starts, dtype=np.int64)
        is_boundary = (starts == 0) | (starts == starts[-1])
        last_field = starts * fields_per_key + length
        is_padding = (offsets[last_field + 1] - offsets[last_field] == 1) & (length > 0)
        keep_mask = ((totals >= min_count) | is_boundary) & ~is_padding
        phrases = pc.binary_join_element_wise(
            *(words.take(last_field[keep_mask] - lag) for lag in range(length, -1, -1)),
            b"",
        )
        tables.append(
            pa.table(
                {
                    "key": phrases.view(pa.string()),
                    "count": totals[keep_mask],
                    "cut": is_boundary[keep_mask],
                }
            )
        )
    return pa.concat_tables(tables)


def _field_offsets(data: np.ndarray) -> np.ndarray:
    return np.append(0, np.flatnonzero(data == _SPACE) + 1)


def _advance_cursors(
    lengths: np.ndarray, counts: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    """Return the prefix counts and the maximum extension count of each phrase in a sorted stream.

    One cursor per length tracks the latest phrase of that length, which is a prefix of any longer phrase read next.
    """
    row_indices = np.arange(len(counts))
    prefix_lengths = np.arange(lengths.max())
    cursors = np.maximum.accumulate(
        np.where(lengths[:, None] == prefix_lengths, row_indices[:, None], 0), axis=0
    )
    extension_counts = np.zeros_like(counts)
    nonempty_rows = np.flatnonzero(lengths)
    np.maximum.at(
        extension_counts,
        cursors[nonempty_rows, lengths[nonempty_rows] - 1],
        counts[nonempty_rows],
    )
    prefix_counts = counts[cursors[prefix_lengths < lengths[:, None]]]
    return pa.ListArray.from_arrays(sizes_to_offsets(lengths), prefix_counts), pa.array(
        extension_counts
    )
