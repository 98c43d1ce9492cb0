"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas.

All totals are sums, so each change is a signed row: an insert adds its counts, a delete subtracts them, and an update
does both. A commit reads only its own deltas and the current totals, never the corpus.
"""

import base64
import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    greatest,
    least,
    lit,
    make_valid_utf8,
    octet_length,
    posexplode,
)

from wattledger.errors import DataQualityError
from wattledger.llm.arrays import (
    sizes_to_offsets,
    split_segments,
    to_text_array,
    to_bytes,
)
from wattledger.llm.corpus import pack_columns, unpack_columns, text_or_empty
from wattledger.schemas import LONG, TEXT, schema
from wattledger.sinks.editions import Edition, retry_on_conflict
from wattledger.sinks.files import escape_glob, read_parquet_folders
from wattledger.sinks.tables import parse_folder_number, new_attempt_folder

KEY_COLUMNS = ("source", "lang", "tokenizer_version")
MEASURE_COLUMNS = ("n_docs", "n_tokens", "n_bytes")
# Pre-tokenization pattern that GPT-2-style byte-level BPE tokenizers apply before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SCHEMA = schema((TEXT, " ".join(KEY_COLUMNS)), (LONG, " ".join(MEASURE_COLUMNS)))
_TABLE_NAME = "token_totals"
_CACHE_ENTRIES = 1 << 18


@dataclass(frozen=True)
class Vocabulary:
    """The merge ranks of a byte-level BPE tokenizer. ``version`` includes a hash of the vocabulary file's content."""

    version: str
    ranks: dict[bytes, int]


def read_vocabulary(path: str | Path) -> Vocabulary:
    """Read a vocabulary file with one base64-encoded token and its rank per line."""
    content = Path(path).read_bytes()
    lines = (line.split(b" ") for line in content.splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return Vocabulary(
        f"{Path(path).stem}@{hashlib.sha256(content).hexdigest()[:12]}", ranks
    )


def count_tokens(docs: DataFrame, vocabularies: Sequence[Vocabulary]) -> DataFrame:
    """Return one row per document and vocabulary, with ``tokenizer_version``, ``n_tokens`` and the text's ``n_bytes``.

    Null or empty text has zero tokens. Special tokens are encoded as ordinary text.
    """

    @arrow_udf("array<long>")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _TokenCounter(vocabularies)
        for texts in batches:
            counts = counter.count(to_text_array(texts))
            yield pa.ListArray.from_arrays(
                np.arange(len(texts) + 1) * len(vocabularies), counts.ravel()
            )

    # Mark the UDF nondeterministic so that Spark does not evaluate it a second time to filter out empty arrays.
    counts = count_tokens_udf.asNondeterministic()(make_valid_utf8("text"))
    rows = pack_columns(
        docs, counts=counts, n_bytes=octet_length(text_or_empty()).cast("long")
    )
    rows = rows.select("*", posexplode("counts").alias("vocabulary", "n_tokens"))
    version = lit([vocabulary.version for vocabulary in vocabularies])[
        col("vocabulary")
    ]
    return unpack_columns(
        rows, docs, tokenizer_version=version, n_tokens="n_tokens", n_bytes="n_bytes"
    )


def insert_deltas(counts: DataFrame) -> DataFrame:
    """Return the deltas that add rows from ``count_tokens`` to the totals.

    Null counts are treated as zero, and rows are not deduplicated. Other columns are ignored, including any ``n_docs``.
    """
    return _signed_counts(counts, 1)


def delete_deltas(counts: DataFrame) -> DataFrame:
    """Return the deltas that subtract rows previously passed to ``insert_deltas``."""
    return _signed_counts(counts, -1)


def update_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the deltas that replace ``before`` with ``after``. Both the counts and the key columns may differ."""
    return delete_deltas(before).unionByName(insert_deltas(after))


class TokenTotals:
    """A table of token totals stored under a folder, with optimistic concurrency for multiple writers.

    Each commit attempt writes its ``delta`` and the new ``totals`` to its own folder, and takes effect only when
    published. An interrupted attempt changes nothing and is safe to retry. On a write conflict, the saved delta is
    reapplied to the other writer's totals without tokenizing its documents again. No step lists all previous batches.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._root = f"{str(folder).rstrip('/')}/{_TABLE_NAME}"

    def read(self, commits: int | None = None) -> DataFrame:
        """Return ``MEASURE_COLUMNS`` by ``KEY_COLUMNS``, as of the latest commit or the given number of ``commits``.

        Null is a valid key value, and groups with no documents are omitted.
        """
        return self._table(
            "totals", Edition(self._spark, self._root, commits).version(_TABLE_NAME)
        )

    def commit(self, batch_id: str | int, *deltas: DataFrame) -> bool:
        """Apply a batch idempotently. Return True if it was applied, or False if ``batch_id`` was already committed.

        Raises ``DataQualityError``, and applies nothing, if the batch subtracts more than a group's current totals.
        """
        batch_dir = f"batches/{hashlib.sha256(str(batch_id).encode()).hexdigest()}"
        delta = _sum_deltas(self._table("delta", None), *deltas)

        def try_commit() -> bool:
            nonlocal delta
            edition = Edition(self._spark, self._root)
            if self._holds(edition, batch_dir):
                return False
            attempt_dir = new_attempt_folder(batch_dir, edition.number + 1)
            delta = self._write(delta, "delta", attempt_dir)
            totals = self._write(
                _sum_deltas(self._table("totals", edition.version(_TABLE_NAME)), delta),
                "totals",
                attempt_dir,
            )
            if invalid_row := totals.filter(
                (least(*MEASURE_COLUMNS) < 0) | (col("n_docs") == 0)
            ).first():
                raise DataQualityError(
                    f"Batch {batch_id} removes counts that were never added, leaving {invalid_row}"
                )
            edition.stage(_TABLE_NAME, attempt_dir)
            edition.publish()
            return True

        return retry_on_conflict(try_commit)

    def _holds(self, edition: Edition, batch_dir: str) -> bool:
        """Return whether the batch is already committed as of ``edition``.

        An attempt folder is named after the only edition it can be published as, so only that edition is checked.
        """
        attempts = [
            f"{batch_dir}/{name}"
            for name in edition.files.names(f"{escape_glob(self._root)}/{batch_dir}/*")
        ]
        candidates = [
            attempt
            for attempt in attempts
            if parse_folder_number(attempt) <= edition.number
        ]
        return any(
            Edition(self._spark, self._root, parse_folder_number(attempt)).version(
                _TABLE_NAME
            )
            == attempt
            for attempt in candidates
        )

    def _write(self, df: DataFrame, table: str, attempt_dir: str) -> DataFrame:
        df.write.parquet(f"{self._root}/{attempt_dir}/{table}")
        return self._table(table, attempt_dir)

    def _table(self, table: str, attempt_dir: str | None) -> DataFrame:
        return read_parquet_folders(
            self._spark,
            _SCHEMA,
            [f"{escape_glob(self._root)}/{attempt_dir}/{table}"] if attempt_dir else [],
        )


class _TokenCounter:
    """Counts tokens once per distinct segment in a batch. A segment starts at a space that follows non-whitespace."""

    def __init__(self, vocabularies: Sequence[Vocabulary]):
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._encoders = [
            tiktoken.Encoding(
                vocab.version,
                pat_str="(?s).+",
                mergeable_ranks=vocab.ranks,
                special_tokens={},
            )
            for vocab in vocabularies
        ]
        multibyte_spaces = regex.findall(r"\s", "".join(map(chr, range(0x80, 0x3001))))
        self._wide_space_endings = [
            int.from_bytes(space.encode()[-2:]) for space in multibyte_spaces
        ]
        self._chunk_counts = lru_cache(_CACHE_ENTRIES)(self._count_chunk)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return token counts with one row per text and one column per vocabulary."""
        data, offsets = to_bytes(texts)
        previous_bytes = np.roll(data, 1)
        split_mask = (data == 0x20) & (previous_bytes > 0x20)
        after_multibyte = np.flatnonzero(split_mask & (previous_bytes >= 0x80))
        split_mask[after_multibyte] = ~np.isin(
            data[after_multibyte - 2].astype(int) << 8 | data[after_multibyte - 1],
            self._wide_space_endings,
        )
        segments, segment_offsets = split_segments(data, offsets, split_mask)
        segment_chunks = [
            self._split(segment)
            for segment in segments.dictionary.to_numpy(zero_copy_only=False)
        ]
        counts = np.array(
            [
                self._chunk_counts(chunk)
                for chunks in segment_chunks
                for chunk in chunks
            ],
            np.int64,
        )
        segment_counts = _sum_rows(
            counts.reshape(-1, len(self._encoders)),
            sizes_to_offsets([len(chunks) for chunks in segment_chunks]),
        )
        return _sum_rows(segment_counts[segments.indices.to_numpy()], segment_offsets)

    def _count_chunk(self, chunk: str) -> tuple[int, ...]:
        return tuple(
            [len(encoder.encode_ordinary(chunk)) for encoder in self._encoders]
        )


def _sum_rows(rows: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [np.diff(sizes_to_offsets(column)[offsets]) for column in rows.T]
    )


def _signed_counts(counts: DataFrame, sign: int) -> DataFrame:
    counts = counts.withColumn("n_docs", lit(1))
    return counts.select(
        *KEY_COLUMNS,
        *(
            (sign * coalesce(name, lit(0)).cast("long")).alias(name)
            for name in MEASURE_COLUMNS
        ),
    )


def _sum_deltas(*deltas: DataFrame) -> DataFrame:
    sums = (
        reduce(DataFrame.unionByName, deltas)
        .groupBy(*KEY_COLUMNS)
        .agg(*(F.sum(name).alias(name) for name in MEASURE_COLUMNS))
    )
    return sums.filter(greatest(*(F.abs(name) for name in MEASURE_COLUMNS)) > 0)
