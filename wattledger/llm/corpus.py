"""Corpus I/O helpers and column expressions shared by the operators."""

import os
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    lit,
    regexp_replace,
    split,
    struct,
)

from wattledger.functions import ColumnLike, as_column, alias_columns
from wattledger.session import configure, new_scratch_path

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
MAX_RANK = 2**63 - 1
BATCH_BYTES = 4 << 20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def configure_corpus(spark: SparkSession) -> SparkSession:
    """Apply the library's Spark settings and cap the size of Arrow batches sent to Python workers."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return configure(spark)


def read_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read ``<table>.parquet`` without enforcing a schema."""
    return configure_corpus(spark).read.parquet(f"{data_dir}/{table}.parquet")


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def store(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame in shared scratch storage and read it back, using zstd as it compresses text well.

    Upstream shuffle files are not needed after the write, so shuffle cleanup is enabled to free their disk space.
    """
    spark = configure_corpus(rows.sparkSession)
    path = new_scratch_path(spark, label)
    previous_cleanup = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        rows.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_cleanup)
    return spark.read.schema(rows.schema).parquet(path)


def text_or_empty(text: ColumnLike = "text") -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def words(text: ColumnLike = "text") -> Column:
    """Split text on whitespace into an array of words."""
    return array_remove(split(text_or_empty(text), f"{WHITESPACE_PATTERN}+"), "")


def collapse_whitespace(text: ColumnLike = "text") -> Column:
    """Replace each run of whitespace with one space. The pattern skips single spaces, which need no change."""
    return regexp_replace(
        text_or_empty(text),
        rf"{WHITESPACE_PATTERN}(?:{WHITESPACE_PATTERN}+|(?<!\x20))",
        " ",
    )


def id_sort_key(id_col: ColumnLike = "doc_id") -> Column:
    """Convert an id to a non-null sort key, with null ids sorting last."""
    return coalesce(as_column(id_col).cast("long"), lit(MAX_RANK))


def pack_columns(docs: DataFrame, **extra_cols: ColumnLike) -> DataFrame:
    """Keep ``text``, add ``extra_cols``, and nest the other columns in a ``carried`` struct to avoid name collisions."""
    configure_corpus(docs.sparkSession)
    return docs.select(
        struct("*").dropFields("text").alias("carried"),
        "text",
        *alias_columns(**extra_cols),
    )


def unpack_columns(
    rows: DataFrame, docs: DataFrame, **result_cols: ColumnLike
) -> DataFrame:
    """Reverse ``pack_columns``: select the columns of ``docs`` in their original order, followed by ``result_cols``."""
    input_names = [name for name in docs.columns if name.lower() not in result_cols]
    columns = [
        col("text") if name.lower() == "text" else col("carried")[name]
        for name in input_names
    ]
    return rows.select(
        *alias_columns(**dict(zip(input_names, columns))), *alias_columns(**result_cols)
    )


def apply_preserving_columns(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an operator, keeping only its changes to rows and ``text``. No other column is added or overwritten."""
    return unpack_columns(
        operator(pack_columns(docs, doc_id="doc_id", lang="lang", source="source")),
        docs,
    )
