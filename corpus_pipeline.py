"""Pipeline from raw documents to training token ids: filter, deduplicate, mix and tokenize.

Each stage takes a session, the previous stage's output and the input directory. All stages except the last preserve
their input columns, including extra ones. Every stage accepts an empty table and null or duplicate ids, and processes
each text in full without truncation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from wattledger.llm.corpus import (
    pack_columns,
    read_table,
    unpack_columns,
    store,
    text_or_empty,
    resolve_tokenizer_path,
    apply_preserving_columns,
    words,
)
from wattledger.llm.jaccard import JaccardJoin
from wattledger.llm.line_dedup import remove_repeated_lines
from wattledger.llm.mixing import mix_sources
from wattledger.llm.piece_model import read_piece_model
from wattledger.llm.pieces import encode_documents
from wattledger.llm.quality import judge_quality
from wattledger.llm.queries import PIECE_MODEL

MIN_WORDS = 50


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Duplicate rows are treated alike."""
    return apply_preserving_columns(
        docs, lambda df: judge_quality(df, min_words=MIN_WORDS).filter("kept")
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each line only under the smallest id containing it, and update ``n_chars``. Emptied rows are retained."""
    return apply_preserving_columns(docs, remove_repeated_lines).withColumn(
        "n_chars", length("text").cast("long")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per group of exact or near duplicates. Texts with no words are always retained."""
    return JaccardJoin(docs, width=5, threshold=0.8).representatives()


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, returning one row per sample.

    A source's last sample may exceed its quota. Texts shorter than ``MIN_WORDS`` are never sampled, which excludes
    the fragments of near duplicates left by line deduplication.
    """
    n_words = size(words())
    return apply_preserving_columns(
        docs, lambda df: mix_sources(df, tokens=when(n_words >= MIN_WORDS, n_words))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and ``round_trips`` (whether decoding restores the text).

    Null text is treated as empty. Input columns with any of these three names are overwritten; others are preserved.
    """
    encoded = encode_documents(
        pack_columns(docs),
        read_piece_model(resolve_tokenizer_path(PIECE_MODEL)),
        decode=True,
    )
    round_trips = col("decoded_text") == text_or_empty()
    return unpack_columns(
        encoded,
        docs.drop("text"),
        token_ids="token_ids",
        n_tokens="n_tokens",
        round_trips=round_trips,
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("source_mixture", balance_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents.parquet``, materializing each stage's output in shared scratch storage."""
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
