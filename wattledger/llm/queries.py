"""Queries that run the operators on the tables in an input directory, using production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    sha2,
    substring_index,
    trim,
)

from wattledger.functions import ColumnLike, is_true, alias_columns
from wattledger.llm.collocations import mine_collocations, top_collocations
from wattledger.llm.corpus import (
    read_table,
    collapse_whitespace,
    text_or_empty,
    resolve_tokenizer_path,
)
from wattledger.llm.exact_dedup import mark_exact_duplicates
from wattledger.llm.jaccard import JaccardJoin
from wattledger.llm.language import identify_languages, train_language_model
from wattledger.llm.line_dedup import remove_repeated_lines
from wattledger.llm.minhash_dedup import MinHashDedup
from wattledger.llm.mixing import mix_sources
from wattledger.llm.piece_model import read_piece_model
from wattledger.llm.pieces import encode_documents
from wattledger.llm.quality import judge_quality
from wattledger.llm.substring_dedup import remove_repeated_passages
from wattledger.llm.token_counts import (
    TokenTotals,
    count_tokens,
    insert_deltas,
    read_vocabulary,
    update_deltas,
)
from wattledger.llm.warc_reader import read_warc
from wattledger.llm.warc_writer import write_warc
from wattledger.queries import resolve_output_folder

PIECE_MODEL = "piece_bpe_32k.model"
VOCABULARIES = ("byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken")

# DuckDB reference implementations of two of the queries, for the tests to compare against.
EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept, sha256(content) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents)
WINDOW copies AS (PARTITION BY content)
"""
ARCHIVED_PAGES_SQL = """
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
       CASE WHEN payload_bytes >= 100 AND original < page_id THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN record_type = 'revisit' THEN original END AS refers_to
FROM (SELECT page_id, coalesce(html, '') AS payload, min(page_id) OVER (PARTITION BY payload) AS original FROM pages)
"""


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a training mix with the corpus's word count in which no source dominates. Return one row per sample."""
    return mix_sources(read_table(spark, data_dir))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% of rows marked ``held_out``."""
    docs = read_table(spark, data_dir)
    held_out = is_true(crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2)
    predictions = identify_languages(
        docs.select("doc_id", "text"), train_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    marked = mark_exact_duplicates(_texts(spark, data_dir))
    return marked.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        _sha256("normalized_text").alias("text_sha256"),
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    previous_counts: DataFrame | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Add the documents in ``data_dir`` to the token totals stored in ``output_dir``, and return the totals.

    ``data_dir`` serves as the batch id, so a redelivered batch is neither recounted nor added again.
    ``previous_counts`` holds counts already committed for these documents, which are retracted in the same commit.
    """
    vocabularies = [
        read_vocabulary(resolve_tokenizer_path(name, tokenizer_dir))
        for name in VOCABULARIES
    ]
    counts = count_tokens(read_table(spark, data_dir), vocabularies)
    totals = TokenTotals(spark, resolve_output_folder(spark, output_dir))
    totals.commit(
        data_dir,
        (
            insert_deltas(counts)
            if previous_counts is None
            else update_deltas(previous_counts, counts)
        ),
    )
    return totals.read()


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents with a Jaccard similarity of at least 0.85 on four-word shingles."""
    return JaccardJoin(_texts(spark, data_dir), width=4, threshold=0.85).components()


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, read them back, and return a summary of each record."""
    records = read_warc(
        write_warc(
            read_table(spark, data_dir, "pages"),
            resolve_output_folder(spark, output_dir),
        )
    )
    digest = coalesce(sha2("payload", 256), substring_index("declared_digest", ":", -1))
    size = coalesce(length("payload"), "declared_bytes")
    return records.select(
        "page_id",
        *alias_columns(payload_bytes=size, payload_digest=digest),
        "record_type",
        "refers_to"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 50 or more words, keeping them only in their first document, and report removal counts."""
    cleaned = remove_repeated_passages(_texts(spark, data_dir))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        _sha256(trim(collapse_whitespace())).alias("kept_sha256"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines, keeping them only in their first document, and report removal counts."""
    cleaned = remove_repeated_lines(_texts(spark, data_dir))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", _sha256("text").alias("kept_sha256")
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts, filter result, and outlier signals for its language and source."""
    quality_df = judge_quality(
        read_table(spark, data_dir).select("doc_id", "text", "lang", "source"),
        keep_text=False,
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return quality_df.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        array_join("outliers", ",").alias("outliers")
    )


def sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning SHA-256 digests of its token ids and decoded text."""
    model = read_piece_model(resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    decoded = encode_documents(_texts(spark, data_dir), model, packed=True, decode=True)
    digests = sha2("token_ids", 256).alias("ids_sha256"), _sha256("decoded_text").alias(
        "decoded_sha256"
    )
    return decoded.select("doc_id", "n_tokens", *digests)


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language, with counts of the phrase, its two parts and all words."""
    top_phrases = top_collocations(mine_collocations(read_table(spark, data_dir)))
    count_cols = alias_columns(
        a="count", l="left_count", r="right_count", n="corpus_words"
    )
    return top_phrases.select("lang", "rank", "phrase", *count_cols, "score")


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates with a Jaccard similarity of at least 0.8 on word bigrams, and flag the rows to keep."""
    groups = MinHashDedup(_texts(spark, data_dir), width=2, threshold=0.8).components()
    return groups.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir).select("doc_id", "text")


def _sha256(text: ColumnLike) -> Column:
    return sha2(text_or_empty(text), 256)
