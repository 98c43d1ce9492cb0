"""Contract tests for all operators: empty input, column name conflicts, and no Python UDFs in Spark-native ones."""

import random

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, create_documents_df, random_text
from wattledger.llm.blocks import partition_into_blocks
from wattledger.llm.corpus import resolve_tokenizer_path
from wattledger.llm.exact_dedup import mark_exact_duplicates
from wattledger.llm.jaccard import JaccardJoin
from wattledger.llm.language import identify_languages, train_language_model
from wattledger.llm.line_dedup import remove_repeated_lines
from wattledger.llm.minhash_dedup import MinHashDedup
from wattledger.llm.mixing import mix_sources
from wattledger.llm.piece_model import read_piece_model
from wattledger.llm.pieces import encode_documents
from wattledger.llm.quality import judge_quality
from wattledger.llm.queries import PIECE_MODEL
from wattledger.llm.substring_dedup import remove_repeated_passages
from wattledger.llm.token_counts import count_tokens, read_vocabulary

# Each operator is keyed by one of its output columns.
OPERATORS = {
    "epoch": mix_sources,
    "keep_id": mark_exact_duplicates,
    "kept": judge_quality,
    "score": lambda docs: identify_languages(docs, train_language_model(docs)),
    "n_bytes": lambda docs: count_tokens(
        docs, [read_vocabulary(resolve_tokenizer_path("byte_bpe_50k.tiktoken"))]
    ),
    "component_id": lambda docs: JaccardJoin(docs).components(),
    "n_shingles": lambda docs: MinHashDedup(docs).components(),
    "n_removed": remove_repeated_passages,
    "n_dropped": remove_repeated_lines,
    "n_tokens": lambda docs: encode_documents(
        docs, read_piece_model(resolve_tokenizer_path(PIECE_MODEL))
    ),
}


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("result", OPERATORS)
def test_empty_input_returns_no_rows(spark, result):
    assert (
        OPERATORS[result](create_documents_df(spark, [])).select(result).collect() == []
    )


@pytest.mark.parametrize("result", OPERATORS)
def test_preserves_extra_columns_and_overwrites_output_column(spark, result):
    docs = create_documents_df(
        spark, [(1, random_text(random.Random(20), 60))], partitions=1
    )
    docs = docs.select(
        "*",
        *(
            lit(name).alias(name)
            for name in [*CONFLICTING_COLUMN_NAMES, result.upper()]
        ),
    )
    (row,) = OPERATORS[result](docs).collect()
    assert [row[name] for name in CONFLICTING_COLUMN_NAMES] == CONFLICTING_COLUMN_NAMES
    assert result.upper() not in row and not isinstance(row[result], str)


@pytest.mark.parametrize("result", ["epoch", "keep_id", "kept"])
def test_native_operators_avoid_python_udfs_and_cross_joins(spark, sample, result):
    plan = physical_plan(
        OPERATORS[result](spark.read.parquet(f"{sample}/documents.parquet"))
    )
    assert not [
        node
        for node in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
        if node in plan
    ]


def test_block_size_is_bounded_and_only_side_input_is_shuffled(spark):
    blocks = partition_into_blocks(
        create_documents_df(spark, [(1, "x" * 936)] * 100, partitions=1),
        block_bytes=10_000,
    )
    side_input_df = spark.range(3).toDF("block")
    sizes_df = blocks.visit(
        lambda block, side_input: {"rows": [len(block)]}, "rows long", side_input_df
    )
    assert physical_plan(sizes_df).count("Exchange") == 1
    assert [row.rows for row in sizes_df.collect()] == [10] * blocks.count
