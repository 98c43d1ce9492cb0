"""End-to-end tests for the corpus pipeline, with each stage running on the previous stage's output."""

import random

from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpora import (
    row_multiset,
    create_documents_df,
    random_text,
    with_edge_case_rows,
)
from wattledger.llm.corpus import store


def test_each_stage_takes_effect_and_preserves_input_columns(spark, tmp_path):
    rng = random.Random(21)
    original = random_text(rng, 200)
    footer = "all rights reserved by nobody"
    rows = [
        (
            doc_id,
            f"{random_text(rng, 80)}\n{footer}",
            "en",
            "rare" if doc_id > 59 else "hot",
        )
        for doc_id in range(66)
    ]
    rows += [
        (100, original, "en", "rare"),
        (101, f"{original} more", "en", "hot"),
        (102, "too short", "en", "hot"),
    ]
    rows += [(103, random_text(rng, 80).replace(" ", "### "), "en", "hot"), rows[5]]
    lines = [random_text(rng, 10) for _ in range(20)]
    rows += [
        (104, "\n".join(lines), "en", "hot"),
        (105, "\n".join(lines) + " edited", "en", "rare"),
    ]
    extra_columns = {
        name: lit("mine")
        for name in ("kept", "n_lines", "epoch", "decoded_text", "carried")
    }
    results = [create_documents_df(spark, rows).withColumns(extra_columns)]
    for name, stage in corpus_pipeline.STAGES:
        results.append(store(stage(spark, results[-1], str(tmp_path)), name))
    docs_df, filtered_df, cleaned_df, deduped_df, mixed_df, encoded_df = results

    assert all(
        df.dtypes == docs_df.dtypes
        and set(row_multiset(df, *extra_columns)) == {("mine",) * 5}
        for df in results[:-1]
    )
    assert row_multiset(docs_df, "doc_id") - row_multiset(filtered_df, "doc_id") == {
        (102,): 1,
        (103,): 1,
    }
    assert row_multiset(cleaned_df, "doc_id") == row_multiset(filtered_df, "doc_id")
    assert [
        row.doc_id
        for row in cleaned_df.collect()
        if footer in row.text or row.n_chars != len(row.text)
    ] == [0]
    assert row_multiset(cleaned_df, "doc_id") - row_multiset(deduped_df, "doc_id") == {
        (101,): 1,
        (5,): 1,
    }
    source_counts = row_multiset(mixed_df, "source")
    assert (
        source_counts[("rare",)] == 14
        and source_counts[("hot",)] < 60
        and (105,) not in row_multiset(mixed_df, "doc_id")
    )
    assert set(row_multiset(encoded_df, "decoded_text")) == {("mine",)}
    assert row_multiset(
        encoded_df.filter("round_trips AND n_tokens = size(token_ids)"), "doc_id"
    ) == row_multiset(mixed_df, "doc_id")


def test_handles_edge_case_rows_and_very_long_document(spark, tmp_path):
    rng = random.Random(22)
    texts = [random_text(rng, length) for length in (60, 70, 80, 90, 30_000)]
    rows = [(*row, None, None) for row in with_edge_case_rows(texts)]
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert row_multiset(corpus_pipeline.run(spark, str(tmp_path)), "n_chars") == {
        (len(text),): 1 for text in texts
    }


def test_handles_empty_input(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
