"""Language identification with a byte-level recurrent network.

Each text is processed in full, as consecutive windows of ``WINDOW_BYTES``. The network labels each byte using
bidirectional context within its window, and a document's probabilities are the mean over its bytes. Fixed-size windows
allow thousands of them to be processed in batches, regardless of text length.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    greatest,
    length,
    lit,
    pmod,
    row_number,
    substring,
    when,
    xxhash64,
)

from wattledger.llm.arrays import (
    sizes_to_offsets,
    offsets_to_group_ids,
    to_text_array,
    find_run_starts,
    to_bytes,
)
from wattledger.llm.byte_gru import PADDING, ByteGru, train
from wattledger.llm.corpus import pack_columns, unpack_columns

UNDETERMINED = "und"
WINDOW_BYTES = 128
_LETTER_PATTERN = r"\p{L}"
_TRAINING_BATCH_SIZE = 48
_INFERENCE_BATCH_SIZE = 256


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its label-to-language mapping. At most a few hundred kilobytes in size."""

    languages: tuple[str, ...]
    network: ByteGru

    def classify(self, texts: pa.Array, spans: bool) -> pa.StructArray:
        """Return each text's most likely language and its probability, plus byte-level language spans if ``spans``."""
        data, offsets = to_bytes(pc.ascii_lower(texts))
        window_offsets = sizes_to_offsets(-(-np.diff(offsets) // WINDOW_BYTES))
        text_ids = offsets_to_group_ids(window_offsets)
        starts = (
            offsets[text_ids]
            + (np.arange(len(text_ids)) - window_offsets[text_ids]) * WINDOW_BYTES
        )
        pooled = np.zeros((len(texts), len(self.languages)))
        labels = np.zeros(len(data) if spans else 0, np.int32)
        for batch_start in range(0, len(text_ids), _INFERENCE_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _INFERENCE_BATCH_SIZE)
            symbols = _extract_windows(
                data, starts[batch], offsets[text_ids[batch] + 1]
            )
            probabilities = self.network.probabilities(symbols)
            valid_mask = symbols != PADDING
            np.add.at(
                pooled,
                text_ids[batch],
                (probabilities * valid_mask[:, None]).sum(axis=0).T,
            )
            if spans:
                labels[starts[batch_start] :][: valid_mask.sum()] = (
                    probabilities.argmax(axis=1).T[valid_mask.T]
                )

        language_names = pa.array(self.languages)
        scores = pooled.max(axis=1) / np.maximum(pooled.sum(axis=1), 1)
        fields = {
            "lang_pred": language_names.take(pooled.argmax(axis=1)),
            "score": pa.array(scores),
        }
        if spans:
            fields["lang_spans"] = _build_language_spans(
                labels, offsets, language_names
            )
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def train_language_model(
    labelled: DataFrame,
    per_language: int = 1000,
    max_examples: int = 20_000,
    excerpt_bytes: int = 2048,
    units: int = 16,
    steps: int = 250,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns, skipping rows with a null language or no letters.

    Training runs on the driver, on a hash-based sample: up to ``per_language`` distinct texts per language and
    ``max_examples`` in total, each cut to an excerpt of up to ``excerpt_bytes``. Duplicate texts count once. If there
    are no usable rows, the model predicts only ``und``.
    """
    examples = _sample_excerpts(labelled, per_language, max_examples, excerpt_bytes)
    languages = sorted({language for language, _ in examples})
    rng = np.random.default_rng(seed)
    network = ByteGru.random(units, len(languages) or 1, rng)
    if len(languages) > 1:
        data, offsets = to_bytes(
            pa.array([excerpt.lower() for _, excerpt in examples], pa.binary())
        )
        labels = np.array([languages.index(language) for language, _ in examples])
        train(network, _training_batches(data, offsets, labels, rng), steps)
    return LanguageModel(tuple(languages or [UNDETERMINED]), network)


def identify_languages(
    docs: DataFrame, model: LanguageModel, spans: bool = False
) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its ``score`` from 0 to 1, based only on the text.

    Texts that are null or have no letters get ``und`` with score 0. Ties go to the language that sorts first. With
    ``spans``, ``lang_spans`` lists the byte ranges with the same predicted language, to reveal mixed-language documents.
    """
    fields = {"lang_pred": "string", "score": "double"}
    if spans:
        fields["lang_spans"] = (
            "array<struct<first_byte: long, n_bytes: long, lang: string>>"
        )

    @arrow_udf(", ".join(f"{name} {data_type}" for name, data_type in fields.items()))
    def classify(texts: pa.Array) -> pa.Array:
        return model.classify(to_text_array(texts), spans)

    text_with_letters = when(col("text").rlike(_LETTER_PATTERN), col("text"))
    # Mark the UDF nondeterministic so Spark does not rerun inference for every reference to its result.
    predictions = pack_columns(
        docs, verdict=classify.asNondeterministic()(text_with_letters)
    )
    results = {name: col("verdict")[name] for name in fields}
    is_known = (results["score"] > 0) & (results["lang_pred"] != UNDETERMINED)
    results["lang_pred"] = when(is_known, results["lang_pred"]).otherwise(UNDETERMINED)
    results["score"] = when(is_known, F.round(results["score"], 4)).otherwise(0.0)
    return unpack_columns(predictions, docs, **results)


def _sample_excerpts(
    labelled: DataFrame, per_language: int, max_examples: int, excerpt_bytes: int
) -> list[tuple[str, bytes]]:
    usable = labelled.filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN)
    )
    usable = usable.select(
        "lang", col("text").cast("binary").alias("bytes"), xxhash64("text").alias("lot")
    )
    # Pick one text per language and hash bucket, which spreads the sampling of a large language over many tasks.
    buckets = usable.groupBy("lang", pmod("lot", lit(per_language)).alias("seat")).agg(
        F.min("lot").alias("lot")
    )
    # Select round-robin across languages, so the limit trims large languages before rare ones.
    language_rank = row_number().over(Window.partitionBy("lang").orderBy("lot"))
    sample_keys = (
        buckets.withColumn("turn", language_rank)
        .orderBy("turn", "lot", "lang")
        .limit(max_examples)
    )
    start = (
        pmod("lot", greatest(length("bytes") - excerpt_bytes + 1, lit(1))).cast("int")
        + 1
    )
    sample = usable.join(broadcast(sample_keys), ["lang", "lot"], "left_semi")
    excerpts = sample.select(
        "lang", substring("bytes", start, excerpt_bytes)
    ).distinct()
    return sorted(
        (language, bytes(excerpt)) for language, excerpt in excerpts.collect()
    )


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a matrix with one column of symbols per start offset, padded past the end of each text."""
    positions = starts + np.arange(WINDOW_BYTES)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.int16(PADDING)
    )


def _training_batches(
    data: np.ndarray, offsets: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of random windows indefinitely. A quarter are spliced with another to teach language boundaries."""
    lengths = np.diff(offsets)
    while True:
        indices = rng.integers(len(labels), size=_TRAINING_BATCH_SIZE)
        starts = offsets[indices] + rng.integers(
            np.maximum(lengths[indices] - WINDOW_BYTES // 4, 1)
        )
        symbols = _extract_windows(data, starts, offsets[indices + 1])
        batch_labels = labels[indices]
        splice_mask = np.arange(WINDOW_BYTES)[:, None] > rng.integers(
            4 * WINDOW_BYTES, size=_TRAINING_BATCH_SIZE
        )
        yield np.where(splice_mask, symbols[:, ::-1], symbols), np.where(
            splice_mask, batch_labels[::-1], batch_labels
        )


def _build_language_spans(
    labels: np.ndarray, offsets: np.ndarray, language_names: pa.Array
) -> pa.Array:
    text_ids = offsets_to_group_ids(offsets)
    starts = find_run_starts(text_ids, labels)
    columns = [
        starts - offsets[text_ids[starts]],
        np.diff(starts, append=len(labels)),
        language_names.take(labels[starts]),
    ]
    spans = pa.StructArray.from_arrays(columns, ["first_byte", "n_bytes", "lang"])
    return pa.ListArray.from_arrays(np.searchsorted(starts, offsets), spans)
