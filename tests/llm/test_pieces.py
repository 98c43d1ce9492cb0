"""Tests comparing the backtracking encoder and the decoder with the sentencepiece library."""

import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import create_documents_df, random_text, with_edge_case_rows
from wattledger.llm.corpus import resolve_tokenizer_path
from wattledger.llm.piece_model import read_piece_model
from wattledger.llm.pieces import (
    PieceDecoder,
    PieceEncoder,
    decode_documents,
    encode_documents,
)
from wattledger.llm.queries import PIECE_MODEL

DETERMINISTIC_SETTINGS = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)


@pytest.fixture(scope="module")
def model():
    return read_piece_model(resolve_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        str(resolve_tokenizer_path(PIECE_MODEL)), add_bos=True, add_eos=True
    )


@pytest.fixture(scope="module")
def encode(model):
    encoder = PieceEncoder(model)

    def encode_batch(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]

    return encode_batch


@pytest.fixture(scope="module")
def decoder(model):
    return PieceDecoder(model)


@DETERMINISTIC_SETTINGS
@given(st.lists(st.text() | st.text(" ▁\n-=.aeht", max_size=80), max_size=4))
def test_encode_matches_sentencepiece_on_arbitrary_text(encode, library, texts):
    assert encode(texts) == [library.encode(text) for text in texts]


def test_encode_matches_sentencepiece_on_concatenated_pieces_and_long_runs(
    encode, library, model
):
    rng = random.Random(16)
    texts = [
        *model.pieces,
        *(
            "".join(rng.choices(model.pieces, k=6)).replace(" ", "")
            for _ in range(3000)
        ),
    ]
    texts += [
        character * length + "x"
        for character in " a-=."
        for length in (*range(70), 5000)
    ]
    assert encode(texts) == library.encode(texts)


@DETERMINISTIC_SETTINGS
@given(
    st.lists(
        st.integers(0, 300)
        | st.integers(0, 31_999)
        | st.sampled_from([1, 2, 198, 172, 28_705]),
        max_size=8,
    )
)
def test_decode_matches_sentencepiece_on_arbitrary_ids(decoder, library, ids):
    assert decoder.decode(np.array(ids, int)) == (library.decode(ids) if ids else "")


@pytest.mark.parametrize("packed", [False, True])
def test_documents_round_trip(spark, model, library, packed):
    rng = random.Random(17)
    rows = with_edge_case_rows(
        [
            random_text(rng, 30),
            random_text(rng, 20_000),
            random_text(rng, 5000).replace(" ", ""),
            "Hello world",
        ]
    )
    decoded_rows = decode_documents(
        encode_documents(create_documents_df(spark, rows), model, packed), model
    ).collect()
    assert len(decoded_rows) == len(rows)
    for row in decoded_rows:
        ids = np.frombuffer(row.token_ids, "<u4").tolist() if packed else row.token_ids
        assert (ids, row.n_tokens, row.decoded_text) == (
            library.encode(row.text or ""),
            len(ids),
            library.decode(ids),
        )


def test_null_and_out_of_vocabulary_ids_decode_to_null(spark, model):
    ids_df = spark.createDataFrame(
        [(None,), ([32_000],), ([-1],), ([1, None],), ([],)], "token_ids array<int>"
    )
    assert [
        row.decoded_text
        for row in decode_documents(ids_df.coalesce(1), model).collect()
    ] == [None] * 4 + [""]


def test_rejects_non_bpe_model(tmp_path):
    # A synthetic model whose trainer spec sets the model type to unigram.
    (tmp_path / "unigram.model").write_bytes(b"\x12\x02\x18\x01")
    with pytest.raises(ValueError, match="not of the merge type"):
        read_piece_model(tmp_path / "unigram.model")
