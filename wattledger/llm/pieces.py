"""SentencePiece BPE encoding and decoding, using backtracking instead of a priority queue of merges.

A piece sequence is the BPE encoding of its text if and only if re-encoding each adjacent pair yields the same two
pieces (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). The encoder therefore takes the longest
match, falls back to shorter ones while it is incompatible with the previous piece, and backtracks when none fits.
Each prefix has a unique encoding, so a failed position is never retried and encoding runs in linear time.
"""

from collections.abc import Iterator
from contextlib import closing
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8, size

from wattledger.llm.arrays import split_segments, from_bytes, to_text_array, to_bytes
from wattledger.llm.corpus import pack_columns, configure_corpus, unpack_columns
from wattledger.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    PieceModel,
)

_CACHE_ENTRIES = 1 << 18
# surrogateescape maps each invalid byte to a surrogate; SentencePiece emits one replacement character per such byte.
_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")


def encode_documents(
    docs: DataFrame, model: PieceModel, packed: bool = False, decode: bool = False
) -> DataFrame:
    """Tokenize documents, adding ``token_ids`` (including BOS and EOS) and their count ``n_tokens``.

    The ids are an array or, if ``packed``, one binary value of little-endian unsigned 32-bit integers. A null or empty
    text yields only BOS and EOS. Invalid UTF-8 is treated as the replacement character. No shuffle is required.
    ``decode`` also adds the output of ``decode_documents``, avoiding a second Python worker per task.
    """
    fields = {"token_ids": "binary" if packed else "array<int>"} | (
        {"decoded_text": "string"} if decode else {}
    )

    @arrow_udf(", ".join(f"{name} {data_type}" for name, data_type in fields.items()))
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with closing(PieceEncoder(model)) as encoder:
            decoder = PieceDecoder(model)
            for texts in batches:
                ids, offsets = encoder.encode(to_text_array(texts))
                columns = [
                    (
                        from_bytes(ids, offsets, pa.binary())
                        if packed
                        else pa.ListArray.from_arrays(offsets, ids)
                    )
                ]
                if decode:
                    columns.append(
                        pa.array(
                            map(decoder.decode, np.split(ids, offsets[1:-1])),
                            pa.string(),
                        )
                    )
                yield pa.StructArray.from_arrays(columns, list(fields))

    # Mark the UDF as nondeterministic so that Spark does not re-evaluate it for each reference to the ids.
    encoded_df = pack_columns(
        docs, encoded=encode.asNondeterministic()(make_valid_utf8("text"))
    )
    output_cols = {name: col("encoded")[name] for name in fields}
    n_tokens = (
        F.length(output_cols["token_ids"]) / 4
        if packed
        else size(output_cols["token_ids"])
    )
    return unpack_columns(
        encoded_df, docs, **output_cols, n_tokens=n_tokens.cast("long")
    )


def decode_documents(encoded_df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode packed or array ``token_ids`` into ``decoded_text``, which is null for null or out-of-range ids."""

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = PieceDecoder(model)
        for batch in batches:
            yield pa.array(
                [
                    decoder.decode(_flatten_token_ids(ids)) if ids.is_valid else None
                    for ids in batch
                ],
                pa.string(),
            )

    configure_corpus(encoded_df.sparkSession)
    return encoded_df.withColumn(
        "decoded_text", decode.asNondeterministic()("token_ids")
    )


class PieceEncoder:
    """Per-task BPE encoder, backed by an Aho-Corasick automaton and bounded LRU caches."""

    def __init__(self, model: PieceModel):
        self._model = model
        entries = list(enumerate(zip(model.pieces, model.types)))
        self._ids = {
            piece: _pack_uint32(token_id)
            for token_id, (piece, kind) in entries
            if kind == NORMAL
        }
        self._byte_ids = {
            _parse_byte_piece(piece): _pack_uint32(token_id)
            for token_id, (piece, kind) in entries
            if kind == BYTE
        }
        self._scores = {
            piece: model.scores[token_id]
            for token_id, (piece, kind) in entries
            if kind == NORMAL
        }
        self._matcher = ahocorasick.Automaton()
        self._next_shorter = {}
        for piece in self._ids:
            self._matcher.add_word(piece, (len(piece) - 1, piece))
            prefixes = (piece[:length] for length in range(len(piece) - 1, 1, -1))
            self._next_shorter[piece] = next(
                (prefix for prefix in prefixes if prefix in self._ids), piece[0]
            )
        self._matcher.make_automaton()

        # A character boundary is safe to split at if its byte pair occurs in no piece, since no merge can span it.
        self._separable = np.ones((256, 256), bool)
        self._separable[:, 0x80:0xC0] = False
        for pair in {pair for piece in self._ids for pair in pairwise(piece.encode())}:
            self._separable[pair] = False
        self._compatible = lru_cache(_CACHE_ENTRIES)(self._survive_merging)
        self._segment_ids = lru_cache(_CACHE_ENTRIES)(self._encode_segment)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Each distinct segment is encoded only once."""
        texts = pc.replace_substring(texts, SPACE_MARK, " ")
        if self._model.leading_space:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
            )
        data, offsets = to_bytes(texts)
        split_mask = self._separable.ravel()[
            np.roll(data, 1).astype(np.uint16) << 8 | data
        ]
        segments, segment_offsets = split_segments(data, offsets, split_mask)
        unique_segments = segments.dictionary.to_numpy(zero_copy_only=False)
        packed, byte_offsets = to_bytes(
            pa.array(map(self._segment_ids, unique_segments), pa.binary()).take(
                segments.indices
            )
        )
        offsets = byte_offsets[segment_offsets] // 4
        bos_eos_ids = np.tile([self._model.begin_id, self._model.end_id], len(texts))
        ids = np.insert(packed.view("<i4"), np.repeat(offsets, 2)[1:-1], bos_eos_ids)
        return ids, offsets + 2 * np.arange(len(offsets))

    def close(self) -> None:
        """Clear the caches, which form a reference cycle with the encoder and would otherwise outlive the task."""
        self._compatible.cache_clear()
        self._segment_ids.cache_clear()

    def _encode_segment(self, text: str) -> bytes:
        return b"".join(
            [
                self._ids.get(piece) or self._spell(piece)
                for piece in self._backtrack(text)
            ]
        )

    def _spell(self, character: str) -> bytes:
        return b"".join(self._byte_ids[byte] for byte in character.encode())

    def _backtrack(self, text: str) -> list[str]:
        """Split a text into pieces and out-of-vocabulary characters."""
        longest_match = list(text)
        for end_index, (distance_to_start, piece) in self._matcher.iter(text):
            longest_match[end_index - distance_to_start] = piece

        failed_bitset = bytearray(len(text) // 8 + 1)
        stack, position, piece = [""], 0, longest_match[0]
        while True:
            end = position + len(piece)
            if not failed_bitset[end >> 3] >> (end & 7) & 1 and self._compatible(
                stack[-1], piece
            ):
                stack.append(piece)
                if end == len(text):
                    return stack[1:]
                position, piece = end, longest_match[end]
                continue
            while len(piece) == 1:
                failed_bitset[position >> 3] |= 1 << (position & 7)
                piece = stack.pop()
                position -= len(piece)
            piece = self._next_shorter[piece]

    def _survive_merging(self, left: str, right: str) -> bool:
        """Check whether BPE on ``left + right`` (highest score first, leftmost on ties) yields the same two pieces."""
        parts = list(left + right)
        while merges := [
            (-self._scores[pair], index)
            for index, pair in enumerate(map("".join, pairwise(parts)))
            if pair in self._scores
        ]:
            _, index = min(merges)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts == ([left, right] if left else [right])


class PieceDecoder:
    """Decodes token ids using a lookup table from id to bytes."""

    def __init__(self, model: PieceModel):
        special_surfaces = {CONTROL: "", UNKNOWN: model.unknown_surface}
        entries = list(zip(model.pieces, model.types))
        self._surfaces = np.array(
            [
                (
                    bytes([_parse_byte_piece(piece)])
                    if kind == BYTE
                    else special_surfaces.get(kind, piece).encode()
                )
                for piece, kind in entries
            ],
            object,
        )
        self._is_control = np.array(model.types) == CONTROL
        self._loses_space = [
            model.leading_space and kind == NORMAL and piece[0] == " "
            for piece, kind in entries
        ]

    def decode(self, ids: np.ndarray) -> str | None:
        """Decode ids to text, skipping control tokens and stripping the leading space added during encoding."""
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self._surfaces):
            return None
        boundaries = [-1, *np.flatnonzero(self._is_control[ids]), len(ids)]
        runs = [
            ids[control_index + 1 : end]
            for control_index, end in pairwise(boundaries)
            if end > control_index + 1
        ]
        text = "".join(
            _decode_utf8_lossy(b"".join(self._surfaces[run].tolist())) for run in runs
        )
        return text[1:] if runs and self._loses_space[runs[0][0]] else text


def _pack_uint32(value: int) -> bytes:
    return value.to_bytes(4, "little")


def _flatten_token_ids(ids: pa.Scalar) -> np.ndarray:
    if isinstance(ids, pa.BinaryScalar):
        return np.frombuffer(ids.as_buffer(), "<i4")
    return (
        ids.values.fill_null(-1) if ids.values.null_count else ids.values
    ).to_numpy()


def _parse_byte_piece(piece: str) -> int:
    return int(piece.strip("<>"), 16)


def _decode_utf8_lossy(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(_REPLACEMENTS)
