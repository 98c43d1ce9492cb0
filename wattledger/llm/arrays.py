"""Vectorized NumPy and Arrow helpers for processing batches of texts on executors.

The elements of all texts are stored in one flat array. ``offsets`` has one more entry than there are texts, and the
elements of text ``i`` are the slice ``offsets[i]:offsets[i + 1]``.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
_SECOND_MULTIPLIER = 0x94D049BB133111EB


def to_text_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Convert a text column to a single string array, replacing nulls with empty strings."""
    texts = column.cast(pa.string()).fill_null("")
    return texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive groups with the given sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, which must not contain nulls."""
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(strings) + 1, 4 * strings.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a string or binary array from the raw bytes of ``data``, split at the given element offsets."""
    offsets_buffer = pa.array(offsets * data.itemsize).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        data_type,
        len(offsets) - 1,
        [None, offsets_buffer, pa.py_buffer(np.ascontiguousarray(data))],
    )


def from_rows(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def split_segments(
    data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts before each byte set in ``split_mask``. Return the dictionary-encoded segments and per-text offsets."""
    split_mask = np.append(split_mask, True)
    split_mask[offsets] = True
    segment_offsets = np.flatnonzero(split_mask)
    return from_bytes(
        data, segment_offsets, pa.string()
    ).dictionary_encode(), np.searchsorted(segment_offsets, offsets)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(strings))


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each word, and the per-text offsets into those hashes."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    is_word = codes != encoded.dictionary.index("").as_py()
    return (
        hash_strings(encoded.dictionary)[codes[is_word]],
        sizes_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which each output bit depends on all input bits."""
    values = (values ^ values >> 30) * _FIRST_MULTIPLIER
    values = (values ^ values >> 27) * _SECOND_MULTIPLIER
    return values ^ values >> 31


def hash_windows(hashes: np.ndarray, window_size: int, seed: int = 0) -> np.ndarray:
    """Hash the sliding window starting at each position. Callers must skip windows that cross a text boundary."""
    hashes, span = hashes + seed, 1
    while span < window_size:
        step = min(span, window_size - span)
        hashes = mix_hash64(hashes * _GOLDEN + np.roll(hashes, -step))
        span += step
    return hashes


def valid_window_mask(offsets: np.ndarray, window_size: int) -> np.ndarray:
    """Return a mask of the positions where a window of ``window_size`` elements fits within its text."""
    return np.arange(window_size, offsets[-1] + window_size) <= np.repeat(
        offsets[1:], np.diff(offsets)
    )
