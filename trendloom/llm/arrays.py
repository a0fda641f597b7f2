"""Task-local helpers for ragged arrays (flat NumPy arrays with offsets) and Arrow conversion."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Target bytes of text per kernel call, independent of Spark's Arrow batch size.
SLICE_BYTES = 2**21


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices of at most ``max_weight``; an oversized element gets its own slice."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_by_bytes(values: pa.Array) -> Iterator[slice]:
    """Yield slices of a string or binary array of about ``SLICE_BYTES`` each."""
    yield from slice_by_weight(
        pc.binary_length(values).fill_null(0).to_numpy(), SLICE_BYTES
    )
    # Without this, a Python worker retains its peak memory until it exits, even while idle.
    pa.default_memory_pool().release_unused()


def unpack_binary(
    values: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat data and value offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return data, (offsets - offsets[0]) // data.itemsize


def pack_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array with one value per segment of ``data``. Inverse of :func:`unpack_binary`."""
    arrays = np.asarray(offsets, np.int64) * data.itemsize, np.ascontiguousarray(data)
    buffers = [None, *map(pa.py_buffer, arrays)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def sliding_uint64(data: np.ndarray, padding: int = 0) -> np.ndarray:
    """Return the 8-byte window at each position as a big-endian integer, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(data) + padding, ">u8", padded, strides=1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    values = values * np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> 32
    return values


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: ``ids`` index ``vocabulary``, and ``offsets`` delimit the texts."""

    vocabulary: list[bytes]
    ids: np.ndarray
    offsets: np.ndarray

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word in the vocabulary."""
        return np.fromiter(map(xxhash.xxh3_64_intdigest, self.vocabulary), np.uint64)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace. A null text produces no words."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary.cast(pa.large_binary()).to_pylist(),
        encoded.indices.to_numpy()[is_word],
        lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()],
    )
