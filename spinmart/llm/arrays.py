"""Ragged arrays stored as flat values and offsets, for fast text processing in NumPy and Arrow."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

_SPLITMIX_STEPS = (
    (30, 0xBF58476D1CE4E5B9),
    (27, 0x94D049BB133111EB),
)  # SplitMix64 constants.


def sizes_to_offsets(sizes) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def flatten(texts: pa.Array, dtype: type = np.uint8) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code units and offsets of the strings, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    code_units = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return code_units, (offsets - offsets[0]) // code_units.itemsize


def to_binary_array(code_units: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from code units and offsets without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets * code_units.itemsize),
        pa.py_buffer(code_units),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in _SPLITMIX_STEPS:
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


class WordCache:
    """Memoizes an expensive function per distinct word across all batches in a task.

    The cache is cleared once it exceeds ``capacity`` words. Eviction does not affect results.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], capacity: int = 250_000
    ):
        self._compute = compute
        self._capacity = capacity
        self._words: list[pa.Array] = []
        self._results: list[pa.Array] = []

    def __call__(self, words: pa.Array) -> pa.Array:
        num_cached = sum(map(len, self._words))
        if num_cached > self._capacity:
            self._words, self._results, num_cached = [], [], 0
        encoded = pa.concat_arrays([*self._words, words]).dictionary_encode()
        results = pa.concat_arrays(
            [*self._results, self._compute(encoded.dictionary[num_cached:])]
        )
        self._words, self._results = [encoded.dictionary], [results]
        return results.take(encoded.indices[num_cached:])
