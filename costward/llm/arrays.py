"""Helpers for converting between Arrow binary arrays and flat NumPy arrays within a task."""

import functools
import itertools
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Token ids are serialized as byte strings of little-endian unsigned 32-bit integers.
TOKEN_ID = np.dtype("<u4")


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``values`` and the ``len(values) + 1`` boundary offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``items`` at ``offsets`` (in elements, not bytes) into an Arrow binary array."""
    byte_offsets = np.asarray(offsets, np.int64) * items.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(items)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def concat_ranges(values: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Concatenate the ``values`` between each pair of consecutive bounds into one byte string."""
    data, offsets = flatten_bytes(values)
    return to_binary_array(data, offsets[bounds])


def replace_masked(
    values: pa.Array, mask: np.ndarray, replacements: pa.Array
) -> pa.Array:
    """Return ``values`` with ``replacements`` substituted, in order, where ``mask`` is true."""
    indices = np.arange(len(values))
    indices[mask] = len(values) + np.arange(len(replacements))
    return pa.concat_arrays([values, replacements]).take(indices)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the bytes that are ASCII whitespace."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def is_letter(points: np.ndarray) -> np.ndarray:
    return _letter_lookup_table().take(points)


@functools.cache
def _letter_lookup_table() -> np.ndarray:
    return np.char.isalpha(np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1"))


def splitmix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 output function."""
    mixed = values.astype(np.uint64) + np.uint64(
        (seed + 1) * 0x9E3779B97F4A7C15 % 2**64
    )
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Stream the groups of a partition that is sorted by the integer column ``key``."""

    def split_by_key() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            boundaries = np.flatnonzero(np.diff(batch[key].to_numpy())) + 1
            for start, end in itertools.pairwise([0, *boundaries, len(batch)]):
                yield batch.slice(start, end - start)

    return itertools.groupby(split_by_key(), lambda chunk: chunk[key][0].as_py())
