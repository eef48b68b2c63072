"""Vectorized NumPy and Arrow helpers for processing batches of texts within a task."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= _MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of an integer or boolean array. Empty segments sum to 0."""
    prefix_sums = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def segment_unique(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each segment, returning the values and the new segment offsets."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return values[unique_indices], np.searchsorted(unique_indices, offsets)


def find_true_runs(
    mask: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return starts and ends of True runs split at ``bounds``, and run counts before each bound."""
    padded = np.pad(mask, 1)
    before, after = padded[:-1], padded[1:]
    is_boundary = before != after
    is_boundary[bounds] = True
    starts = np.flatnonzero(is_boundary & after)
    return starts, np.flatnonzero(is_boundary & before), np.searchsorted(starts, bounds)


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield consecutive slices totaling at most ``target_size``, excluding their last element."""
    starts = np.flatnonzero(
        np.diff(counts_to_offsets(sizes)[:-1] // target_size, prepend=-1)
    ).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of roughly ``chunk_bytes`` bytes to bound a task's memory usage."""
    return slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, chunk_bytes
    )


def unpack_binary(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of ``texts``, treating nulls as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one element per segment of ``values``."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(values.reshape(-1)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


@dataclass(frozen=True)
class Words:
    """A batch of texts tokenized into words on ASCII whitespace.

    ``starts`` and ``ends`` index into ``data``; ``offsets`` holds each text's first word index.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        data, bounds = unpack_binary(texts)
        return cls(
            data,
            *find_true_runs((data != 0x20) & ((data < 0x09) | (data > 0x0D)), bounds)
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def joined(self, mask: np.ndarray) -> pa.Array:
        """Join the words selected by ``mask`` with single spaces, returning one value per text."""
        indices = np.flatnonzero(mask)
        bounds = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        words = pack_binary(self.data, bounds).take(2 * indices)
        word_lists = pa.ListArray.from_arrays(
            np.searchsorted(indices, self.offsets), words
        )
        return pc.binary_join(word_lists, b" ")

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word by summing the hashes of its 8-byte lanes."""
        lengths = self.ends - self.starts
        lane_counts = (lengths + 7) >> 3
        lane_offsets = counts_to_offsets(lane_counts)
        byte_offsets = concat_ranges(0, lane_counts) << 3
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        values = uint64_view[np.repeat(self.starts, lane_counts) + byte_offsets]
        values[lane_offsets[1:] - 1] <<= ((-lengths & 7) << 3).view(np.uint64)
        values = mix64(values + byte_offsets.view(np.uint64) * GOLDEN_RATIO_64)
        return (
            segment_sums(values, lane_offsets)
            + lengths.view(np.uint64) * GOLDEN_RATIO_64
        )


def hash_shingles(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash every shingle of ``width`` words, returning the hashes and per-text offsets.

    A text shorter than ``width`` words yields one shingle; a text with no words yields none.
    """
    counts = np.diff(offsets)
    padded_offsets = counts_to_offsets(counts + width - 1)
    size = padded_offsets[-1]
    padded = np.zeros(size + width, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], counts)] = hashes
    rolling_hashes = padded[:size].copy()
    for step in range(1, width):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += padded[step : step + size]
    counts = np.maximum(counts - width + 1, counts > 0)
    return mix64(
        rolling_hashes[concat_ranges(padded_offsets[:-1], counts)]
    ), counts_to_offsets(counts)
