"""Vectorized NumPy utilities for processing batches of text.

A ragged array is stored as a flat array plus `offsets`: row i is `values[offsets[i]:offsets[i + 1]]`.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


class Spans(NamedTuple):
    """Non-empty byte ranges of `data`, such as words; `offsets` groups them by text."""

    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each span, reading it in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        hashes = mix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(self.sizes, 8)]
        )
        long_spans = np.flatnonzero(self.sizes > 8)
        tail_counts = (self.sizes[long_spans] - 1) // 8
        span_indices = np.repeat(long_spans, tail_counts)
        chunk_offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
        chunk_sizes = np.minimum(self.sizes[span_indices] - chunk_offsets, 8)
        tail_hashes = mix64(
            uint64_view[self.starts[span_indices] + chunk_offsets]
            & _LOW_BYTE_MASKS[chunk_sizes]
        )
        tail_hashes = mix64(tail_hashes + chunk_offsets.view(np.uint64) * _GOLDEN)
        hashes[long_spans] += segment_sums(tail_hashes, sizes_to_offsets(tail_counts))
        return hashes + self.sizes.view(np.uint64) * _GOLDEN

    def strings(self, indices: np.ndarray) -> list[str]:
        """Decode the spans at `indices` to strings."""
        sizes = self.sizes[indices]
        return as_strings(
            self.data[concat_ranges(self.starts[indices], sizes)],
            sizes_to_offsets(sizes),
        ).tolist()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIX_1
    values ^= values >> np.uint64(27)
    values *= _MIX_2
    values ^= values >> np.uint64(31)
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each (start, size) pair."""
    offsets = sizes_to_offsets(sizes)
    positions = np.repeat(starts - offsets[:-1], sizes)
    positions += np.arange(offsets[-1])
    return positions


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row, returning 0 for empty rows. For boolean input, count the true values."""
    dtype = np.int64 if values.dtype == bool else values.dtype
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    sums[non_empty_rows] = np.add.reduceat(values, offsets[non_empty_rows], dtype=dtype)
    return sums


def find_sorted(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in `sorted_keys`, or -1 if it is not found."""
    if not len(sorted_keys):
        return np.full(keys.shape, -1)
    positions = np.searchsorted(sorted_keys, keys)
    return np.where(sorted_keys.take(positions, mode="clip") == keys, positions, -1)


def factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode `keys`, returning the distinct values and each key's index into them."""
    encoded = pc.dictionary_encode(pa.array(keys))
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.intp)


def representative_indices(codes: np.ndarray, num_codes: int) -> np.ndarray:
    """Return the index of one occurrence of each code in `range(num_codes)`."""
    positions = np.empty(num_codes, np.intp)
    positions[codes] = np.arange(len(codes))
    return positions


def utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary array."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return as_binaries(data, offsets).view(pa.large_string())


def as_binaries(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each row."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def as_lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of an Arrow list array, treating null lists as empty."""
    return lists.flatten().to_numpy(), sizes_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def find_runs(data: np.ndarray, offsets: np.ndarray, mask: np.ndarray) -> Spans:
    """Find the maximal runs of bytes where `mask` is true within each text."""
    continues_run = np.zeros(len(data) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    sizes = np.flatnonzero(mask & ~continues_run[1:]) + 1 - starts
    return Spans(data, starts, sizes, np.searchsorted(starts, offsets))


def split_words(texts: pa.Array) -> Spans:
    """Split each text into word spans on ASCII whitespace."""
    data, offsets = utf8_buffers(texts)
    return find_runs(data, offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D)))


def shingles(words: Spans, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes and offsets of `width`-word shingles. A shorter non-empty text yields one shingle."""
    word_counts = np.diff(words.offsets)
    # Zero-pad each text so that shingles never cross document boundaries.
    starts = words.offsets[:-1] + width * np.arange(len(word_counts))
    padded = np.zeros(len(words.starts) + width * (len(word_counts) + 1), np.uint64)
    padded[concat_ranges(starts, word_counts)] = mix64(words.hashes())
    hashes = padded[:-width].copy()
    for shift in range(1, width):
        hashes *= _GOLDEN
        hashes += padded[shift : shift - width]
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    return mix64(hashes[concat_ranges(starts, shingle_counts)]), sizes_to_offsets(
        shingle_counts
    )


def distinct_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate the values in each row."""
    values = values.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    return values[is_first[:-1]], sizes_to_offsets(segment_sums(is_first[:-1], offsets))
