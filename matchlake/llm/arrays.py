"""Executor-side NumPy and Arrow helpers for ragged arrays and word hashing."""

from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# 2^64 divided by the golden ratio: an odd multiplier that spreads its input over all bits.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length lists stored in a flat array. List ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.Array | pa.ChunkedArray) -> Self:
        """Build from an Arrow array of numeric lists, treating null lists as empty."""
        return cls(np.asarray(pc.list_flatten(lists)), list_offsets(lists))

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array, viewing uint64 as int64 because Spark has no unsigned types."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def sizes(self) -> np.ndarray:
        """The length of each list."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of each value's parent list."""
        return np.repeat(np.arange(len(self)), self.sizes)

    @property
    def positions(self) -> np.ndarray:
        """The index of each value within its list."""
        return np.arange(len(self.values)) - np.repeat(self.offsets[:-1], self.sizes)

    def where(self, mask: np.ndarray) -> Self:
        """Filter each list using a boolean mask over the flat values."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def take(self, indices: np.ndarray) -> Self:
        """Select the lists at ``indices``, in the order given."""
        starts = self.offsets[indices]
        ends = self.offsets[indices + 1]
        return RaggedArray(
            self.values[concat_ranges(starts, ends)], sizes_to_offsets(ends - starts)
        )

    def distinct(self) -> Self:
        """Sort each list in ascending order and remove its duplicates."""
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        is_first = np.ones(len(values), bool)
        is_first[1:] = values[1:] != values[:-1]
        is_first[self.offsets[:-1][self.sizes > 0]] = True
        return RaggedArray(values, self.offsets).where(is_first)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights`` per list. ``weights`` must have one entry per value."""
        non_empty = self.sizes > 0
        totals = np.zeros(
            (len(self), *weights.shape[1:]), np.result_type(weights, np.int64)
        )
        totals[non_empty] = np.add.reduceat(
            weights, self.offsets[:-1][non_empty], dtype=totals.dtype
        )
        return totals


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the end offset of the last list."""
    return np.cumulative_sum(sizes, dtype=np.int64, include_initial=True)


def list_offsets(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the offsets of an Arrow list array into its flattened values."""
    return sizes_to_offsets(np.asarray(pc.list_value_length(lists).fill_null(0)))


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, end)`` into one array."""
    offsets = sizes_to_offsets(ends - starts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)


def find_sorted_indices(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in an ascending array, or -1 if it is not found."""
    if not len(sorted_array):
        return np.full(len(values), -1)
    indices = np.searchsorted(sorted_array, values).clip(max=len(sorted_array) - 1)
    return np.where(sorted_array[indices] == values, indices, -1)


def mix64(keys: np.ndarray) -> np.ndarray:
    """Mix uint64 keys so that every output bit depends on every input bit."""
    for shift in (32, 29):
        keys = (keys ^ (keys >> shift)) * GOLDEN_RATIO_64
    return keys ^ (keys >> 32)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Hash each string to a uint64, deterministically across machines."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def split_words(texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
    """Split on ASCII whitespace and return a dictionary of words and each text's indices into it."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    word_ids = RaggedArray(encoded.indices.to_numpy(), list_offsets(tokens))
    return encoded.dictionary, word_ids.where(
        word_ids.values != encoded.dictionary.index("").as_py()
    )


def hash_words(texts: pa.Array) -> RaggedArray:
    """Hash each text's words after ASCII lowercasing. Each distinct word is hashed only once."""
    dictionary, word_ids = split_words(pc.ascii_lower(texts))
    return RaggedArray(hash_strings(dictionary)[word_ids.values], word_ids.offsets)
