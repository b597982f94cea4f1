"""NumPy building blocks for working on many short sequences at once, inside a task."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa

# Odd 64-bit multipliers with well-spread bits, from the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_HASH_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class RaggedArray:
    """Rows of different lengths, end to end: row i is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> Self:
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def from_binary(cls, strings: pa.Array) -> Self:
        """The bytes of Arrow strings, without a copy."""
        _, offsets, data = (strings := strings.cast(pa.large_binary())).buffers()
        offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @classmethod
    def from_lists(cls, lists: pa.Array) -> Self:
        """Arrow lists of numbers; a null list is empty."""
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return cls.of_lengths(lists.flatten().to_numpy(zero_copy_only=False), lengths)

    @classmethod
    def from_parts(cls, parts: Iterable[Self]) -> Self:
        """Whole rows from their parts, each of which goes on where the one before it ended."""
        values, offsets = zip(*((part.values, part.offsets) for part in parts))
        return cls(np.concatenate(values), sum(offsets))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self[row] for row in range(len(self)))

    @property
    def starts(self) -> np.ndarray:
        return self.offsets[:-1]

    @property
    def ends(self) -> np.ndarray:
        return self.offsets[1:]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Each row's sum of ``weights``, which has one number per value."""
        totals = np.zeros(len(self), np.result_type(weights, np.int64))
        filled = self.lengths > 0
        totals[filled] = np.add.reduceat(
            weights, self.starts[filled], dtype=totals.dtype
        )
        return totals

    def take(self, rows: np.ndarray) -> Self:
        starts = self.offsets[rows]
        lengths = self.offsets[rows + 1] - starts
        return self.of_lengths(self.values[concat_ranges(starts, lengths)], lengths)

    def part(self, first: int, end: int) -> Self:
        """The same rows with only the values from ``first`` up to ``end``."""
        return RaggedArray(
            self.values[first:end], np.clip(self.offsets, first, end) - first
        )

    def interleave(self, is_own: np.ndarray, other: Self) -> Self:
        """These rows where ``is_own`` is true and those of ``other`` elsewhere, each in order."""
        values = np.append(self.values, other.values)
        lengths = np.append(self.lengths, other.lengths)
        source = np.where(is_own, np.cumsum(is_own), len(self) + np.cumsum(~is_own)) - 1
        return self.of_lengths(values, lengths).take(source)

    def where(self, kept: np.ndarray) -> Self:
        """The same rows with only the ``kept`` values."""
        return self.of_lengths(self.values[kept], self.sums(kept))

    def tally(self) -> tuple[Self, np.ndarray]:
        """The distinct values of each row, and how often each occurs there."""
        numbers, distinct = factorize(self.values)
        base = max(len(distinct), 1)
        pairs, counts = np.unique(self.owners() * base + numbers, return_counts=True)
        offsets = np.searchsorted(pairs, np.arange(len(self) + 1) * base)
        return RaggedArray(distinct.to_numpy()[pairs % base], offsets), counts

    def joined(self, groups: np.ndarray) -> Self:
        """Row i is the concatenation of the rows from ``groups[i]`` up to ``groups[i + 1]``."""
        return RaggedArray(self.values, self.offsets[groups])

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The starts and ends of the maximal runs of ``inside`` values. None crosses two rows."""
        continues = np.zeros(len(inside) + 1, bool)
        np.logical_and(inside[1:], inside[:-1], out=continues[1:-1])
        continues[self.offsets] = False
        return (
            np.flatnonzero(inside > continues[:-1]),
            np.flatnonzero(inside > continues[1:]) + 1,
        )

    def group(self, values: np.ndarray, positions: np.ndarray) -> Self:
        """Arrange ``values``, found at ascending ``positions``, by the row they were found in."""
        return RaggedArray(values, np.searchsorted(positions, self.offsets))

    def to_binary(self) -> pa.Array:
        """Each row's bytes, as they lie in memory."""
        offsets = self.offsets.astype(np.int64) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_lists(self) -> pa.Array:
        return make_list_array(self.offsets, pa.array(self.values))


def to_arrow(values: np.ndarray | pa.Array | list) -> pa.Array:
    return values if isinstance(values, pa.Array) else pa.array(values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def make_list_array(offsets: np.ndarray, elements: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), elements)


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` for each pair, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows starts, and where the last one ends."""
    differs = np.ones(len(columns[0]) + 1, bool)
    differs[1:-1] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(differs)


def factorize(values: np.ndarray | pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The number of each value among the distinct ones, and those by first appearance."""
    encoded = to_arrow(values).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def factorize_rows(first: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """Number the distinct rows of columns that each count from 0. Nothing is hashed."""
    packed = first
    for column in others:
        base = int(column.max(initial=0)) + 1
        if (int(packed.max(initial=0)) + 1) * base >= 1 << 63:
            packed = factorize(packed)[0]
        packed = packed * base + column
    return factorize(packed)[0]


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers, so that every bit depends on all others."""
    for multiplier in _MIX_MULTIPLIERS:
        values = (values ^ (values >> 31)) * multiplier
    return values ^ (values >> 31)


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``values[start:end]``. Spans in order are hashed many at a time."""
    hashes = np.empty(len(starts), np.uint64)
    for first, end in pairwise(run_offsets(starts // _HASH_BATCH_SIZE)):
        bounds = np.stack([starts[first:end], ends[first:end]])
        low, high = bounds.min(), bounds.max()
        hashes[first:end] = _hash_by_prefix_sums(values[low:high], *(bounds - low))
    return hashes


def _hash_by_prefix_sums(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    powers = np.cumprod(np.full(len(values) + 1, GOLDEN_RATIO_64))
    prefixes = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(powers[:-1] * values, out=prefixes[1:])
    to_origin = np.uint64(pow(int(GOLDEN_RATIO_64), -len(values), 1 << 64))
    polynomials = (
        (prefixes[ends] - prefixes[starts]) * powers[len(values) - starts] * to_origin
    )
    return mix64(polynomials + (ends - starts).astype(np.uint64))


def byte_windows(data: np.ndarray, width: int) -> np.ndarray:
    """The ``width`` bytes, at most 8, from each position as a big-endian number; 0 past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,)) >> np.uint64(
        64 - 8 * width
    )


def extract_substrings(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """The bytes of spans that are in order and do not overlap."""
    bounds = np.append(np.column_stack([starts, ends]).ravel(), len(data))
    return RaggedArray(data, bounds).to_binary().take(np.arange(0, len(bounds) - 1, 2))
