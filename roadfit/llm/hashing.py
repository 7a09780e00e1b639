"""Word and shingle hashes of whole Arrow batches, computed with numpy.

The text of a batch is one byte buffer, so splitting it into words and hashing every
word are a few array operations instead of a Python loop over words. Buffers are
worked through in pieces of a few megabytes, which bounds the memory of a task however
many or however long the documents are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U64 = np.uint64
#: Text bytes worked on at once, unless one document alone is longer.
PIECE_BYTES = 2 << 20

#: The six ASCII white-space bytes: tab, line feed, vertical tab, form feed, return, space.
SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True

#: A-Z to a-z, every other byte unchanged.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


_BYTE = mix(np.arange(1, 257, dtype=U64) * U64(0x9E3779B97F4A7C15))
_STEP = U64(0x5851F42D4C957F2D)
_BACK = U64(pow(int(_STEP), -1, 1 << 64))
_PLACE = mix(np.arange(1, 65, dtype=U64) * U64(0xD1342543DE82EF95)) | U64(1)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the ``len + 1`` offsets of its rows; null is empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def pieces(offsets: np.ndarray, size: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``size`` bytes of text; a longer row stands alone."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and lengths in bytes of all words of consecutive rows, counted from the first
    row's start, and the ``len + 1`` word offsets of the rows.

    A word is a longest run of bytes that are not ``separators``; it never crosses a row.
    """
    part, bounds = data[offsets[0]:offsets[-1]], offsets - offsets[0]
    inside = ~separators[part]
    before = np.empty_like(inside)
    before[:1] = False
    before[1:] = inside[:-1]
    before[bounds[:-1][bounds[:-1] < len(part)]] = False
    starts = np.flatnonzero(inside & ~before)
    lengths = np.add.reduceat(inside, starts, dtype=np.int64) if len(starts) else starts
    return starts, lengths, np.searchsorted(starts, bounds)


def combined(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A hash of each run of ``values``; the runs follow each other and none is empty."""
    if not len(lengths):
        return np.zeros(0, U64)
    powers = np.full(int(lengths.max()), _STEP)  # place k of a run counts for STEP ** k
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    first = np.cumsum(lengths) - lengths
    place = np.arange(len(values)) - np.repeat(first, lengths)
    return mix(np.add.reduceat(values * powers[place], first) + lengths.astype(U64))


def spans(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A hash of ``values[first:last]`` for each pair of places; the runs may overlap."""
    powers = np.ones((2, len(values) + 1), U64)  # of STEP and of its inverse
    powers[:, 1:] = np.array([[_STEP], [_BACK]])
    np.multiply.accumulate(powers, axis=1, out=powers)
    sums = np.zeros(len(values) + 1, U64)
    np.cumsum(values * powers[0, :-1], out=sums[1:])
    return mix((sums[last] - sums[first]) * powers[1, first] + (last - first).astype(U64))


def words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SPACES,
          fold: np.ndarray = LOWER) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of consecutive rows, and the word offsets of the rows. ``fold``
    maps bytes before hashing."""
    _, lengths, counts = word_spans(data, offsets, separators)
    part = data[offsets[0]:offsets[-1]]
    return combined(_BYTE[fold[part[~separators[part]]]], lengths), counts


def ngrams(hashes: np.ndarray, counts: np.ndarray, size: int, whole: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within each row, and their offsets by row.

    With ``whole``, a row of fewer words gives its whole sequence as one run.
    """
    n = np.diff(counts)
    runs = np.maximum(n - size + 1, 0)
    short = (n > 0) & (n < size) if whole else np.zeros(len(n), bool)
    per_row = runs + short
    ends = np.concatenate([[0], np.cumsum(per_row)])
    first = np.repeat(counts[:-1] - ends[:-1], per_row) + np.arange(ends[-1])
    width = np.repeat(np.minimum(n, size), per_row)
    total = np.zeros(len(first), U64)
    for k in range(size):
        there = width > k
        if there.all():
            total += hashes[first + k] * _PLACE[k]
        else:
            total[there] += hashes[first[there] + k] * _PLACE[k]
    return mix(total + width.astype(U64)), ends


def distinct(values: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's values sorted and without repeats, and their offsets by row."""
    values = values.copy()
    for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True):
        if b - a > 1:
            values[a:b].sort()
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    new[ends[:-1][ends[:-1] < len(values)]] = True
    return values[new], np.concatenate([[0], np.cumsum(new)])[ends]
