"""Word and shingle hashes of whole columns of text, computed with numpy on Arrow buffers.

A word is a run of bytes other than space and the control characters 9 to 13;
A to Z count as lower case.  Equal words have equal 64-bit hashes in every
process.  Texts are handled in slices of a few megabytes, so memory follows the
slice (or the longest single text), not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tidemark.llm.unit_cache import forget_units

SLICE_BYTES = 500_000

# Freeing one large block makes glibc keep later arrays of up to this size for reuse, rather than
# return each to the system and fault its pages in again; that halves the time of the functions below.
np.empty(31 << 20, dtype=np.uint8)

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    v = values.astype(np.uint64, copy=True)
    v ^= v >> np.uint64(30)
    v *= np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    v ^= v >> np.uint64(31)
    return v


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BYTE_VALUE[ord("A"):ord("Z") + 1] = _BYTE_VALUE[ord("a"):ord("z") + 1]
_BYTE_VALUE[_SPACE] = 0
_STEP = np.uint64(0xD1342543DE82EF95)


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """Cut batches into shorter ones, so that Python objects exist for few texts at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES, rows: int = 10_000) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, row offsets) for consecutive slices; a null text is empty."""
    forget_units()  # a worker that encoded texts before needs its memory for arrays now
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    binary = texts.cast(pa.large_string()).cast(pa.large_binary()).fill_null(b"")
    if len(binary) == 0:
        return
    _, offset_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[binary.offset:binary.offset + len(binary) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.empty(0, np.uint8)
    row = 0
    while row < len(binary):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        end = min(end, row + rows, len(binary))
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and each row's range of them (one more entry than rows)."""
    rows = len(offsets) - 1
    inside = ~_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    row_starts = offsets[:-1][offsets[:-1] < len(data)]
    first[row_starts] = inside[row_starts]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(rows + 1, dtype=np.int64)
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    values = _BYTE_VALUE[data[starts[0]:]] * powers(_STEP, int(lengths.max()))[place]
    return mix(np.add.reduceat(values, starts - starts[0])), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, ranges: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words within a row, and each row's range of them.

    A row with fewer words has one shingle, its whole sequence; a row without words has none.
    """
    counts = np.diff(ranges)
    weights = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    padded = np.concatenate([words, np.zeros(width, dtype=np.uint64)])
    total = np.zeros(len(words), dtype=np.uint64)
    for j in range(width):
        total += padded[j:j + len(words)] * weights[j]
    left = np.repeat(ranges[1:], counts) - np.arange(len(words))  # words from here to the row's end
    keep = left >= width
    for short in np.flatnonzero((counts > 0) & (counts < width)):
        a, b = ranges[short], ranges[short + 1]
        total[a] = (words[a:b] * weights[:b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
        keep[a] = True
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    return mix(total[keep]), np.concatenate([[0], np.cumsum(sizes)])


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values (for short arrays several times as fast as ``np.unique``)."""
    ordered = np.sort(values)
    keep = np.empty(len(ordered), dtype=bool)
    keep[:1] = True
    np.not_equal(ordered[1:], ordered[:-1], out=keep[1:])
    return ordered[keep]


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text, its sorted distinct shingle hashes."""
    for _, _, data, offsets in text_slices(texts):
        hashes, ranges = shingle_hashes(*word_hashes(data, offsets), width)
        for a, b in zip(ranges[:-1], ranges[1:]):
            yield distinct(hashes[a:b])
