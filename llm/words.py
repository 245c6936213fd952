"""Vectorised words of a batch of texts, as 64-bit hashes.

Words are runs of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  The operators compare word sequences, never
single words, so a sequence is identified by a 64-bit hash of its words'
hashes.  Everything works on whole Arrow batches; memory per call is bounded
by ``slices``, which cuts a batch into runs of documents of about 1 MB.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
_BYTE = np.arange(1, 257, dtype=np.uint64)
_LOWER = _BYTE.copy()
_LOWER[0x41:0x5B] += 0x20
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> np.ndarray:
    out = np.full(n, _BASE, dtype=np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of runs of whole texts; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def words(data: np.ndarray, offsets: np.ndarray, lower: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of texts laid end to end: each word's hash, first byte and end byte,
    and the number of words before each text (one more entry than texts)."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = _IS_WORD[data]
    begins = inside[1:] & ~inside[:-1]
    ends = ~inside[1:] & inside[:-1]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    touching = cuts[inside[cuts] & inside[cuts + 1]]  # a text that ends and one that begins without white space
    begins[touching] = ends[touching] = True
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    before = np.searchsorted(start, offsets)
    if not len(start):
        return np.empty(0, dtype=np.uint64), start, end, before
    size = end - start
    first = np.cumsum(size) - size
    values = (_LOWER if lower else _BYTE)[data[inside[1:-1]]]
    place = np.arange(len(values), dtype=np.int32)  # a text has less than 2 GB
    place -= np.repeat(first.astype(np.int32), size)
    values *= powers(int(size.max()))[place]
    return mix(np.add.reduceat(values, first)), start, end, before


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every ``width`` consecutive words (also across texts; callers
    drop those), in order."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for k, power in enumerate(powers(width)):
        total += hashes[k:k + n] * power
    return mix(total + np.uint64(width))
