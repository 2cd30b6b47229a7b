"""Words of text columns as numpy arrays: positions, rows and 64-bit hashes of a whole Arrow batch."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Space, tab, newline, vertical tab, form feed and carriage return end a word.
SEPARATORS = b" \t\n\x0b\x0c\r"
#: An odd multiplier has an inverse modulo 2**64, which lets prefix sums give the hash of any span.
MULTIPLIER = 0x9E3779B97F4A7C15
#: Bytes of text that are hashed at once; the arrays for it take about thirty times as much.
HASHED_AT_ONCE = 1 << 20

IN_WORD = ~np.isin(np.arange(256), list(SEPARATORS))
#: Bytes of a-z and of all characters beyond ASCII.
IN_LETTERS = np.array([97 <= b <= 122 or b >= 128 for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``most_bytes``; a longer text is a slice alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total, start = np.cumsum(sizes), 0
    while start < len(sizes):
        before = total[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(total, before + most_bytes, "right")))
        yield batch.slice(start, end - start)
        start = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in one array, and the offsets of the rows in it; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_spans(
    data: np.ndarray, offsets: np.ndarray, of: np.ndarray = IN_WORD
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every run of the bytes marked in ``of``; no run crosses into the next row."""
    inside = of[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    starts[edges] |= inside[edges]
    ends[edges - 1] |= inside[edges - 1]
    first = np.flatnonzero(starts)
    return first, np.flatnonzero(ends) + 1, np.searchsorted(offsets, first, "right") - 1


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse, modulo 2**64."""
    both = []
    for base in (MULTIPLIER, pow(MULTIPLIER, -1, 1 << 64)):
        factors = np.full(length, base, np.uint64)
        factors[0] = 1
        both.append(np.multiply.accumulate(factors))
    return both[0], both[1]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes of each span; spans are in order and don't overlap."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        origin = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, origin + HASHED_AT_ONCE, "right")))
        length = int(ends[to - 1] - origin)
        powers, inverses = _powers(max(HASHED_AT_ONCE, 1 << length.bit_length()))
        sums = np.zeros(length + 1, np.uint64)
        np.cumsum((data[origin : ends[to - 1]].astype(np.uint64) + np.uint64(1)) * powers[:length], out=sums[1:])
        first, last = starts[at:to] - origin, ends[at:to] - origin
        out[at:to] = (sums[last] - sums[first]) * inverses[first]
        at = to
    return mix(out)


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every word of a text column, with A-Z in lower case."""
    data, offsets = text_bytes(column)
    starts, ends, rows = word_spans(data, offsets)
    return rows, span_hashes(LOWER[data], starts, ends)


def window_hashes(rows: np.ndarray, hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every window of ``width`` words; a row with fewer words has one window, of all of them."""
    if not len(rows):
        return rows, hashes
    total = hashes.copy()
    for k in range(1, width):  # a later word counts where it still belongs to the row
        same = rows[k:] == rows[:-k]
        part = total[:-k]
        part[same] = mix(part[same] * np.uint64(MULTIPLIER) + hashes[k:][same])
    first = np.r_[True, rows[1:] != rows[:-1]]
    whole = np.zeros(len(rows), bool)
    if width <= len(rows):
        whole[: len(rows) - width + 1] = rows[width - 1 :] == rows[: len(rows) - width + 1]
    keep = whole | first
    return rows[keep], total[keep]
