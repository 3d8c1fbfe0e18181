"""Byte-level views of Arrow text columns: word spans and string hashes.

All functions work on whole columns with numpy.  Hashes are 64-bit
polynomials over random byte values, mixed at the end; two different strings
share a hash with a chance of about 2**-55 at most.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_CODES = np.random.default_rng(20240331).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.random.default_rng(7).integers(0, 2, 256, dtype=np.uint64)
_FOLDED = _CODES[[b + 32 if 65 <= b <= 90 else b for b in range(256)]]
_IS_GAP = np.zeros(256, dtype=bool)
_IS_GAP[[0x20, *range(0x09, 0x0E)]] = True
#: Bytes hashed at a time, which bounds the temporary arrays.
_STEP = 1 << 21
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection)."""
    high = h >> np.uint64(32)
    h = h ^ high
    for _ in range(2):
        h *= np.uint64(0xD6E8FEB86659FD93)
        np.right_shift(h, np.uint64(32), out=high)
        h ^= high
    return h


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, at least ``n`` of each."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _INVERSE)):
            row = np.full(max(n, _STEP + 4096), base, np.uint64)
            row[0] = 1
            _powers[k] = np.multiply.accumulate(row)
    return _powers[0], _powers[1]


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the n + 1 offsets of its rows; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.large_binary())
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = _IS_GAP) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every word, and the n + 1 word offsets of the rows.

    A word is a longest run of bytes not marked in ``gaps``, by default those
    other than space and 0x09 to 0x0D.
    """
    inside = ~gaps[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """Hash of ``data[start:end]`` for spans in ascending order of their starts."""
    codes, out, at = _FOLDED if fold_case else _CODES, np.empty(len(starts), np.uint64), 0
    while at < len(starts):
        low = int(starts[at])
        upto = max(at + 1, int(np.searchsorted(starts, low + _STEP)))
        high = int(ends[at:upto].max())
        up, down = _power_tables(high - low + 1)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(codes[data[low:high]] * up[: high - low], out=sums[1:])
        a, b = starts[at:upto] - low, ends[at:upto] - low
        out[at:upto] = (sums[b] - sums[a]) * down[a] + (b - a).astype(np.uint64)
        at = upto
    return mixed(out)


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` bytes, equal to ``span_hashes`` of the same runs."""
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    terms = _CODES[data]
    terms *= up[: len(data)]
    np.cumsum(terms, out=sums[1:])
    out = sums[width:] - sums[:-width]
    out *= down[: len(out)]
    out += np.uint64(width)
    return mixed(out)


def run_hashes(items: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive items (one for each start)."""
    n = max(0, len(items) - length + 1)
    out = np.full(n, length, np.uint64)
    for k in range(length):
        out *= _BASE
        out += items[k : k + n]
    return mixed(out)


def row_of(offsets: np.ndarray) -> np.ndarray:
    """For each item, the row that its offsets place it in."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
