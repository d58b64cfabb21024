"""Word and word-window hashes of whole Arrow text columns, worked out on their UTF-8 bytes.

A word is a run of bytes other than space and ``\\t \\n \\v \\f \\r``.  Its hash is a polynomial over
its bytes modulo 2**64, read as a difference of running sums, so a column of any length costs a few
array passes and no Python object per word.  Window hashes roll over the word hashes in the same way.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD1342543DE82EF95
_STEP = 4096
_SEPARATORS = np.array([32, 9, 10, 11, 12, 13])
_IS_WORD = np.ones(256, bool)
_IS_WORD[_SEPARATORS] = False
_SYMBOLS = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED = _SYMBOLS.copy()
_FOLDED[65:91] = _SYMBOLS[97:123]


class Words(NamedTuple):
    """Words of a text column: hash, first and end byte of each, and each row's first word (one more at the end)."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


class Windows(NamedTuple):
    """Word windows of a text column: hash and first word of each, and each row's first window (one more at the end)."""

    hashes: np.ndarray
    first_word: np.ndarray
    rows: np.ndarray


def _geometric(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64."""
    steps = np.full(max(n, 1), base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


@lru_cache(maxsize=8)
def _powers(base: int, size: int) -> np.ndarray:
    return _geometric(base, size)


def _powers_to(base: int, n: int) -> np.ndarray:
    return _powers(base, max(_STEP, 1 << int(n).bit_length()))[:n]


def _power_at(base: int, exponents: np.ndarray) -> np.ndarray:
    """base**exponent for each exponent, from two short tables."""
    high = _geometric(pow(base, _STEP, 1 << 64), int(exponents.max(initial=0)) // _STEP + 1)
    return high[exponents // _STEP] * _powers(base, _STEP)[exponents % _STEP]


def _mixed(h: np.ndarray) -> np.ndarray:
    """Spreads every bit over the whole word; polynomial hashes are weak in their low bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _ranges(values: np.ndarray, base: int, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Polynomial hash of values[first:end] for each pair."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers_to(base, len(values)), out=sums[1:])
    return _mixed((sums[end] - sums[first]) * _power_at(pow(base, -1, 1 << 64), first))


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and where each row begins (one more at the end); null rows are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[bounds[0]:bounds[-1]], bounds - bounds[0]


def slices(bounds: np.ndarray, most: int = SLICE_BYTES) -> list[tuple[int, int]]:
    """Runs of rows of at most so many bytes each; a longer row stands alone."""
    out, first, n = [], 0, len(bounds) - 1
    while first < n:
        end = max(first + 1, int(np.searchsorted(bounds, bounds[first] + most, "right")) - 1)
        out.append((first, min(end, n)))
        first = min(end, n)
    return out


def split_words(data: np.ndarray, bounds: np.ndarray, fold_case: bool = False) -> Words:
    """Every word of every row.  ``fold_case`` takes A-Z as a-z."""
    parts = []
    for a, b in slices(bounds):
        origin, own = int(bounds[a]), data[bounds[a]:bounds[b]]
        edges = bounds[a:b + 1] - origin
        inside = _IS_WORD[own]
        begins, lasts = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        lasts[:-1] &= ~inside[1:]
        filled = np.flatnonzero(np.diff(edges))
        begins[edges[filled]] = inside[edges[filled]]
        lasts[edges[filled + 1] - 1] = inside[edges[filled + 1] - 1]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(lasts) + 1
        hashes = _ranges((_FOLDED if fold_case else _SYMBOLS)[own], _BYTE_BASE, starts, ends)
        parts.append((hashes, starts + origin, ends + origin))
    if not parts:
        return Words(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(bounds), np.int64))
    hashes, starts, ends = (np.concatenate(x) for x in zip(*parts, strict=True))
    return Words(hashes, starts, ends, np.searchsorted(starts, bounds))


def word_windows(words: Words, width: int, short_rows: bool = False) -> Windows:
    """Every window of ``width`` consecutive words of one row.

    A row with fewer words has none, or with ``short_rows`` its whole sequence as one, if it has a word.
    """
    counts = np.diff(words.rows)
    made = np.maximum(counts - width + 1, (counts > 0).astype(np.int64) if short_rows else 0)
    rows = np.concatenate(([0], np.cumsum(made)))
    first = np.arange(rows[-1]) + np.repeat(words.rows[:-1] - rows[:-1], made)
    end = first + np.repeat(np.minimum(counts, width), made)
    return Windows(_ranges(words.hashes, _WORD_BASE, first, end), first, rows)


def planes(values: np.ndarray) -> bytes:
    """64-bit values as eight planes of bytes, so that equal high bytes lie together and compress."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes()


def from_planes(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).reshape(-1).view(kind)


def range_edges(hashes: np.ndarray, ranges: int) -> np.ndarray:
    """Where each of so many equal ranges of the hash space begins among sorted hashes."""
    inner = np.array([(i << 64) // ranges for i in range(1, ranges)], np.uint64)
    return np.concatenate(([0], np.searchsorted(hashes, inner), [len(hashes)])).astype(np.int64)
