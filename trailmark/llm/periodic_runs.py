"""Periodic runs: stretches of a text in which one phrase repeats four times or more.

A run of period q is a longest stretch whose words equal those q places on.  Periods of up to seven words
are read off by comparing each word with those one to seven places on.  Longer ones come from string
synchronising sets: on scale t (8, 16, 32 ...) a position is chosen when the hash of the t words from it,
or of the t words after those, is the least among all such windows between the two.  The choice depends
on 2t words alone, so a repeating phrase of t to 2t words repeats its chosen positions too, and the
distance between two that follow each other with equal contexts proposes the period.  Windows with a
short period are left out of the choice, as they would fill it with ties.  Every proposal is then
compared word by word and widened as far as it holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmark.llm.hashing import Words, slices, split_words, text_bytes

#: A phrase must fill this many times its own length, and a run this many words.
REPEATS, LEAST_WORDS = 4, 6
_SHORT = 7
_FIRST_SCALE = _SHORT + 1
_NONE = np.uint64(2**64 - 1)
_SLICE_BYTES = 1 << 20
COLLAPSED = "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed_text string"


class Runs(NamedTuple):
    """Runs by start, then period."""

    starts: np.ndarray
    lengths: np.ndarray
    periods: np.ndarray


def _stretches(equal: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and end of each longest stretch of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], equal, [False]))))
    return edges[::2], edges[1::2]


def _short_periods(values: np.ndarray) -> Runs:
    """Stretches of periods of up to seven that hold their phrase three times."""
    found = []
    for period in range(1, min(_SHORT, len(values) - 1) + 1):
        first, end = _stretches(values[period:] == values[:-period])
        enough = end - first >= 2 * period
        found.append((first[enough], (end - first)[enough] + period, np.full(enough.sum(), period)))
    return Runs(*(np.concatenate(x) for x in zip(*found, strict=True))) if found else Runs(*[np.zeros(0, np.int64)] * 3)


def _doubled(names: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all windows of twice the size, from those of the size."""
    h = names[:-size] * np.uint64(0x9E3779B97F4A7C15) + (names[size:] ^ (names[size:] >> np.uint64(31)))
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def _without_short(names: np.ndarray, scale: int, short: Runs) -> np.ndarray:
    """The window hashes, with the greatest value where a window repeats a short phrase three times."""
    hit = (short.lengths >= scale) & (3 * short.periods <= scale)
    if not hit.any():
        return names
    change = np.zeros(len(names) + 1, np.int64)
    np.add.at(change, short.starts[hit], 1)
    np.add.at(change, (short.starts + short.lengths)[hit] - scale + 1, -1)
    return np.where(np.cumsum(change[:-1]) > 0, _NONE, names)


def _synchronising(names: np.ndarray, scale: int) -> np.ndarray:
    """Positions whose own window, or the one after it, has the least hash of all from one to the other."""
    least, width = names, 1
    while width < scale:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[:-1], names[scale:])
    return np.flatnonzero(((least == names[:-scale]) | (least == names[scale:])) & (least != _NONE))


def _proposals(at: np.ndarray, contexts: np.ndarray, scale: int) -> Iterator[tuple[int, int]]:
    """One (position, period) for each stretch in which equal contexts follow each other at one distance."""
    at = at[np.argsort(contexts[at], kind="stable")]
    gaps = np.diff(at)
    paired = (contexts[at[1:]] == contexts[at[:-1]]) & (gaps >= scale) & (gaps < 2 * scale)
    first, period = at[:-1][paired], gaps[paired]
    order = np.lexsort((first, period))
    first, period = first[order], period[order]
    opens = np.ones(len(first), bool)
    opens[1:] = (np.diff(period) != 0) | (np.diff(first) > 2 * scale)
    return zip(first[opens].tolist(), period[opens].tolist(), strict=True)


def _widened(values: np.ndarray, at: int, period: int) -> tuple[int, int, int]:
    """The longest stretch around a position that has the period: start, length, period."""
    start, end, last = at, at, len(values) - period
    step = 64
    while start:
        low = max(0, start - step)
        differ = np.flatnonzero(values[low:start] != values[low + period:start + period])
        if len(differ):
            start = low + int(differ[-1]) + 1
            break
        start, step = low, 2 * step
    step = 64
    while end < last:
        high = min(last, end + step)
        differ = np.flatnonzero(values[end:high] != values[end + period:high + period])
        if len(differ):
            end += int(differ[0])
            break
        end, step = high, 2 * step
    return start, end + period - start, period


def find_runs(values: np.ndarray, longest: int) -> Runs:
    """All runs among 64-bit word values; no text in them has more than ``longest`` words."""
    short = _short_periods(values)
    found, names, scale = [], values, 1
    while REPEATS * max(scale, _FIRST_SCALE) <= longest:
        contexts = _doubled(names, scale)
        if scale >= _FIRST_SCALE:
            chosen = _synchronising(_without_short(names, scale, short), scale)
            found.extend(_widened(values, at, period) for at, period in _proposals(chosen, contexts, scale))
        names, scale = contexts, 2 * scale
    long = np.array(found, np.int64).reshape(-1, 3).T
    starts, lengths, periods = (np.concatenate(x) for x in zip(short, long, strict=True))
    enough = lengths >= np.maximum(LEAST_WORDS, REPEATS * periods)
    starts, lengths, periods = starts[enough], lengths[enough], periods[enough]
    order = np.lexsort((periods, lengths, starts))  # one stretch may be found with multiples of its period
    starts, lengths, periods = starts[order], lengths[order], periods[order]
    new = np.ones(len(starts), bool)
    new[1:] = (np.diff(starts) != 0) | (np.diff(lengths) != 0)
    order = np.lexsort((periods[new], starts[new]))
    return Runs(starts[new][order], lengths[new][order], periods[new][order])


def _parted(words: Words) -> np.ndarray:
    """The words' hashes with a value of its own after each row, so that no run leaves its row."""
    counts, rows = np.diff(words.rows), np.arange(len(words.rows) - 1)
    values = np.empty(len(words.hashes) + len(rows), np.uint64)
    values[words.rows[1:] + rows] = (rows.astype(np.uint64) + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
    values[np.arange(len(words.hashes)) + np.repeat(rows, counts)] = words.hashes
    return values


def _joined(data: np.ndarray, words: Words, kept: np.ndarray, row_of: np.ndarray) -> pa.StringArray:
    """Each row's kept words, joined by one space."""
    kept = np.flatnonzero(kept)
    rows, starts, ends = row_of[kept], words.starts[kept], words.ends[kept]
    spaced = np.concatenate(([False], rows[1:] == rows[:-1]))[:len(rows)]
    edges = np.zeros(len(data) + 1, np.int8)
    edges[starts], out = 1, data.copy()
    edges[ends] -= 1
    stays = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
    stays[starts[spaced] - 1], out[starts[spaced] - 1] = True, 32
    sizes = np.bincount(rows, ends - starts + spaced, len(words.rows) - 1).astype(np.int64)
    offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
    return pa.StringArray.from_buffers(len(sizes), pa.py_buffer(offsets), pa.py_buffer(out[stays].tobytes()))


def _collapsed(ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    data, bounds = text_bytes(texts)
    words = split_words(data, bounds)
    n, counts = len(words.hashes), np.diff(words.rows)
    runs = find_runs(_parted(words), int(counts.max(initial=0)))
    owner = np.searchsorted(words.rows[:-1] + np.arange(len(counts)), runs.starts, "right") - 1
    starts = runs.starts - owner  # places among the words, without the rows' own values between them
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, starts + runs.periods, 1)
    np.add.at(change, starts + runs.lengths, -1)
    text = _joined(data, words, np.cumsum(change[:-1]) == 0, np.repeat(np.arange(len(counts)), counts))
    fields = [pa.array(x.astype(np.int64)) for x in (starts - words.rows[owner], runs.lengths, runs.periods)]
    offsets = np.searchsorted(owner, np.arange(len(counts) + 1)).astype(np.int32)
    listed = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
    return pa.RecordBatch.from_arrays([ids, listed, text], ["doc_id", "runs", "collapsed_text"])


def collapse_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``doc_id, runs, collapsed_text``.

    ``runs`` lists start (word number from 0), length and smallest period of every run, by start and then
    period; ``collapsed_text`` keeps each repeated phrase once, all kept words joined by one space.  Words
    are parted by ASCII white space.  A null or empty text has no runs and collapses to an empty one; null
    ids, repeated rows and ids are treated like any others; an empty table gives no rows; other columns
    are ignored.
    """
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, bounds = text_bytes(batch["text"])
            for first, end in slices(bounds, _SLICE_BYTES):
                part = batch.slice(first, end - first)
                yield _collapsed(part["doc_id"], part["text"])

    return docs.select(F.col(id_column).cast("long").alias("doc_id"),
                       F.col(text_column).alias("text")).mapInArrow(collapse, COLLAPSED)


def run_digests(collapsed: DataFrame) -> DataFrame:
    """Per document the number of runs, the one that repeats its phrase most often, and digests of runs and text."""
    more = "best is null or r.length * best.period > best.length * r.period"
    best = f"""aggregate(runs, cast(null as struct<start:long,length:long,period:long>),
                         (best, r) -> if({more}, r, best))"""
    lines = "array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')"
    return collapsed.withColumn("best", F.expr(best)).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.expr(lines), 256).alias("runs_sha256"), F.sha2("collapsed_text", 256).alias("collapsed_sha256"))
