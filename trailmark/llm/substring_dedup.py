"""Removal of word passages that an earlier document already holds.

Every window of 50 words gets a Rabin-Karp hash.  Documents are dealt into blocks; each block sends
its distinct window hashes, each with its smallest document id, to tasks that own a range of hashes.
Those count in how many documents a hash begins and answer with one bit per hash: whether a smaller id
holds it.  Back in its block, each repeated window joins its neighbours to maximal intervals, which
are cut out.  A passage that a third of all documents share sends one hash per block, not per document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmark.llm.hashing import from_planes, planes, range_edges, split_words, text_bytes, word_windows

BLOCK_BYTES = 8 << 20
_LAST_ID = np.iinfo(np.int64).max
_NONE = np.zeros(1, np.uint64)
_INTERVALS = pa.list_(pa.struct([("first_word", pa.int32()), ("end_word", pa.int32())]))


def _ids(table: pa.Table) -> np.ndarray:
    return table["doc_id"].fill_null(_LAST_ID).to_numpy()


def _distinct(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct hashes in order, the smallest id of each, and where each window's hash stands."""
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    new = np.concatenate(([True], ordered[1:] != ordered[:-1])) if len(ordered) else np.zeros(0, bool)
    place = np.empty(len(hashes), np.int64)
    place[order] = np.cumsum(new) - 1
    firsts = np.flatnonzero(new)
    least = np.minimum.reduceat(ids[order], firsts) if len(firsts) else ids[:0]
    return ordered[firsts], least, place


def remove_repeated_passages(docs: DataFrame, width: int = 50, id_column: str = "doc_id",
                             text_column: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Each document without the words of any window that also begins in a document with a smaller id.

    Returns ``doc_id, n_words, n_removed, removed, kept_text``: ``removed`` lists the maximal intervals
    of removed words, ``kept_text`` joins the others by one space.  Windows are judged on the input.

    A null or empty text has no words and an empty ``kept_text``; a text shorter than the window keeps
    all.  Rows with one id do not remove each other's words; a null id counts as larger than any other.
    An empty table gives an empty result, and further columns of the input are ignored.  Two different
    windows count as equal with a chance of 2**-64.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"),
                        F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    dealt = texts.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)))

    def windows(table: pa.Table):
        data, bounds = text_bytes(table["text"])
        words = split_words(data, bounds)
        found = word_windows(words, width)
        ids = np.repeat(_ids(table), np.diff(found.rows))
        return data, words, found, ids

    def ask(key: tuple, table: pa.Table) -> pa.Table:
        _, _, found, ids = windows(table)
        hashes, least, _ = _distinct(found.hashes, ids)
        edges = range_edges(hashes, blocks)
        used = np.flatnonzero(np.diff(edges))
        return pa.table({
            "hash_range": pa.array(used, pa.int64()),
            "block": pa.array(np.full(len(used), key[0].as_py()), pa.int64()),
            "hashes": pa.array([planes(np.diff(hashes[edges[i]:edges[i + 1]], prepend=_NONE)) for i in used], pa.binary()),
            "ids": pa.array([planes(least[edges[i]:edges[i + 1]]) for i in used], pa.binary()),
        })

    def answer(table: pa.Table) -> pa.Table:
        hashes = [np.cumsum(from_planes(x, np.uint64)) for x in table["hashes"].to_pylist()]
        ids = np.concatenate([from_planes(x, np.int64) for x in table["ids"].to_pylist()])
        _, least, place = _distinct(np.concatenate(hashes), ids)
        repeated = ids > least[place]
        ends = np.cumsum([len(x) for x in hashes])
        bits = [np.packbits(x).tobytes() for x in np.split(repeated, ends[:-1])]
        return pa.table({"hash_range": table["hash_range"], "block": table["block"], "repeated": pa.array(bits, pa.binary())})

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        data, words, found, ids = windows(table)
        hashes, least, place = _distinct(found.hashes, ids)
        edges, elsewhere = range_edges(hashes, blocks), np.zeros(len(hashes), bool)
        for i, bits in zip(answers["hash_range"].to_pylist(), answers["repeated"].to_pylist(), strict=True):
            n = edges[i + 1] - edges[i]
            elsewhere[edges[i]:edges[i + 1]] = np.unpackbits(np.frombuffer(bits, np.uint8), count=n)
        first = found.first_word[elsewhere[place] | (ids > least[place])]
        return _without(table["doc_id"], data, words, first, width)

    asked = dealt.groupBy("block").applyInArrow(ask, "hash_range long, block long, hashes binary, ids binary")
    answers = asked.groupBy("hash_range").applyInArrow(answer, "hash_range long, block long, repeated binary")
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        cut, "doc_id long, n_words long, n_removed long, "
             "removed array<struct<first_word:int,end_word:int>>, kept_text string")


def _without(ids: pa.ChunkedArray, data: np.ndarray, words, first: np.ndarray, width: int) -> pa.Table:
    """The rows without the words covered by windows that begin at the given words."""
    n, rows = len(words.hashes), words.rows
    change = np.zeros(n + 1, np.int64)
    change[first] += 1
    change[first + width] -= 1
    gone = np.cumsum(change[:-1]) > 0
    row_of = np.repeat(np.arange(len(rows) - 1), np.diff(rows))

    edge = np.diff(np.concatenate(([0], gone.astype(np.int8), [0])))
    begins, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    # A run of removed words may cross from one row into the next: part it at the rows' edges.
    inner = rows[1:-1][(rows[1:-1] > 0) & (rows[1:-1] < n)]
    inner = np.unique(inner[gone[inner - 1] & gone[inner]]) if len(inner) else inner
    begins, ends = np.sort(np.concatenate((begins, inner))), np.sort(np.concatenate((ends, inner)))
    owner = row_of[begins] if len(begins) else begins
    origin = rows[owner]
    intervals = pa.StructArray.from_arrays(
        [pa.array((begins - origin).astype(np.int32)), pa.array((ends - origin).astype(np.int32))],
        fields=list(_INTERVALS.value_type))
    removed = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(owner, np.arange(len(rows))).astype(np.int32)), intervals)

    kept = np.flatnonzero(~gone)
    starts, ends = words.starts[kept], words.ends[kept]
    follows = np.concatenate(([False], row_of[kept][1:] == row_of[kept][:-1])) if len(kept) else np.zeros(0, bool)
    mark = np.zeros(len(data) + 1, np.int8)
    mark[starts] += 1
    mark[ends] -= 1
    stay = np.cumsum(mark[:-1], dtype=np.int8).astype(bool)
    spaces = starts[follows] - 1  # a separator stands before every word but a row's first
    out = data.copy()
    out[spaces] = 32
    stay[spaces] = True
    sizes = np.bincount(row_of[kept], (ends - starts) + follows, len(rows) - 1).astype(np.int64)
    offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
    text = pa.StringArray.from_buffers(len(rows) - 1, pa.py_buffer(offsets), pa.py_buffer(out[stay].tobytes()))
    return pa.table({
        "doc_id": ids, "n_words": pa.array(np.diff(rows), pa.int64()),
        "n_removed": pa.array(np.bincount(row_of[gone], minlength=len(rows) - 1).astype(np.int64)),
        "removed": removed, "kept_text": text,
    })
