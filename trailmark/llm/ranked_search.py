"""Ranked lexical search for many queries at once, which share the work on terms that they have in common.

Documents are read once: of each, only the query terms that it holds and how often it holds them are kept.
The terms of each query, in one order for all, are then searched for pairs that lie side by side in several
queries.  Each such pair becomes a shared set, pairs of sets become larger ones, and so on; what is left of
the queries hangs together as a graph.  For every batch of documents the partial scores of a shared set
are summed once and used by all queries above it.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailmark.llm.hashing import slices, split_words, text_bytes

TOP = 50
#: Queries are taken in groups of about this many terms, so that a group's plan stays small at any number of queries.
GROUP_TERMS = 100_000
_TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_UPPER = {code: code + 32 for code in range(65, 91)}
_PARTIAL_SCORES = 1 << 22
_SLICE_BYTES = 1 << 20
#: Each byte as the term splitter sees it: letters of one case, digits, all bytes beyond ASCII, else a space.
_FOLDED = np.array([b if b >= 128 or chr(b).isdigit() or chr(b).islower() else _UPPER.get(b, 32) for b in range(256)], np.uint8)


class Sharing(NamedTuple):
    """Sets of terms as a graph: node n + i is the sum of the two nodes ``sets[i]``, nodes below n are terms."""

    sets: list[tuple[int, int]]
    queries: list[list[int]]


def share_terms(queries: list[list[int]], n_terms: int) -> Sharing:
    """Replaces pairs of neighbours that several queries hold by shared sets, until none is left."""
    held = Counter(term for query in queries for term in query)
    queries = [sorted(query, key=lambda term: (-held[term], term)) for query in queries]
    sets: list[tuple[int, int]] = []
    while True:
        pairs = Counter(pair for query in queries for pair in zip(query, query[1:]))
        number = {}
        for pair, count in pairs.items():
            if count > 1:
                number[pair] = n_terms + len(sets)
                sets.append(pair)
        if not number:
            return Sharing(sets, queries)
        for query in queries:
            i = 0
            while i + 1 < len(query):
                shared = number.get((query[i], query[i + 1]))
                if shared is not None:
                    query[i:i + 2] = [shared]
                i += 1


def _terms_of(text: str | None) -> set[str]:
    return {term.translate(_UPPER) for term in _TERM.findall(text or "")}


def _hashes(terms: list[str]) -> np.ndarray:
    data, bounds = text_bytes(pa.array(terms, pa.string()))
    return split_words(data, bounds).hashes


def _held_terms(docs: DataFrame, terms: list[str]) -> DataFrame:
    """``doc_id, n, terms, times`` of each document: its length in terms, and which of the given ones it holds how often."""
    hashes = _hashes(terms)
    order = np.argsort(hashes)
    known = hashes[order]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch["text"])
            for first, end in slices(bounds, _SLICE_BYTES):
                own = _FOLDED[data[bounds[first]:bounds[end]]]
                words = split_words(own, bounds[first:end + 1] - bounds[first])
                place = np.minimum(np.searchsorted(known, words.hashes), len(known) - 1)
                hit = known[place] == words.hashes
                rows = np.repeat(np.arange(end - first), np.diff(words.rows))[hit]
                keys, times = np.unique(rows * len(known) + order[place[hit]], return_counts=True)
                edges = pa.array(np.searchsorted(keys, np.arange(end - first + 1) * len(known)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, end - first), pa.array(np.diff(words.rows), pa.int64()),
                     pa.ListArray.from_arrays(edges, pa.array(keys % len(known), pa.int32())),
                     pa.ListArray.from_arrays(edges, pa.array(times, pa.int32()))], ["doc_id", "n", "terms", "times"])

    return docs.mapInArrow(read, "doc_id long, n long, terms array<int>, times array<int>")


class _Plan(NamedTuple):
    """What tasks need to score documents for one group of queries."""

    weights: np.ndarray
    sharing: Sharing
    documents: int
    terms: int
    top: int


def _scores(batch: pa.RecordBatch, plan: _Plan) -> Iterator[np.ndarray]:
    """The scores of all documents of a batch for one query after the other."""
    lists, n = batch["terms"], len(batch)
    terms, times = (batch[c].flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
    rows = np.repeat(np.arange(n), np.diff(lists.offsets.to_numpy()))
    length = 50 + 50 * batch["n"].to_numpy() * plan.documents // max(plan.terms, 1)
    parts = plan.weights[terms] * (1_000_000_000 * times // (1000 * times + 20 * length[rows]))
    order = np.argsort(terms, kind="stable")
    rows, parts = rows[order], parts[order]
    edges = np.searchsorted(terms[order], np.arange(len(plan.weights) + 1))
    shared: list[np.ndarray] = []

    def add(total: np.ndarray, node: int) -> None:
        if node < len(plan.weights):
            own = slice(edges[node], edges[node + 1])
            total[rows[own]] += parts[own]
        else:
            total += shared[node - len(plan.weights)]

    for pair in plan.sharing.sets:
        shared.append(np.zeros(n, np.int64))
        for node in pair:
            add(shared[-1], node)
    for query in plan.sharing.queries:
        total = np.zeros(n, np.int64)
        for node in query:
            add(total, node)
        yield total


def _best(ids: np.ndarray, scores: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """The highest scores above 0, equal ones by ascending id."""
    if len(scores) > top:
        keep = scores >= max(1, np.partition(scores, len(scores) - top)[len(scores) - top])
    else:
        keep = scores > 0
    ids, scores = ids[keep], scores[keep]
    order = np.lexsort((ids, -scores))[:top]
    return ids[order], scores[order]


def _candidates(held: DataFrame, plan: _Plan) -> DataFrame:
    """``query, doc_id, score``: the best documents of each task for each query of the group."""
    rows = max(64, _PARTIAL_SCORES // (len(plan.sharing.sets) + 1))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in plan.sharing.queries]
        for batch in batches:
            for first in range(0, len(batch), rows):
                part = batch.slice(first, rows)
                ids = part["doc_id"].to_numpy()
                for query, scores in enumerate(_scores(part, plan)):
                    new = _best(ids, scores, plan.top)
                    best[query] = _best(*(np.concatenate(x) for x in zip(best[query], new)), plan.top)
        sizes = [len(ids) for ids, _ in best]
        columns = [np.repeat(np.arange(len(best)), sizes), *(np.concatenate(x) for x in zip(*best))]
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["query", "doc_id", "score"])

    return held.mapInArrow(search, "query long, doc_id long, score long")


def _group_of(queries: DataFrame, group_terms: int) -> tuple[DataFrame, int]:
    """Queries with their texts in one row each, dealt over groups of about so many terms, and the number of groups."""
    size = queries.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0] // 6
    groups = 1 + size // group_terms
    dealt = F.pmod(F.xxhash64("item_id"), F.lit(groups))
    return queries.groupBy("item_id").agg(F.collect_list("text").alias("texts")).withColumn("part", dealt), groups


def _ranked(candidates: DataFrame, keys: list[str], top: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
    return candidates.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def rank_documents(docs: DataFrame, queries: DataFrame, top: int = TOP, group_terms: int = GROUP_TERMS) -> DataFrame:
    """One row per query and document found: ``item_id, rank, doc_id, score``, the best ``top`` of each query.

    ``docs`` holds ``doc_id, text`` and ``queries`` ``item_id, text``; other columns are ignored.  Terms are runs
    of letters, digits and characters beyond ASCII, only A-Z lower-cased.  A term weighs more the fewer
    documents hold it; its repeats count less and less, and less in long documents.  All is whole-number
    arithmetic after the weights, so results don't depend on how the documents are dealt out.

    Null and empty texts hold no terms and are never found.  Rows of one ``item_id`` (null being one) are one
    query; one without any term found has no rows.  Repeated documents are found as often as they are there;
    a document with a null id counts in all totals but isn't listed.  Empty tables give no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    dealt, groups = _group_of(queries.select("item_id", "text"), group_terms)
    found = [_search_group(texts, dealt.where(F.col("part") == part), top) for part in range(groups)]
    empty = queries.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"),
                           F.lit(0).cast("long").alias("score")).limit(0)
    return reduce(DataFrame.union, [x for x in found if x is not None], empty)


def _search_group(texts: DataFrame, queries: DataFrame, top: int) -> DataFrame | None:
    rows = queries.select("item_id", "texts").collect()
    asked = [set().union(*map(_terms_of, row.texts)) for row in rows]
    terms = sorted(set().union(*asked))
    if not terms:
        return None
    held = _held_terms(texts, terms).checkpoint()
    documents, length = held.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    counts = dict(held.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * counts.get(i, 0) + 1))) for i in range(len(terms))]
    number = {term: i for i, term in enumerate(terms)}
    sharing = share_terms([[number[term] for term in query] for query in asked], len(terms))
    plan = _Plan(np.array(weights, np.int64), sharing, documents, length, top)
    found = _candidates(held.where("doc_id is not null and size(terms) > 0"), plan)
    # Tasks' best documents meet in two steps, so that no single task gets those of all others.
    spread = max(1, math.isqrt(held.rdd.getNumPartitions()))
    some = _ranked(found.withColumn("part", F.spark_partition_id() % spread), ["query", "part"], top)
    names = texts.sparkSession.createDataFrame([(i, row.item_id) for i, row in enumerate(rows)],
                                               f"query long, item_id {queries.schema['item_id'].dataType.simpleString()}")
    return _ranked(some.select("query", "doc_id", "score"), ["query"], top).join(names, "query").select(
        "item_id", "rank", "doc_id", "score")
