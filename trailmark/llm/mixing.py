"""An order of all documents in which every stretch holds the sources at their target weights.

The sources are the leaves of a Huffman tree over their weights.  At each node, two sequences are merged into
one: after t documents, the first of them has given its share of t, rounded.  So a document finds its position
from its rank in its source, by arithmetic along the path to the root, for any number of documents.

A rounding at a node reaches a source in proportion to the source's part of that node.  In a Huffman tree the
nodes above a source weigh at least 1, 1, 2, 3, 5, ... times as much as it does, so all roundings together
keep every source less than two documents from its share.  When a source runs out, its positions stay free,
and the others go on at their weights to each other.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_DOCS = 64
#: Documents of a source that are ranked together.
RANKED_DOCS = 1000
#: Weights are whole parts of about this sum; products of two such sums fit 64 bits.
PARTS = 1 << 30
_PLAN = "array<struct<source_key:string,steps:array<struct<own:bigint,all:bigint,first:int>>,chunks:bigint>>"


def paths(weights: Mapping[str, float]) -> dict[str, list[dict]]:
    """The merges on each source's way to the root: weight of its side, of both, and whether it is the first side."""
    total = sum(weights.values())
    nodes = [(max(1, round(w / total * PARTS)), i) for i, w in enumerate(weights.values())]
    steps: dict[int, tuple[int, dict]] = {}
    heapq.heapify(nodes)
    for parent in range(len(weights), 2 * len(weights) - 1):
        sides = heapq.heappop(nodes), heapq.heappop(nodes)
        both = sides[0][0] + sides[1][0]
        for first, (own, node) in zip((1, 0), sides, strict=True):
            steps[node] = parent, {"own": own, "all": both, "first": first}
        heapq.heappush(nodes, (both, parent))
    out: dict[str, list[dict]] = {}
    for node, source in enumerate(weights):
        out[source] = []
        while node in steps:
            node, step = steps[node]
            out[source].append(step)
    return out


def mix_order(docs: DataFrame, weights: Mapping[str, float] | None = None, id_column: str = "doc_id",
              source_column: str = "source", block_docs: int = BLOCK_DOCS) -> DataFrame:
    """The documents with ``mix_block``, which counts blocks of so many documents in each source, and ``mix_position``.

    Sorted by ``mix_position``, every stretch holds the sources at their weights until one runs out.
    Positions are unique, with gaps behind sources that ran out.  Without ``weights``, a source weighs
    the square root of its size, so small ones come earlier than by chance.  All documents stay, once each.

    Rows without a source are a source of their own, with the key ``None`` in ``weights``.  Repeated rows
    and rows without an id are placed like others.  Columns of the same names are replaced.  A source
    without a positive weight raises ValueError.  An empty table stays empty.  There may be any number of
    sources whose table of names and paths fits in memory.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col(source_column).cast("string")), F.lit(""))
    sizes = {r[0]: r[1] for r in docs.groupBy(key).count().collect()}
    if weights is None:
        shares = {s: n ** 0.5 for s, n in sizes.items()}
    else:
        shares = {"" if s is None else f"={s}": w for s, w in weights.items()}
    if missing := [s[1:] for s in sizes if shares.get(s, 0) <= 0]:
        raise ValueError(f"no positive weight for the sources {missing}")
    steps = paths({s: shares[s] for s in sorted(sizes)})
    plan = json.dumps([{"source_key": s, "steps": steps[s], "chunks": n // RANKED_DOCS + 1} for s, n in sorted(sizes.items())])
    plans = docs.sparkSession.range(1).select(F.inline(F.from_json(F.lit(plan), _PLAN)))

    # Documents are ranked in small chunks of their source, and a chunk starts where those before it end.
    columns = [F.col(c) for c in docs.columns if c not in ("mix_block", "mix_position")]
    dealt = docs.select(F.struct(*columns).alias("row"), key.alias("source_key")).join(F.broadcast(plans.select("source_key", "chunks")), "source_key")
    own_id = F.col(f"row.{id_column}")
    dealt = dealt.withColumn("chunk", F.pmod(F.xxhash64(own_id), F.col("chunks")))
    chunk_key = ["source_key", "chunk"]
    chunks = dealt.groupBy(chunk_key).agg(F.count(F.lit(1)).alias("n"))
    chunks = chunks.selectExpr("source_key as before_key", "chunk as before_chunk",
                               "sum(n) over (partition by source_key order by chunk) - n as before")
    within = F.expr(f"row_number() over (partition by source_key, chunk order by row.`{id_column}`, xxhash64(row)) - 1")
    ranked = dealt.withColumn("within", within).join(
        chunks, (F.col("source_key") == F.col("before_key")) & (F.col("chunk") == F.col("before_chunk")))
    placed = ranked.withColumn("rank", F.col("before") + F.col("within")).join(F.broadcast(plans.select("source_key", "steps")), "source_key")
    # The merged place of a side's document is (2 at + 1) all / (2 own), rounded down; whole turns apart, so that no product overflows.
    position = F.expr("aggregate(steps, rank, (at, s) -> (2 * at + 1) div (2 * s.own) * s.all"
                      " + ((2 * at + 1) % (2 * s.own) * s.all - s.first) div (2 * s.own))")
    return placed.select("row.*", F.floor(F.col("rank") / block_docs).alias("mix_block"), position.alias("mix_position"))


def laid_out(mixed: DataFrame) -> DataFrame:
    """A table with ``mix_position`` in its order: partition after partition, row after row.

    Files are not read back in the order in which they were written, so what needs the order calls this after reading.
    """
    return mixed.repartitionByRange("mix_position").sortWithinPartitions("mix_position")


def in_mixed_order(docs: DataFrame, weights: Mapping[str, float] | None = None, id_column: str = "doc_id",
                   source_column: str = "source") -> DataFrame:
    """The documents themselves, laid out in mixed order."""
    return laid_out(mix_order(docs, weights, id_column, source_column)).select(*docs.columns)
