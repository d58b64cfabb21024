"""Near-duplicate embeddings by a forest of random-projection trees.

Each tree splits the vectors again and again at the median of a random projection.  Vectors close to a
split go to both sides, so neighbours seldom part; what one tree parts, another keeps together.
Vectors are compared within leaves only, exactly, and the links of all trees are united.

Splits would cut a group of near copies that is larger than a leaf again and again.  Such groups are found
first, and each gets a leaf of its own: a ball wide enough to hold everything that its core can link with.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmark.llm.components import connected

TREES, SPILL = 6, 0.08
#: The forest is fitted on about so many vectors; every vector is indexed.
SAMPLE = 20_000
#: Vectors a leaf should hold, over all labels, and the side of the tiles in which it is compared.
LEAF_ROWS, TILE_ROWS = 2000, 1024
_FEWEST_TO_SPLIT = 16


@dataclass
class Node:
    """A split: what projects to at most ``high`` goes left, what projects to at least ``low`` goes right."""

    direction: np.ndarray
    low: float
    high: float
    left: Node | int
    right: Node | int


def grow_tree(sample: np.ndarray, leaf: float, rng: np.random.Generator, spill: float = SPILL, leaves: list | None = None) -> Node | int:
    """A tree over the sample; a leaf is its number."""
    leaves = [] if leaves is None else leaves
    if len(sample) > max(leaf, _FEWEST_TO_SPLIT):
        direction = rng.standard_normal(sample.shape[1])
        along = sample @ direction
        low, high = np.quantile(along, [0.5 - spill, 0.5 + spill])
        left, right = sample[along <= high], sample[along >= low]
        if len(left) < len(sample) and len(right) < len(sample):
            return Node(direction, low, high, grow_tree(left, leaf, rng, spill, leaves), grow_tree(right, leaf, rng, spill, leaves))
    leaves.append(None)
    return len(leaves) - 1


def dense_centres(sample: np.ndarray, fewest: float, least_cosine: float) -> np.ndarray:
    """Centres such that each sampled vector with so many links in the sample is as close to one as a link."""
    sample = sample.astype(np.float32)
    links = np.concatenate([np.zeros(0, int), *((sample[i:i + 1000] @ sample.T >= least_cosine).sum(1) for i in range(0, len(sample), 1000))])
    left, centres = links >= fewest, []
    while left.any():
        own = sample[np.argmax(np.where(left, links, -1))]
        near = sample @ own >= least_cosine
        middle = sample[near].mean(0)
        middle /= np.linalg.norm(middle) + 1e-9
        # The middle of the links mostly covers more than the vector itself, but must leave no less covered.
        covered = sample @ middle >= least_cosine
        if (covered & left).sum() < (near & left).sum():
            middle, covered = own, near
        centres.append(middle)
        left &= ~covered
    return np.array(centres, float).reshape(-1, sample.shape[1])


def leaves_of(tree: Node | int, vectors: np.ndarray, rows: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, int]]:
    """Rows of the vectors and the leaf that they fall in, leaf by leaf."""
    rows = np.arange(len(vectors)) if rows is None else rows
    if isinstance(tree, int):
        yield rows, tree
    elif len(rows):
        along = vectors[rows] @ tree.direction
        yield from leaves_of(tree.left, vectors, rows[along <= tree.high])
        yield from leaves_of(tree.right, vectors, rows[along >= tree.low])


def _units(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """List column as rows of length one, in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    vectors = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    vectors /= np.abs(vectors).max(1, keepdims=True)  # else the squares of very large or small ones overflow
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest row that each of n rows reaches by the links between rows a and b."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def link_similar(vectors: DataFrame, least_cosine: float = 0.93, id_column: str = "vec_id", vector_column: str = "embedding",
                 label_column: str = "label", trees: int = TREES, sample: int = SAMPLE, leaf_rows: int = LEAF_ROWS) -> DataFrame:
    """``vec_id, n_links, component_id, kept``: one row per vector.

    Vectors with one label link when their cosine, in double precision, is at least the given one.
    ``n_links`` counts the other vectors linked directly, ``component_id`` is the smallest id that links
    lead to.  No link is reported below the threshold; a few above it are missed where every tree parts a pair.
    A group of near copies larger than a leaf is compared whole, so its work grows with the square of its size.

    Equal vectors are compared once and counted as many.  A null label, and a vector that is null, empty or
    zero or holds a null or non-finite number, link with nothing.  A shorter vector counts as if zeros
    followed.  Ids should be there and unique: rows of one id each count; rows without one stay by themselves.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(label_column).cast("string").alias("label"),
                          F.col(vector_column).cast("array<double>").alias("vector"))
    good = F.expr("vec_id is not null and label is not null and coalesce(exists(vector, x -> x <> 0), false)"
                  " and coalesce(forall(vector, x -> abs(x) < double('infinity')), false)")
    shape = rows.where(good).agg(F.max(F.size("vector")), F.count(F.lit(1))).first()
    dims, n = shape[0] or 1, shape[1]
    usable = rows.where(good).withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(dims) - F.size("vector"))))
    own = usable.groupBy("label", "vector").agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies")).checkpoint()

    seen = own.where(F.pmod(F.xxhash64("first_id"), F.lit(1 << 20)) < int((1 << 20) * min(1.0, sample / max(n, 1))) + 1)
    picked = seen.select("vector").limit(2 * sample).toArrow()["vector"]
    fitted = _units(picked) if len(picked) else np.zeros((0, dims))
    leaf_sample = leaf_rows * len(fitted) / max(n, 1)
    centres = dense_centres(fitted, max(leaf_sample, _FEWEST_TO_SPLIT) / 2, least_cosine)
    # What links with a vector of the core is at most twice a link's angle from the centre.
    reach = 2 * least_cosine ** 2 - 1 - 1e-6 if least_cosine > 0 else -2.0
    rng = np.random.default_rng(11)
    sparse = fitted[~(fitted @ centres.T >= least_cosine).any(1)]
    forest = [grow_tree(sparse, leaf_sample, rng) for _ in range(trees)]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            units = _units(batch["vector"])
            closeness = units @ (centres / np.linalg.norm(centres, axis=1, keepdims=True)).T
            # A vector of a core meets all its links in the ball and needs no tree.
            others = np.flatnonzero(~(closeness >= least_cosine).any(1))
            pairs = [np.nonzero(closeness >= reach)] + [
                (rows, np.full(len(rows), tree << 32 | leaf)) for tree, root in enumerate(forest, 1) for rows, leaf in leaves_of(root, units, others)]
            at, leaf = (np.concatenate(x) for x in zip(*pairs, strict=True))
            order = np.argsort(at, kind="stable")
            ends = np.searchsorted(at[order], np.arange(len(units) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch[c] for c in ("first_id", "label", "copies", "vector")] + [pa.ListArray.from_arrays(pa.array(ends), pa.array(leaf[order]))],
                names=["first_id", "label", "copies", "vector", "leaves"])

    placed = own.select("first_id", "label", "copies", "vector").mapInArrow(
        place, "first_id long, label string, copies long, vector array<double>, leaves array<long>")
    # A leaf of more than one tile's side is cut into blocks, and each pair of blocks is a task of its own.
    spread = placed.withColumn("leaf", F.explode("leaves"))
    blocks = spread.groupBy("label", "leaf").agg(F.ceil(F.count(F.lit(1)) / TILE_ROWS).alias("blocks"))
    tiled = spread.join(blocks, ["label", "leaf"]).withColumn("block", F.pmod(F.xxhash64("first_id"), F.col("blocks"))).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumn(
        "tile_a", F.least("block", "other")).withColumn("tile_b", F.greatest("block", "other"))

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        leaf, a, b = (k.as_py() for k in key[1:])
        units, n = _units(table["vector"]), table.num_rows
        ids, copies, block = (table[c].to_numpy() for c in ("first_id", "copies", "block"))
        first, second = np.flatnonzero(block == a), np.flatnonzero(block == b)
        close = units[first] @ units[second].T >= least_cosine
        one, two = np.nonzero(np.triu(close, 1) if a == b else close)
        one, two = first[one], second[two]
        root = _roots(n, one, two)
        # A pair that meets in several leaves counts in the first of them.
        leaves = table["leaves"].combine_chunks()
        width = int(np.diff(leaves.offsets.to_numpy()).max())
        held = np.full((n, width), -1)
        held[np.arange(width) < np.diff(leaves.offsets.to_numpy())[:, None]] = leaves.flatten().to_numpy()
        held = held[:, ((held >= 0) & (held < leaf)).any(0)]
        counted = np.ones(len(one), bool)
        for i in range(held.shape[1]):
            mine = held[one, i]
            for j in range(held.shape[1]):
                counted &= ~((mine == held[two, j]) & (mine >= 0) & (mine < leaf))
        one, two = one[counted], two[counted]
        links = np.bincount(one, copies[two], n) + np.bincount(two, copies[one], n)
        some = np.flatnonzero((links > 0) | (root != np.arange(n)))
        return pa.table({"first_id": pa.array(ids[some]), "links": pa.array(links[some].astype(np.int64)), "root": pa.array(ids[root[some]])})

    found = tiled.groupBy("label", "leaf", "tile_a", "tile_b").applyInArrow(compare, "first_id long, links long, root long").checkpoint()
    components = connected(found.select(F.col("first_id").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("first_id").agg(F.sum("links").alias("links"))
    groups = own.join(counts, "first_id", "left").join(components.withColumnRenamed("node", "first_id"), "first_id", "left").select(
        "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first_id").alias("component_id"))
    linked = usable.join(groups, ["label", "vector"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(~good).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
