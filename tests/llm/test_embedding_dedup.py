"""Embedding links against brute force: nothing below the threshold, nearly all above it."""

import numpy as np

from trailmark.llm.embedding_dedup import link_similar

from .test_shingle_join import components


def brute_force(ids, vectors, labels, least):
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    a, b = np.nonzero(np.triu((units @ units.T >= least) & (labels[:, None] == labels), 1))
    return {frozenset((ids[i], ids[j])) for i, j in zip(a, b, strict=True)}


def test_finds_nearly_all_links(spark):
    rng = np.random.default_rng(6)
    centres = rng.standard_normal((900, 32))
    vectors = np.repeat(centres, 5, axis=0) + rng.standard_normal((4500, 32)) * rng.choice([0.1, 0.25], (4500, 1))
    labels = rng.integers(0, 2, 4500)
    ids = [3 * i for i in range(4500)]
    table = spark.createDataFrame([(i, v.tolist(), int(k)) for i, v, k in zip(ids, vectors, labels, strict=True)],
                                  "vec_id long, embedding array<float>, label int")
    links = brute_force(ids, vectors.astype(np.float32).astype(float), labels, 0.93)
    degree = dict.fromkeys(ids, 0)
    for pair in links:
        for i in pair:
            degree[i] += 1
    want = components(ids, [tuple(x) for x in links])
    got = link_similar(table, leaf_rows=300).toPandas()
    assert len(got) == len(ids) and len(links) > 1000
    assert (got["n_links"] <= got["vec_id"].map(degree)).all()
    assert got["n_links"].sum() >= 0.97 * 2 * len(links)
    assert (got["component_id"] == got["vec_id"].map(want)).mean() > 0.97


def test_odd_vectors_and_copies(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [1.0, 0.0], 1) for i in range(10, 2600)] + [
        (1, None, 1), (2, [0.0, 0.0], 1), (3, [1.0, None], 1), (4, [nan, 1.0], 1), (5, [1.0, inf], 1), (6, [1.0, 0.0], None), (7, [], 1),
        (8, [1.0, 0.0], 2), (9, [2.0], 1), (3000, [1e30, 1e28], 1), (None, [1.0, 0.0], 1)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, leaf string")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in link_similar(table).collect()}
    assert len(got) == len(rows)
    assert all(got[i] == (0, i, True) for i in range(1, 9)) and got[None] == (0, None, True)
    assert got[9] == (2591, 9, True) and got[10] == got[2599] == got[3000] == (2591, 9, False)
    assert link_similar(table.limit(0)).count() == 0


def test_finds_links_in_a_group_of_many_leaves(spark):
    rng = np.random.default_rng(8)
    centre = rng.standard_normal(64)
    group = centre / np.linalg.norm(centre) + rng.standard_normal((6000, 64)) * 0.03
    vectors = np.concatenate([group, rng.standard_normal((6000, 64))])
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    degree = (units @ units.T >= 0.93).sum(1) - 1
    got = link_similar(table, leaf_rows=200).toPandas().sort_values("vec_id")
    assert degree.sum() > 10_000_000 and (got["n_links"] <= degree).all()
    assert got["n_links"].sum() > 0.99 * degree.sum()
