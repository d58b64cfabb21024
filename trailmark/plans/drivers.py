"""What drives conversion: one logistic model over page, element, country and device.

Every value of the four features has a coefficient under a ridge penalty.  Pages, countries and devices are few,
but element texts grow with the data.  Given the other coefficients, an element's own best coefficient depends on its own
rows alone, so tasks find it where those rows are.  The driver takes Newton steps on the few others, for
which each pass returns the slope and curvature with all elements at their best.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARED = ("page_category", "conversion_country", "is_mobile")
OWN = "ui_element"
#: The shared features' values span a square matrix on the driver.
MOST_SHARED_VALUES = 5_000
_CLOSE, _MOST_PASSES = 1e-7, 100


def _chances(scores: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * scores))


def _cells(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row of the batch, codes (intercept first), actions and conversions of every cell."""
    lists = batch["cells"]
    cells = lists.flatten()
    owner = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    codes = np.stack([np.zeros(len(cells), np.int64), *(cells.field(c).to_numpy() for c in SHARED)])
    return owner, codes, cells.field("actions").to_numpy().astype(float), cells.field("conversions").to_numpy().astype(float)


def own_coefficients(base: np.ndarray, owner: np.ndarray, size: int, actions: np.ndarray, conversions: np.ndarray) -> np.ndarray:
    """The best coefficient of each owner, given the score that the other features give its cells."""
    own = np.zeros(size)
    for _ in range(_MOST_PASSES):
        chance = _chances(base + own[owner])
        slope = np.bincount(owner, actions * chance - conversions, size) + own
        step = np.clip(slope / (np.bincount(owner, actions * chance * (1 - chance), size) + 1), -1, 1)
        own -= step
        if np.abs(step).max(initial=0) < _CLOSE / 100:
            break
    return own


def _slopes(batches: Iterator[pa.RecordBatch], shared: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One task's part of the loss, slope and curvature: row 0 holds the loss, row 1 the slope, the others the curvature."""
    n = len(shared)
    loss, slope, curve = 0.0, np.zeros(n), np.zeros((n, n))
    for batch in batches:
        owner, codes, actions, conversions = _cells(batch)
        base = shared[codes].sum(0)
        own = own_coefficients(base, owner, len(batch), actions, conversions)
        score = base + own[owner]
        chance = _chances(score)
        loss += (actions * np.logaddexp(0, score) - conversions * score).sum() + own @ own / 2
        weight = actions * chance * (1 - chance)
        for a in codes:
            slope += np.bincount(a, actions * chance - conversions, n)
            for b in codes:
                np.add.at(curve, (a, b), weight)
        # An element that gives way flattens the curvature along the values that it occurs with.
        total = np.bincount(owner, weight, len(batch)) + 1
        for first in range(0, len(batch), 512):
            inside = (owner >= first) & (owner < first + 512)
            mixed = np.zeros((min(512, len(batch) - first), n))
            for a in codes:
                np.add.at(mixed, (owner[inside] - first, a[inside]), weight[inside])
            curve -= mixed.T @ (mixed / total[first:first + 512, None])
    rows = [np.array([loss]), slope, *curve]
    yield pa.RecordBatch.from_arrays([pa.array(range(n + 2), pa.int32()), pa.array(rows, pa.list_(pa.float64()))], names=["part", "sums"])


def _added(parts: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"part": parts["part"][:1], "sums": [np.sum(np.stack(parts["sums"]), axis=0)]})


def _fit(elements: DataFrame, values: int, share: float) -> np.ndarray:
    """Coefficients of the intercept and the shared values by Newton steps, halved where the loss would rise."""
    at = np.zeros(values + 1)
    at[0] = np.log(share / (1 - share))
    ridge = np.ones(values + 1)
    ridge[0] = 0
    best, step = np.inf, np.zeros(values + 1)
    for _ in range(_MOST_PASSES):
        tried = at - step
        parts = elements.mapInArrow(partial(_slopes, shared=tried), "part int, sums array<double>")
        rows = dict(parts.groupBy("part").applyInPandas(_added, "part int, sums array<double>").collect())
        loss = rows[0][0] + (ridge * tried * tried).sum() / 2
        if loss > best + 1e-9 * abs(best):
            step = step / 2
            continue
        at, best = tried, loss
        slope = np.array(rows[1]) + ridge * at
        step = np.linalg.solve(np.array([rows[i + 2] for i in range(values + 1)]) + np.diag(ridge), slope)
        if np.abs(step).max() < _CLOSE:
            return at - step
    raise RuntimeError("the model of conversion drivers did not converge")


def conversion_drivers(attributed: DataFrame) -> DataFrame:
    """``feature, value, actions, conversions, odds_ratio`` of every page category, element, country and device.

    The model is fitted to the last actions of all sessions: log-odds of a conversion are an intercept plus the
    coefficients of the row's four values, NULL being a value.  Half the sum of squared coefficients is
    added to the negative log-likelihood; the intercept is free.  ``odds_ratio`` is the exponential of the
    coefficient, and NULL if all rows or none are converted.  Element texts may be any number; more than 5,000 values of the
    other features raise ValueError.
    """
    spark = attributed.sparkSession
    cells = (attributed.where("is_last_action_by_session")
             .groupBy(OWN, *[F.col(c).cast("string").alias(c) for c in SHARED])
             .agg(F.count(F.lit(1)).alias("actions"), F.count("broker_id").alias("conversions"))).checkpoint()
    pairs = F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in SHARED]))
    shared = (cells.select("actions", "conversions", pairs).groupBy("feature", "value")
              .agg(F.sum("actions").alias("actions"), F.sum("conversions").alias("conversions"))
              .orderBy("feature", "value").limit(MOST_SHARED_VALUES + 1).collect())
    if len(shared) > MOST_SHARED_VALUES:
        raise ValueError(f"more than {MOST_SHARED_VALUES} page categories, countries and devices")
    actions, conversions = (sum(r[c] for r in shared if r.feature == SHARED[0]) for c in ("actions", "conversions"))
    out = "feature string, value string, actions bigint, conversions bigint, odds_ratio double"
    if conversions in (0, actions):
        own = cells.groupBy(F.lit(OWN).alias("feature"), F.col(OWN).alias("value")).agg(
            F.sum("actions").alias("actions"), F.sum("conversions").alias("conversions"), F.lit(None).cast("double").alias("odds_ratio"))
        return own.unionByName(spark.createDataFrame([(*r, None) for r in shared], out))

    coded = cells
    for feature in SHARED:
        codes = spark.createDataFrame([(r.value, i) for i, r in enumerate(shared, 1) if r.feature == feature], "value string, code int")
        coded = coded.join(codes, F.col(feature).eqNullSafe(F.col("value"))).drop("value", feature).withColumnRenamed("code", feature)
    # An element has at most as many cells as the shared features have combinations.
    elements = coded.groupBy(OWN).agg(F.collect_list(F.struct(*SHARED, "actions", "conversions")).alias("cells")).checkpoint()
    fitted = _fit(elements, len(shared), conversions / actions)

    def own_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, codes, n, k = _cells(batch)
            best = own_coefficients(fitted[codes].sum(0), owner, len(batch), n, k)
            sums = [pa.array(np.bincount(owner, x, len(batch)).astype(np.int64)) for x in (n, k)]
            yield pa.RecordBatch.from_arrays([pa.array([OWN] * len(batch), pa.string()), batch[OWN], *sums, pa.array(np.exp(best))],
                                             names=["feature", "value", "actions", "conversions", "odds_ratio"])

    return elements.mapInArrow(own_rows, out).unionByName(
        spark.createDataFrame([(*r, float(np.exp(c))) for r, c in zip(shared, fitted[1:], strict=True)], out))
