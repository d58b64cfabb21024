"""A quality score learnt from trusted good documents and unlabelled text.

Web text has no trustworthy bad examples: what nobody marked as good isn't bad.  So the model learns
from positives and unlabelled documents.  The share of good ones among the unlabelled (the class prior)
is estimated first, from how densely each kind fills the top scores of a rough model.  Then the
non-negative unbiased risk is minimised: errors on unlabelled text, less what its good part must cost.

A text is described by how often each of 2,048 groups of byte triples occurs in all of it, and by how
much it repeats itself.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmark.llm.hashing import slices, split_words, text_bytes
from trailmark.llm.sampling import about, about_each, sizes

GROUPS = 2048
#: Bounds of training: documents with each label, and unlabelled ones.
SAMPLE = 4000
#: The score from which a document counts as good.
GOOD = 0.7
_SCALE = 10.0
_FEW_BYTES = 64
FEATURES = GROUPS + 3
_ROUGH_DECAY, _DECAY = 3e-3, 1e-4


def _groups(data: np.ndarray) -> np.ndarray:
    """Group of the byte triple that begins at each byte; spaces follow the end."""
    code = np.full(len(data) + 2, 32, np.uint32)
    code[:-2] = data
    return ((code[:-2] * np.uint32(0x9E3779B1) + code[1:-1] * np.uint32(0x85EBCA77) + code[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(21)).astype(np.intp)


def describe(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of features per text: roots of the share of each group, two measures of repetition, and weight.

    Repetition is how often two triples share a group, and how many words equal the one before them.
    Short texts get smaller shares, as they say less; the weight is the share that a text of one triple would have.
    """
    words = split_words(data, bounds)
    again = np.zeros(len(words.hashes) + 1, np.int64)
    np.cumsum(np.concatenate(([False], words.hashes[1:] == words.hashes[:-1]))[:len(words.hashes)], out=again[1:])
    n_words = np.diff(words.rows)
    stutter = (again[words.rows[1:]] - again[words.rows[:-1]]) / np.maximum(n_words, 8)
    out = np.empty((len(bounds) - 1, FEATURES))
    for i, (first, end) in enumerate(zip(bounds, bounds[1:])):
        n, counts = int(end - first), np.bincount(_groups(data[first:end]), minlength=GROUPS)
        out[i, :GROUPS] = np.sqrt(counts / (n + _FEW_BYTES))
        out[i, GROUPS:] = ((counts @ counts - n) / max(n * (n - 1), 1)) ** 0.5, 2 * stutter[i], (n / (n + _FEW_BYTES)) ** 0.5
    return out


@dataclass
class QualityModel:
    """A linear model over frequencies; ``slope`` and ``shift`` turn its output into log odds."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def output(self, x: np.ndarray) -> np.ndarray:
        return x @ self.weights.astype(x.dtype) + self.bias

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.output(x) + self.shift, -30, 30)))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _centred(x: np.ndarray, typical: np.ndarray) -> np.ndarray:
    """Scaled features less those of the typical text, in single precision, and a column of ones."""
    out = np.ones((len(x), FEATURES + 1), np.float32)
    np.multiply(x[:, -1:], -typical, out=out[:, :-1])
    out[:, :-1] += x
    out[:, :-1] *= _SCALE
    return out


def _descend(good: np.ndarray, mixed: np.ndarray, prior: float | None, steps: int = 400) -> QualityModel:
    """Adam over all examples.  Without a prior: tell good from mixed; with one: the non-negative risk."""
    weights = np.zeros(FEATURES + 1)
    typical = (mixed.mean(0) / mixed[:, -1].mean()).astype(mixed.dtype)
    # Less the typical text of its weight: a text that says little then counts as a typical one.
    good, mixed = (_centred(x, typical) for x in (good, mixed))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        now = weights.astype(np.float32)
        on_good, on_mixed = good @ now, mixed @ now
        a, b = _sigmoid(on_good), _sigmoid(on_mixed)
        if prior is None:
            slope = good.T @ (a - 1) / len(good) + mixed.T @ b / len(mixed)
        else:
            # Logistic losses: in all, the risk is convex where it isn't held at zero.
            bad_risk = np.log1p(np.exp(np.clip(on_mixed, -30, 30))).mean() - prior * np.log1p(np.exp(np.clip(on_good, -30, 30))).mean()
            bad_slope = mixed.T @ b / len(mixed) - prior * (good.T @ a) / len(good)
            # Below zero the model has begun to learn single documents by heart: step back from that.
            slope = prior * (good.T @ (a - 1)) / len(good) + bad_slope if bad_risk >= 0 else -bad_slope
        slope = slope + (_ROUGH_DECAY if prior is None else _DECAY) * weights
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope * slope - square)
        weights -= 0.02 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    own = weights[:-1] * _SCALE
    own[-1] -= own @ typical
    return QualityModel(own, float(weights[-1]))


def estimate_prior(good: np.ndarray, mixed: np.ndarray) -> float:
    """Share of good documents among the mixed, from scores that a model without a prior gives to both.

    Above any score lies at least that share of the mixed times the good ones' part above it.  The bound is
    tightest where only good ones are left; a margin for chance keeps small tops from setting it.
    """
    edges = np.quantile(good, np.linspace(0, 0.9, 91))
    above_good = np.array([(good >= e).mean() for e in edges])
    above_mixed = np.array([(mixed >= e).mean() for e in edges])
    margin = np.sqrt(np.log(100) / 2) * (len(good) ** -0.5 + len(mixed) ** -0.5)
    best = np.argmin((above_mixed + margin) / above_good)
    return float(np.clip(above_mixed[best] / above_good[best], 0.01, 0.99))


def crossed_prior(good: np.ndarray, mixed: np.ndarray) -> float:
    """The estimated prior, with each half of the documents scored by a model of the other half."""
    if min(len(good), len(mixed)) < 4:
        return 0.5
    outputs: tuple[list, list] = ([], [])
    for own in (0, 1):
        rough = _descend(good[1 - own::2], mixed[1 - own::2], None, 150)
        outputs[0].append(rough.output(good[own::2]))
        outputs[1].append(rough.output(mixed[own::2]))
    return float(np.mean([estimate_prior(a, b) for a, b in zip(*outputs, strict=True)]))


def _calibrated(model: QualityModel, x: np.ndarray, labels: np.ndarray, totals: Mapping[int, int]) -> QualityModel:
    """Log odds from the labelled documents, each label at its full number; with only one label, the model's own output stands."""
    if len(set(labels)) < 2:
        return QualityModel(model.weights, model.bias)
    out = model.output(x)
    centre, width = out.mean(), out.std() + 1e-9
    z = np.column_stack([(out - centre) / width, np.ones(len(out))])
    counts = np.where(labels == 1, totals[1] / (labels == 1).sum(), totals[0] / (labels == 0).sum())
    counts /= counts.mean()
    fit = np.zeros(2)
    for _ in range(50):
        p = _sigmoid(z @ fit)
        fit -= np.linalg.solve((z * (counts * p * (1 - p))[:, None]).T @ z / len(z) + 1e-3 * np.eye(2), z.T @ (counts * (p - labels)) / len(z) + 1e-3 * fit)
    return QualityModel(model.weights, model.bias, max(fit[0], 1e-6) / width, fit[1] - fit[0] * centre / width)


def _described(rows: DataFrame) -> DataFrame:
    """``key, label, x``: the features of ``key, text, label`` rows; -1 is no label."""
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch["text"])
            for a, b in slices(bounds):
                x = [row.tobytes() for row in describe(data[bounds[a]:bounds[b]], bounds[a:b + 1] - bounds[a]).astype(np.float32)]
                yield pa.RecordBatch.from_arrays([batch["key"][a:b], batch["label"][a:b], pa.array(x, pa.binary())], names=["key", "label", "x"])

    return rows.select("key", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(F.col("label").cast("int"), F.lit(-1)).alias("label")
                       ).mapInArrow(features, "key long, label int, x binary")


def _examples(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of ``key, label, x`` rows in order of their keys, held once: they fill much of a small worker."""
    keys, labels, parts = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)], [np.zeros((0, FEATURES), np.float32)]
    for batch in batches:
        keys.append(batch["key"].to_numpy(zero_copy_only=False))
        labels.append(batch["label"].to_numpy())
        parts.append(text_bytes(batch["x"])[0].view(np.float32).reshape(-1, FEATURES))
    order = np.argsort(np.concatenate(keys), kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    x, first = np.empty((len(order), FEATURES), np.float32), 0
    parts.reverse()
    while parts:
        part = parts.pop()
        x[place[first:first + len(part)]] = part
        first += len(part)
    return x, np.concatenate(labels)[order]


def _fitted(x: np.ndarray, labels: np.ndarray, totals: Mapping[int, int]) -> QualityModel:
    good, mixed, known = x[labels == 1], x[labels == -1], labels >= 0
    if not len(good) or not len(mixed):
        return QualityModel(np.zeros(FEATURES), 0.0)
    model = _descend(good, mixed, crossed_prior(good, mixed))
    return _calibrated(model, x[known], labels[known].astype(float), totals)


def train_quality(labelled: DataFrame, unlabelled: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  label_column: str = "quality", sample: int = SAMPLE, totals: Mapping[int, int] | None = None) -> QualityModel:
    """A model from documents labelled 1 (good) or 0, and others.  At most 5,000 of each are read by default.

    Where ``labelled`` is itself a sample, ``totals`` says how many documents have each label in all.

    Only the good ones shape the model.  Those labelled 0, if any, help to turn its output into a chance.
    Without good documents every score is the same.
    """
    def rows(table: DataFrame, label) -> DataFrame:
        return table.select(F.col(id_column).cast("long").alias("key"), F.col(text_column).alias("text"), label.cast("int").alias("label"))

    marked = rows(labelled.where(F.col(label_column).isin(0, 1)), F.col(label_column))
    found = sizes(marked, "label")
    totals = totals or found
    examples = about_each(marked, sample, "key", "label", found).union(about(rows(unlabelled, F.lit(None)), sample, "key"))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _fitted(*_examples(batches), totals)
        yield pa.RecordBatch.from_pylist([{"weights": model.weights.tolist(), "rest": [float(v) for v in (model.bias, model.slope, model.shift)]}])

    # One task learns from the bounded sample, so that the driver gets no more than the weights.
    learnt = _described(examples).repartition(1).mapInArrow(fit, "weights array<double>, rest array<double>").first()
    return QualityModel(np.array(learnt.weights), *learnt.rest) if learnt else QualityModel(np.zeros(FEATURES), 0.0)


def _scores(model: QualityModel, texts: pa.Array) -> np.ndarray:
    data, bounds = text_bytes(texts)
    out = np.empty(len(texts))
    for a, b in slices(bounds):
        out[a:b] = model.score(describe(data[bounds[a]:bounds[b]], bounds[a:b + 1] - bounds[a]))
    return out


def score_quality(docs: DataFrame, model: QualityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, score``: the chance from 0 to 1 that each whole text is good.

    A null or empty text scores like a typical one.  Rows with null or repeated ids
    each give a row; other columns are ignored; an empty table gives no rows.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(_scores(model, batch["text"]))], names=["doc_id", "score"])

    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")).mapInArrow(
        score, "doc_id long, score double")


def keep_good(docs: DataFrame, model: QualityModel, least: float = GOOD, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents that score at least so much; all columns stay.  Only the texts go to the Python workers, and none comes back."""
    @F.arrow_udf("boolean")
    def is_good(texts: pa.Array) -> pa.Array:
        return pa.array(_scores(model, texts) >= least)

    return docs.where(is_good(F.col(text_column)))
