"""Language identification by a small bidirectional recurrent network over bytes.

Two gated recurrent layers read a text's bytes, one from each end, and label every byte with a chance
for each language; a document's chances are the means over its bytes.  The network is trained with numpy
by backpropagation through time on a bounded sample and then reads every text whole, in windows of 64 bytes
that thousands of texts share a step for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmark.llm.hashing import text_bytes
from trailmark.llm.sampling import chance

WINDOW, UNITS = 64, 8
#: Bounds of training: passages over all languages or of each language, whichever makes more, and characters of each.
PASSAGES, OWN_PASSAGES, PASSAGE_CHARS = 4000, 20, 256
#: Every so many languages take one more unit in each direction and one more epoch.
LANGUAGES_A_UNIT = 8
BATCH, EPOCHS, STEP = 256, 5, 0.02
#: Windows read at once; their states fit the processor's cache.
READ_WINDOWS = 2048


class Direction:
    """One gated recurrent layer.  States are columns: units by windows."""

    def __init__(self, units: int, rng: np.random.Generator):
        self.inputs = (rng.standard_normal((256, 3 * units)) * 0.3).astype(np.float32)
        self.gates = (rng.standard_normal((2 * units, units)) * 0.3).astype(np.float32)
        self.news = (rng.standard_normal((units, units)) * 0.3).astype(np.float32)

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.inputs, self.gates, self.news]

    def read(self, codes: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States after each byte (steps, units, windows) for codes (steps, windows)."""
        units = len(self.news)
        state = np.zeros((units, codes.shape[1]), np.float32)
        states = np.empty((len(codes), *state.shape), np.float32)
        inputs = np.ascontiguousarray(self.inputs.T)
        for t, code in enumerate(codes):
            given = inputs.take(code, axis=1)
            gates = self.gates @ state
            gates += given[:2 * units]
            gates *= 0.5
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5  # the logistic function of the sum
            update, reset = gates[:units], gates[units:]
            new = self.news @ (reset * state)
            new += given[2 * units:]
            np.tanh(new, out=new)
            if keep is not None:
                keep.append((state, update, reset, new))
            state = state + update * (new - state)
            states[t] = state
        return states

    def slopes(self, codes: np.ndarray, kept: list, above: np.ndarray) -> list[np.ndarray]:
        """Backpropagation through time: slopes of the weights, given those of all states."""
        inputs, gates, news = (np.zeros_like(w) for w in self.weights)
        back = np.zeros_like(above[0])
        for t in range(len(codes) - 1, -1, -1):
            state, update, reset, new = kept[t]
            back = back + above[t]
            on_new = back * update * (1 - new * new)
            on_update = back * (new - state) * update * (1 - update)
            through = self.news.T @ on_new
            on_reset = through * state * reset * (1 - reset)
            on_gates = np.concatenate((on_update, on_reset))
            np.add.at(inputs, codes[t], np.concatenate((on_gates, on_new)).T)
            gates += on_gates @ state.T
            news += on_new @ (reset * state).T
            back = back * (1 - update) + through * reset + self.gates.T @ on_gates
        return [inputs, gates, news]


class ByteTagger:
    """Labels every byte with a chance for each class."""

    def __init__(self, classes: int, units: int = UNITS, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.forward, self.backward = Direction(units, rng), Direction(units, rng)
        self.out = (rng.standard_normal((classes, 2 * units)) * 0.1).astype(np.float32)
        self.bias = np.zeros((classes, 1), np.float32)

    def _label(self, ahead: np.ndarray, behind: np.ndarray) -> np.ndarray:
        units = ahead.shape[1]
        scores = self.out[:, :units] @ ahead + self.out[:, units:] @ behind + self.bias
        scores -= scores.max(1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(1, keepdims=True)
        return scores

    def label(self, codes: np.ndarray) -> np.ndarray:
        """Chances (steps, classes, windows) for codes (steps, windows)."""
        return self._label(self.forward.read(codes), self.backward.read(codes[::-1])[::-1])

    def train(self, windows: np.ndarray, classes: np.ndarray, epochs: int = EPOCHS, seed: int = 2) -> None:
        """Fits the class of every byte of the windows (windows, steps), by Adam."""
        rng = np.random.default_rng(seed)
        weights = [*self.forward.weights, *self.backward.weights, self.out, self.bias]
        mean, square, done = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
        total = epochs * -(-len(windows) // BATCH)
        units = len(self.forward.news)
        for _ in range(epochs):
            order = rng.permutation(len(windows))
            for first in range(0, len(order), BATCH):
                own = order[first:first + BATCH]
                codes, kept = np.ascontiguousarray(windows[own].T), ([], [])
                ahead, behind = self.forward.read(codes, kept[0]), self.backward.read(codes[::-1], kept[1])[::-1]
                error = self._label(ahead, behind)
                error[:, classes[own], np.arange(len(own))] -= 1
                error /= codes.size
                slopes = self.forward.slopes(codes, kept[0], self.out[:, :units].T @ error)
                slopes += self.backward.slopes(codes[::-1], kept[1], (self.out[:, units:].T @ error)[::-1])
                slopes.append(np.concatenate([np.einsum("tcb,tub->cu", error, s) for s in (ahead, behind)], axis=1))
                slopes.append(error.sum((0, 2))[:, None])
                done += 1
                pace = STEP * (1 - 0.9 * done / total)
                for w, m, s, g in zip(weights, mean, square, slopes, strict=True):
                    m += 0.1 * (g - m)
                    s += 0.01 * (g * g - s)
                    w -= pace * (m / (1 - 0.9 ** done)) / (np.sqrt(s / (1 - 0.99 ** done)) + 1e-8)


def cut_windows(bounds: np.ndarray, width: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, number of bytes and row of windows that cover every byte of every row once."""
    sizes = np.diff(bounds)
    made = -(-sizes // width)
    rows = np.repeat(np.arange(len(sizes)), made)
    place = np.arange(len(rows)) - np.repeat(np.cumsum(made) - made, made)
    return bounds[rows] + place * width, np.minimum(sizes[rows] - place * width, width), rows


def pooled_chances(model: ByteTagger, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Mean chances over all bytes of each row; zeros for an empty row."""
    firsts, sizes, rows = cut_windows(bounds)
    sums = np.zeros((len(bounds) - 1, len(model.out)))
    steps = np.arange(WINDOW)[:, None]
    for a in range(0, len(firsts), READ_WINDOWS):
        first, size = firsts[a:a + READ_WINDOWS], sizes[a:a + READ_WINDOWS]
        inside = steps < size
        codes = np.where(inside, data[np.minimum(first + steps, len(data) - 1)], 32)
        chances = model.label(codes)
        if not inside.all():
            chances *= inside[:, None]
        np.add.at(sums, rows[a:a + READ_WINDOWS], chances.sum(0).T)
    return sums / np.maximum(np.diff(bounds), 1)[:, None]


def train_on(examples: DataFrame, text_column: str = "text", language_column: str = "lang", passages: int = PASSAGES) -> tuple[ByteTagger, list[str]]:
    """A model of the languages of labelled texts, and their names in the order of its classes.

    It learns every language there is, from about 4,000 distinct passages of 256 characters by default, as many of each
    language and from any part of a text.  With more than 200 languages there are about 20 of each.  Copies of a text
    count as one.
    """
    rows = examples.select(F.col(text_column).alias("text"), F.col(language_column).alias("lang")).where("lang is not null and text rlike '\\\\p{L}'")
    texts = rows.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text")).alias("n")).collect()
    languages = sorted(r.lang for r in texts)
    if not languages:
        return ByteTagger(1), []
    each = max(passages / len(texts), OWN_PASSAGES)
    shares = examples.sparkSession.createDataFrame([(r.lang, min(1.0, each / r.n)) for r in texts], "lang string, share double")
    first = F.floor(chance("text", F.lit("place")) * F.greatest(F.length("text") - PASSAGE_CHARS, F.lit(0))).cast("int") + 1
    picked = rows.join(F.broadcast(shares), "lang").where(chance("text", F.lit("sample")) < F.col("share")).select(
        "lang", F.substring("text", first, F.lit(PASSAGE_CHARS)).alias("text")).distinct().limit(int(1.25 * each * len(texts)) + 1)
    picked = picked.toArrow().sort_by([("lang", "ascending"), ("text", "ascending")])
    data, bounds = text_bytes(picked["text"])
    firsts, sizes, owners = cut_windows(bounds)
    codes = np.where(np.arange(WINDOW) < sizes[:, None], data[np.minimum(firsts[:, None] + np.arange(WINDOW), len(data) - 1)], 32)
    more = len(languages) // LANGUAGES_A_UNIT
    model = ByteTagger(len(languages), UNITS + more)
    model.train(codes, np.searchsorted(np.array(languages), np.array(picked["lang"].to_pylist()))[owners], EPOCHS + more)
    return model, languages


def identify(docs: DataFrame, model: ByteTagger, languages: list[str], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score``: the likeliest language of each whole text and its chance.

    A text that is null or has no letter, or any text if no language was learnt, is ``und`` with score 0.
    Rows with null or repeated ids each give a row; other columns are ignored; an empty table gives no rows.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch["text"])
            chances = pooled_chances(model, data, bounds)
            best = chances.argmax(1)
            read = np.diff(bounds) > 0
            names = [languages[k] if known else "und" for k, known in zip(best, read, strict=True)]
            scores = np.where(read, np.clip(chances[np.arange(len(best)), best], 0, 1), 0.0)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(names, pa.string()), pa.array(scores)], names=["doc_id", "lang_pred", "score"])

    known = F.col(text_column).rlike(r"\p{L}") if languages else F.lit(False)
    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.when(known, F.col(text_column)).otherwise("").alias("text")).mapInArrow(
        predict, "doc_id long, lang_pred string, score double")
