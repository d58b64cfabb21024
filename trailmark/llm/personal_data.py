"""Personal data in texts: strict patterns, and wider candidates judged by weak supervision.

Strict matches always count.  Looser shapes (a national phone number, "name (at) host", a 15-digit card)
are candidates.  Three labelers vote on every candidate, or abstain: its format, a gazetteer of what such
data really begins or ends with, and the words before it.  Expectation-maximisation over how often each
combination of votes occurs estimates how reliable each labeler is, with no labelled data.  Its
verdicts train a classifier of spans, and candidates that this one is sure of are added.

A candidate is described by one of a few thousand patterns of votes and shape, so only counts per
pattern leave the tasks, however large the corpus is.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
#: The classifier must be this sure to add a span.
SURE = 0.95

_LOCAL = string.ascii_letters + string.digits + "._%+-"
_HOST = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SPOKEN_AT = re.compile(r" ?[(\[]at[)\]] ?")
_LOCAL_PHONE = re.compile(r"(?<![0-9+])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])")

#: What real data of a kind ends or begins with: common top-level domains, card issuers' first digits, country codes.
GAZETTEER = {
    "email": re.compile(r"\.(?:com|org|net|edu|gov|info|io|de|fr|es|uk|eu|it|nl|ch|at)$", re.I),
    "ip": re.compile(r"^(?!0|127\.|22[4-9]|2[3-5][0-9])"),
    "card": re.compile(r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)"),
    "phone": re.compile(r"^(?:\+(?:1|33|34|44|49|39|31|41|43|61|81|86|91)|\(?[2-9])"),
}
#: Words that announce a kind, and words that announce some other number.
CONTEXT = {
    "email": re.compile(r"\b(?:e-?mail|mail|contact|write|correo|courriel)\b", re.I),
    "ip": re.compile(r"\b(?:ip|host|server|address|login|client)\b", re.I),
    "card": re.compile(r"\b(?:card|visa|mastercard|amex|credit|carte|karte|tarjeta)\b", re.I),
    "phone": re.compile(r"\b(?:phone|tel|telefon|call|mobile|fax|cell|móvil|téléphone)\b", re.I),
}
OTHER_NUMBER = re.compile(r"\b(?:version|isbn|doi|order|invoice|section|serial|part|release)\b", re.I)
CONTEXT_CHARS = 40
_SPANS = "doc_id long, spans array<struct<kind:int,first:int,end:int,strict:boolean,pattern:int>>"
_SPAN_TYPE = pa.list_(pa.struct([("kind", pa.int32()), ("first", pa.int32()), ("end", pa.int32()),
                                 ("strict", pa.bool_()), ("pattern", pa.int32())]))


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Looks left and right from each @, so that a long run of letters costs no more than its length."""
    free, at = 0, text.find("@")
    while at >= 0:
        first = free + len(text[free:at].rstrip(_LOCAL))
        host = _HOST.match(text, at + 1) if first < at else None
        if host:
            yield first, host.end()
        free = host.end() if host else at + 1
        at = text.find("@", free)


def find_spans(text: str) -> list[tuple[int, int, int, bool, int]]:
    """All candidates of a text as (kind, first, end, strict, format vote); ends are exclusive."""
    found = [(0, a, b, True, 1) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        strict = all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split("."))
        found.append((1, m.start(), m.end(), strict, 1 if strict else -1))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19:
            good = passes_luhn(digits)
            found.append((2, m.start(), m.end(), good and len(digits) >= 16, 1 if good else -1))
    if "+" in text:
        for m in _PHONE.finditer(text):
            strict = 8 <= sum(map(m[0].count, string.digits)) <= 15
            found.append((3, m.start(), m.end(), strict, 1 if strict else -1))
    certain = sorted((a, b) for _, a, b, strict, _ in found if strict)
    wider = [(3, m.start(), m.end(), False, 0) for m in _LOCAL_PHONE.finditer(text)]
    if "at)" in text or "at]" in text:
        for m in _SPOKEN_AT.finditer(text):
            before = text[max(0, m.start() - 64):m.start()]
            name, host = len(before) - len(before.rstrip(_LOCAL)), _HOST.match(text, m.end())
            if name and host:
                wider.append((0, m.start() - name, host.end(), False, 0))
    return found + [w for w in wider if not any(a < w[2] and w[1] < b for a, b in certain)]


def _pattern(text: str, kind: int, first: int, end: int, form: int) -> int:
    """Kind, three votes (against, none, for) and three marks of shape as one number."""
    name, span, before = KINDS[kind], text[first:end], text[max(0, first - CONTEXT_CHARS):first]
    listed = 1 if GAZETTEER[name].search(span) else -1
    context = -1 if OTHER_NUMBER.search(before) else 1 if CONTEXT[name].search(before) else 0
    shape = (not before or before[-1].isspace(), end == len(text) or not text[end].isalnum(), " " in span or "-" in span)
    code = kind
    for vote in (form, listed, context):
        code = code * 3 + vote + 1
    for mark in shape:
        code = code * 2 + bool(mark)
    return code


def _features(patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Kind, votes (0 against, 1 none, 2 for) and shape of each pattern."""
    shape = (patterns[:, None] >> np.array([2, 1, 0])) & 1
    rest = patterns >> 3
    return rest // 27, (rest[:, None] // np.array([9, 3, 1])) % 3, shape


def estimate_truth(kinds: np.ndarray, votes: np.ndarray, counts: np.ndarray, steps: int = 100) -> np.ndarray:
    """Chance that candidates of each pattern are real, by expectation-maximisation.

    Labelers err independently, each at its own rates.  A light prior holds that votes are more often right than wrong.
    """
    n_kinds, labelers = len(KINDS), votes.shape[1]
    truth = 1 / (1 + np.exp(-(votes - 1.0).sum(1)))
    prior = np.array([[3, 2, 1], [1, 2, 3]], float)  # votes against, none, for: when false, when real
    for _ in range(steps):
        mass = np.stack([counts * (1 - truth), counts * truth])
        share = np.stack([np.bincount(kinds, m, n_kinds) + 1 for m in mass])
        odds = np.log(share[1] / share[0])[kinds]
        for k in range(labelers):
            rate = np.stack([np.bincount(votes[:, k], m, 3) for m in mass]) + 5 * prior
            rate /= rate.sum(1, keepdims=True)
            odds += np.log(rate[1] / rate[0])[votes[:, k]]
        truth = 1 / (1 + np.exp(-odds))
    return truth


def train_classifier(patterns: np.ndarray, counts: np.ndarray, steps: int = 400) -> np.ndarray:
    """Score of each pattern by a logistic model of kind, votes and shape, taught by the estimated truth."""
    kinds, votes, shape = _features(patterns)
    truth = estimate_truth(kinds, votes, counts)
    x = np.concatenate([np.eye(len(KINDS))[kinds], *(np.eye(3)[v] for v in votes.T), shape], axis=1)
    weights, share = np.zeros(x.shape[1]), counts / counts.sum()
    for _ in range(steps):
        guess = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (share * (guess - truth)) + 1e-4 * weights
        curve = (x * (share * guess * (1 - guess))[:, None]).T @ x + 1e-3 * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return 1 / (1 + np.exp(-x @ weights))


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, spans``: one row per document; ``spans`` lists kind, first, end and whether the match is strict.

    Offsets count characters (code points), ends are exclusive; spans are ordered by kind (email, ip,
    card, phone), then start.  A null or empty text has no spans.  Rows with null or repeated ids each
    give a row; other columns are ignored; an empty table gives an empty result.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                text = text.as_py()
                rows.append([{"kind": k, "first": a, "end": b, "strict": strict, "pattern": _pattern(text, k, a, b, form)}
                             for k, a, b, strict, form in sorted(find_spans(text))])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(rows, _SPAN_TYPE)], names=["doc_id", "spans"])

    found = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
                        ).mapInArrow(search, _SPANS).checkpoint()
    seen = found.select(F.explode("spans.pattern").alias("pattern")).groupBy("pattern").count().orderBy("pattern").toPandas()
    sure: list[int] = []
    if len(seen):
        patterns = seen["pattern"].to_numpy()
        sure = patterns[train_classifier(patterns, seen["count"].to_numpy(float)) >= SURE].tolist()
    names = F.array(*map(F.lit, KINDS))
    return found.select("doc_id", F.transform(
        F.filter("spans", lambda s: s["strict"] | (s["pattern"].isin(sure) if sure else F.lit(False))),
        lambda s: F.struct(F.get(names, s["kind"]).alias("kind"), s["first"].alias("first"), s["end"].alias("end"),
                           s["strict"].alias("strict"))).alias("spans"))


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["first"], s["end"])), ",")


def span_digests(found: DataFrame) -> DataFrame:
    """Strict matches counted by kind and as a digest, and all spans as text (``kind:first:end``, by commas)."""
    strict = F.filter("spans", lambda s: s["strict"])
    kinds = F.transform(strict, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(_written(strict), 256).alias("base_sha256"), _written(F.col("spans")).alias("spans"))
