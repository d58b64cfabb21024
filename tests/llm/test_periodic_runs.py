"""Periodic runs against a brute-force version; all texts are made up for the test."""

import hashlib
import random
import re

from trailmark.llm.periodic_runs import collapse_runs, run_digests

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(text):
    words = WORD.findall(text or "")
    n, best = len(words), {}
    for period in range(1, n // 4 + 1):
        first = 0
        while first < n - period:
            end = first
            while end < n - period and words[end] == words[end + period]:
                end += 1
            if end + period - first >= max(6, 4 * period):
                best.setdefault((first, end + period - first), period)
            first = end + 1
    runs = sorted((start, period, length) for (start, length), period in best.items())
    gone = {i for start, period, length in runs for i in range(start + period, start + length)}
    return [(s, n, p) for s, p, n in runs], " ".join(w for i, w in enumerate(words) if i not in gone)


def odd_texts():
    rng = random.Random(11)
    texts = [None, "", " \n\t ", "one", "x " * 5, "x " * 6, "a b " * 3 + "a", "a b " * 4, "é 日本\r\n" * 9, "y y " * 7]
    for size in (1, 2, 3, 7, 8, 9, 15, 16, 17, 31, 33, 64, 100):
        phrase = [rng.choice("abcdef") + str(rng.randrange(9)) for _ in range(size)]
        for length in (4 * size - 1, 4 * size, 4 * size + 1, 6 * size + size // 2):
            around = [rng.choice("pqr") for _ in range(rng.randrange(20))]
            texts.append(" ".join(around + (phrase * 8)[:length] + around[::-1]))
    for _ in range(150):
        letters = "ab"[:rng.randint(1, 2)] + "c" * rng.randint(0, 1)
        words = [rng.choice(letters) for _ in range(rng.randint(0, 90))]
        texts.append(" ".join(words * rng.choice([1, 1, 2, 5])))
    for _ in range(30):  # phrases that themselves hold shorter runs
        inner = [rng.choice("ab")] * rng.randint(3, 30) + [str(rng.randrange(5)) for _ in range(rng.randint(1, 9))]
        texts.append(" ".join(inner * rng.randint(3, 6) + inner[:rng.randrange(len(inner))]))
    return texts


def test_equals_brute_force(spark):
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, "runs") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed_text) for r in collapse_runs(docs).collect()}
    assert got == {i: brute_force(t) for i, t in enumerate(texts)}


def test_digests_and_odd_rows(spark):
    rows = [(1, "a b a b a b a b a z z z z z z z"), (2, "none"), (None, None), (2, "none")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in run_digests(collapse_runs(docs)).collect()}
    one = got[1]
    assert (one.n_runs, one.start, one.length, one.period, one.exponent_milli) == (2, 9, 7, 1, 7000)
    assert one.runs_sha256 == hashlib.sha256(b"0,9,2\n9,7,1\n").hexdigest()
    assert one.collapsed_sha256 == hashlib.sha256(b"a b z").hexdigest()
    assert tuple(got[2])[1:6] == (0, None, None, None, None) and got[None].n_runs == 0
    assert run_digests(collapse_runs(docs)).count() == 4
    assert collapse_runs(docs.limit(0)).count() == 0
