"""Passage removal against a brute-force version; all texts are made up for the test."""

import random
import re

from trailmark.llm.substring_dedup import remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(rows, width):
    words = {i: WORD.findall(text or "") for i, text in rows}
    least = {}
    for i, w in words.items():
        for k in range(len(w) - width + 1):
            key = tuple(w[k:k + width])
            least[key] = min(least.get(key, i), i)
    out = {}
    for i, w in words.items():
        gone = set()
        for k in range(len(w) - width + 1):
            if least[tuple(w[k:k + width])] < i:
                gone.update(range(k, k + width))
        out[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    return out


def odd_rows():
    rng = random.Random(5)
    vocabulary = ["a", "bé", "c d", "日本", "e.", "F", "f", "g" * 40]
    passage = [rng.choice(vocabulary) for _ in range(30)]
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "one"), (4, "  two \r\n words "), (5, "x " * 300), (6, "x\u000bx " * 90)]
    for i in range(7, 120):
        words = [rng.choice(vocabulary) for _ in range(rng.randint(0, 60))]
        if i % 3 == 0:
            at = rng.randint(0, len(words))
            words[at:at] = passage[rng.randint(0, 9):rng.randint(12, 30)]
        rows.append((i * 7, "".join(w + rng.choice([" ", "  ", "\n", "\t"]) for w in words)))
    rows.append((2000, rows[20][1]))
    return rows


def test_equals_brute_force(spark):
    rows = odd_rows()
    docs = spark.createDataFrame([(i, t, "kept_text") for i, t in rows], "doc_id long, text string, block string")
    for width in (1, 8):
        got = remove_repeated_passages(docs, width=width, block_bytes=700).collect()
        assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in got} == brute_force(rows, width)
        assert len(got) == len(rows)
        for r in got:
            assert sum(x.end_word - x.first_word for x in r.removed) == r.n_removed
            assert all(a.end_word < b.first_word for a, b in zip(r.removed, r.removed[1:]))


def test_repeated_ids_null_ids_and_empty_table(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (None, "a b c d"), (None, "q r s t")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = remove_repeated_passages(docs, width=3).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in got) == [(0, 0), (0, 4), (1, 0), (1, 0)]
    assert remove_repeated_passages(docs.limit(0), width=3).count() == 0
