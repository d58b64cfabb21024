"""Ranked search against a plain version; all texts are made up for the test."""

import math
import random
import re
from collections import Counter

from trailmark.llm.ranked_search import rank_documents, share_terms

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain_ranking(docs, queries, top):
    held = [(i, Counter(terms(text))) for i, text in docs]
    total = sum(sum(c.values()) for _, c in held)
    n_docs = sum(bool(c) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    asked = {}
    for item, text in queries:
        asked.setdefault(item, set()).update(terms(text))
    out = set()
    for item, own in asked.items():
        scores = []
        for i, c in held:
            m = 100 - 50 + 50 * sum(c.values()) * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m)) for t in own if c[t])
            if score > 0 and i is not None:
                scores.append((-score, i))
        out.update((item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:top], 1))
    return out


def made_up():
    rng = random.Random(13)
    vocabulary = [f"w{i}" for i in range(60)] + ["Été", "été", "X1", "x1", "日本", "a_b", "É"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]

    def text(longest):
        return "".join(w + rng.choice([" ", ", ", "\x7f", "."]) for w in rng.choices(vocabulary, weights, k=rng.randint(0, longest)))

    docs = [(i * 3, text(60)) for i in range(300)] + [(5, None), (7, ""), (8, "?!"), (None, text(30)), (9, text(5000))]
    docs += [(i + 10_000, docs[17][1]) for i in range(20)] + [docs[3]]
    queries = [(i, text(25)) for i in range(40)] + [(2, "w1 w2"), (50, None), (51, "unheard"), (None, "w3 Été"), (52, "W5")]
    return docs, queries


def test_equals_plain_version(spark):
    docs, queries = made_up()
    table = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, score string").repartition(7)
    asked = spark.createDataFrame([(i, t, 1) for i, t in queries], "item_id long, text string, rank int")
    want = plain_ranking(docs, queries, 12)
    rows = rank_documents(table, asked, top=12).collect()
    assert {tuple(r) for r in rows} == want and len(rows) == len(want)
    parted = rank_documents(table, asked, top=12, group_terms=200).collect()
    assert {tuple(r) for r in parted} == want


def test_empty_tables(spark):
    docs, queries = made_up()
    table = spark.createDataFrame(docs, "doc_id long, text string")
    asked = spark.createDataFrame(queries, "item_id long, text string")
    assert rank_documents(table.limit(0), asked).count() == 0
    assert rank_documents(table, asked.limit(0)).count() == 0


def test_shared_sets_give_back_the_queries():
    rng = random.Random(1)
    queries = [sorted(rng.sample(range(40), rng.randint(0, 30))) for _ in range(50)]
    sharing = share_terms([list(q) for q in queries], 40)

    def unfolded(node):
        return [node] if node < 40 else [t for part in sharing.sets[node - 40] for t in unfolded(part)]

    assert [sorted(t for node in q for t in unfolded(node)) for q in sharing.queries] == queries
    assert sum(map(len, sharing.queries)) < sum(map(len, queries)) / 2
