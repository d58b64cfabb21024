"""The similarity join against a brute-force version.  All texts are made up for the test."""

import random
import re

from trailmark.llm import shingle_join
from trailmark.llm.components import connected
from trailmark.llm.shingle_join import join_similar, keep_one_of_each

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, k):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def components(nodes, links):
    label = {i: i for i in nodes}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        label[b] = a
    return {i: root(i) for i in nodes}


def brute_force(rows, k, percent):
    sets = {i: shingles(t, k) for i, t in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    found = components(sets, links)
    return {i: (len(sets[i]), found[i]) for i in sets}


def corpus(seed):
    """Chains of edited copies, copies in other case, shared passages, and odd rows."""
    rng = random.Random(seed)
    def fresh():
        return f"W{rng.randint(0, 3000)}"
    passage = [fresh() for _ in range(25)]
    rows = [None, "", " \n", "a", "A", "a b", "b a", "É é", "é é", "x " * 500, "X " * 400]
    for _ in range(25):
        text = [fresh() for _ in range(rng.randint(3, 60))]
        if rng.random() < 0.5:
            text += passage
        for _ in range(rng.choice([1, 1, 2, 9])):
            rows.append(" ".join(text))
            for _ in range(rng.randint(0, 2)):
                text[rng.randrange(len(text))] = fresh()
    rng.shuffle(rows)
    return [(3 * i + 1, t) for i, t in enumerate(rows)]


def test_equals_brute_force(spark):
    for seed, k, percent in ((1, 3, 90), (2, 1, 60), (3, 5, 80)):
        rows = corpus(seed)
        docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, component long")
        got = join_similar(docs, k, percent, block_bytes=4000).collect()
        want = brute_force(rows, k, percent)
        assert len(got) == len(rows)
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want
    kept = keep_one_of_each(docs, 5, 80)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {component for _, component in want.values()}


def test_many_small_groups_share_frequent_shingles(spark, monkeypatch):
    """Groups beyond the bounds of a part, and texts put together from the same few lines."""
    monkeypatch.setattr(shingle_join, "GROUP_MEMBERS", 3)
    monkeypatch.setattr(shingle_join, "GROUP_QUERIES", 4)
    rng = random.Random(6)
    lines = [" ".join(f"w{rng.randint(0, 400)}" for _ in range(12)) for _ in range(9)]
    texts = [" ".join(rng.sample(lines, rng.randint(4, 8))) + f" end{rng.randint(0, 9)}" for _ in range(70)]
    texts += [" ".join(lines) + f" copy{i}" for i in range(12)]
    rows = list(enumerate(texts))
    got = join_similar(spark.createDataFrame(rows, "doc_id long, text string"), 3, 80).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(rows, 3, 80)


def test_null_ids_repeated_ids_and_empty_table(spark):
    a, b = "one two three four five", "six seven eight nine ten"
    docs = spark.createDataFrame([(5, a), (5, b), (7, a), (8, b), (None, a), (9, None)], "doc_id long, text string")
    got = {(r.doc_id, r.component_id) for r in join_similar(docs, 3, 90).collect()}
    assert got == {(5, 5), (7, 5), (8, 5), (None, None), (9, 9)}
    assert join_similar(docs.limit(0)).count() == 0


def test_components_of_long_paths_and_stars(spark):
    rng = random.Random(4)
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(3, 3), (260, 250), (160, 161), (161, 160)]
    rng.shuffle(links)
    nodes = {i for a, b in links for i in (a, b) if a != b}
    want = components(nodes, [x for x in links if x[0] != x[1]])
    got = connected(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == want and len(got) == len(want)
