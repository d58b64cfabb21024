"""Exact dedup and its index of live digests.  All texts are made up for the test."""

import hashlib
import re

from trailmark.llm.exact_dedup import (CuckooFilter, change_index, empty_index, find_copies, keep_first_copies,
                                       live_entries)


def test_groups_equal_brute_force(spark):
    texts = [None, "", " ", "  ", "a b", "a \t\n b", "a  b ", "A b", "a b", "z" * 200_000] + ["copy  of many"] * 400 + [f"own {i}" for i in range(300)]
    rows = [(900 - i, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, digest string")
    groups = {}
    for i, t in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(i)
    want = {i: (min(g), len(g), i == min(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    got = find_copies(docs).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in got} == want
    kept = keep_first_copies(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {min(g) for g in groups.values()}
    assert find_copies(docs.limit(0)).count() == 0


def test_rows_without_id_stay(spark):
    docs = spark.createDataFrame([(None, "a"), (None, "a"), (4, "b"), (None, "b"), (4, "b"), (5, "b")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in find_copies(docs).collect())
    assert got == [(0, 0, 2, True), (0, 0, 2, True), (0, 4, 4, True), (4, 4, 4, True), (4, 4, 4, True), (5, 4, 4, False)]
    assert keep_first_copies(docs).count() == 5


def test_digests_enter_and_leave_the_index(spark):
    def rows(span):
        return spark.createDataFrame([(hashlib.sha256(b"%d" % i).digest(), i + 1000 * k) for k in (0, 1) for i in span], "digest binary, doc_id long")

    index = change_index(empty_index(spark.range(1)), 3, entered=rows(range(900)))
    index = change_index(index, 3, entered=rows(range(880, 910)), removed=rows(range(100)))
    got = {bytes(r.digest): (r.keep_id, r.group_size) for r in live_entries(index).collect()}
    want = {hashlib.sha256(b"%d" % i).digest(): (i, 4 if 880 <= i < 900 else 2) for i in range(100, 910)}
    assert got == want


def test_filter_grows_and_forgets():
    keys = [hashlib.sha256(b"%d" % i).digest() for i in range(5000)]
    held = CuckooFilter.holding(keys)
    assert all(k in held for k in keys)
    for k in keys[:2500]:
        held.remove(k)
    assert all(k in held for k in keys[2500:])
    assert sum(k in held for k in keys[:2500]) < 25
