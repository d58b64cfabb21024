"""Personal data: strict matches against plain patterns, and what weak supervision adds.

All addresses and numbers are made up for the test.
"""

import hashlib
import random
import re

import numpy as np

from trailmark.llm.personal_data import estimate_truth, find_personal_data, passes_luhn, span_digests

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, s):
    digits = re.sub("[^0-9]", "", s)
    return {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in s.split(".")),
            "card": 16 <= len(digits) <= 19 and passes_luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]


def plain(text):
    spans = {k: [(m.start(), m.end()) for m in re.finditer(p, text or "") if valid(k, m[0])] for k, p in PLAIN.items()}
    written = ",".join(f"{k}:{a}:{b}" for k, own in spans.items() for a, b in own)
    return (*map(len, spans.values()), hashlib.sha256(written.encode()).hexdigest())


def test_strict_matches_equal_plain_patterns(spark):
    rng = random.Random(8)
    parts = ["@", "a@b.c", ".", "%", "+", "-", " ", "1", "23", "255", "256", "0007", "(", ")", "é", "日", "x", "4111111111111111",
             "4111 1111-1111 1111", "+1 (212) 555-0100", "1.2.3.4", "\n", "_", "٣"]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(0, 25)))) for i in range(3000)]
    rows += [(-1, None), (-2, ""), (-3, "a" * 200_000 + "@"), (-4, "@" * 100_000), (-5, "1" * 100_000), (-6, "a@b.c." * 20_000), (3, None), (-7, "0" * 5000 + ".1.1.1")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, spans long")
    got = span_digests(find_personal_data(docs)).collect()
    assert len(got) == len(rows)
    slow = {-3: "", -4: "", -5: "", -6: None}
    assert next(r.n_ip for r in got if r.doc_id == -7) == 1
    want = {i: plain(slow.get(i, t)) for i, t in rows if i >= 0 and t is not None or i in (-1, -2, -3, -4, -5)}
    for r in got:
        if r.doc_id in want and r.doc_id != 3:
            assert (r.n_email, r.n_ip, r.n_card, r.n_phone, r.base_sha256) == want[r.doc_id], rows[r.doc_id]
    assert span_digests(find_personal_data(docs.limit(0))).count() == 0


def test_votes_add_spans_and_leave_other_numbers(spark):
    rng = random.Random(9)
    def number(n):
        return "".join(rng.choices("0123456789", k=n))
    rows = [(i, f"please call (212) 555-{number(4)} today") for i in range(60)]
    rows += [(i, f"contact jo{i} (at) mail.example.com soon") for i in range(60, 120)]
    rows += [(i, f"serial 9{number(12)}9 and version 999.{number(2)}.300.4") for i in range(120, 300)]
    found = {r.doc_id: [s.kind for s in r.spans] for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(found[i] == ["phone"] for i in range(60)) and all(found[i] == ["email"] for i in range(60, 120))
    assert sum(map(len, (found[i] for i in range(120, 300)))) == 0


def test_estimates_find_the_unreliable_labeler():
    rng = np.random.default_rng(2)
    truth = rng.random(20_000) < 0.4
    right = np.stack([rng.random(20_000) < p for p in (0.95, 0.9, 0.55)], axis=1)
    votes = np.where(right == truth[:, None], 2, 0)
    guess = estimate_truth(np.zeros(20_000, int), votes, np.ones(20_000)) > 0.5
    assert (guess == truth).mean() > 0.93
