"""Chat formatting: known layouts, digests and round trips.  All turns are made up for the test."""

import hashlib
import random

import pytest

from trailmark.llm.chat import (END, START, canonical_turns, fingerprint, format_turns, formatted_digests, layout_of,
                                read_turns)


def turns_of(table):
    return {r.conv_id: [(t.role, t.text) for t in r.turns] for r in canonical_turns(table).collect()}


def test_layouts_lead_to_the_same_turns(spark):
    want = {1: [("user", "hi"), ("assistant", "yes")]}
    tables = [
        spark.sql("select 1 conv_id, array(named_struct('role','user','content','hi'), named_struct('role','assistant','content','yes')) messages, 'x' text"),
        spark.sql("select 1 conv_id, array(named_struct('from','human','value','hi'), named_struct('from','gpt','value','yes')) conversations"),
        spark.sql("select 1 conv_id, 'hi' prompt, 'yes' response, 7 turn"),
        spark.sql("select 1 conv_id, 'hi' instruction, '' input, 'yes' output"),
        spark.sql("select 1 conv_id, stack(2, 2, 'assistant', 'yes', 1, 'user', 'hi') as (turn, role, text)"),
    ]
    assert [turns_of(t) for t in tables] == [want] * len(tables)
    with pytest.raises(ValueError):
        layout_of(spark.sql("select 1 a").schema)
    assert fingerprint(["b", "A"]) == fingerprint(["a", "b"])


def test_control_strings_survive_and_close_nothing(spark):
    rng = random.Random(3)
    parts = ["<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", START, END, "<|im_sep|>", "\\", "<", "[", "/", "é\n", "$1", " a "]
    rows = [(c, t, rng.choice(["user", "assistant", "a<|im_sep|>b", None]),
             rng.choice([None, "", "".join(rng.choices(parts, k=rng.randint(1, 12)))]))
            for c in [None, *range(150)] for t in range(rng.randint(1, 5))]
    rows += [(500, 0, "assistant", "long " * 50_000), (500, None, "user", "first"), (500, 0, "assistant", "a"), (500, 0, "assistant", "a")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    want = {}
    for c, t, role, text in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        want.setdefault(c, []).append((role or "", text or ""))
    formatted = format_turns(canonical_turns(table))
    assert {r.conv_id: [(t.role, t.text) for t in r.turns] for r in read_turns(formatted).collect()} == want
    for r in formatted.collect():
        assert r.formatted.count(START) == r.formatted.count(END) == len(want[r.conv_id])
        assert "[INST]" not in r.formatted and "</s>" not in r.formatted
    for r in formatted_digests(table).collect():
        turns = want[r.conv_id]
        trained = "".join(text for role, text in turns if role == "assistant")
        assert r.n_turns == len(turns) and r.loss_chars == len(trained)
        assert r.loss_sha256 == hashlib.sha256(trained.encode()).hexdigest()
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()
    assert formatted_digests(table.limit(0)).count() == 0


def test_plan_has_no_python(spark):
    table = spark.createDataFrame([(1, 1, "user", "a")], "conv_id long, turn long, role string, text string")
    plan = formatted_digests(table)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Pandas" not in plan
