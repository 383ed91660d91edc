"""Repairs against a search through all edits. All turns are made up for the tests."""

import hashlib
import itertools
import random
import re

from loanbook.llm.conversations import Repair, conversation_report, edits_of, repair_conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string, cost string"
ROLES = {"u": "user", "a": "assistant"}


def faults_of(turns):
    seen, found = set(), []
    for _, role, text in turns:
        bare = text.strip(" \t\n\x0b\f\r")
        found.append("blank" if not bare else "duplicate" if (role, text) in seen else None if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def every_repair(turns, faults):
    """(cost, audit, repaired) of all ways to edit a short conversation, with up to two insertions in a gap."""
    gaps = [(("I", f"{ROLES[r]}:", 3),) for r in "ua"] + [(("I", f"{ROLES[r]}:", 3), ("I", f"{ROLES[q]}:", 3)) for r in "ua" for q in "ua"] + [()]
    parts = [gaps]
    for (_, role, text), fault in zip(turns, faults):
        more = 3 if fault == "truncated" else 0
        kept = [] if fault in ("blank", "duplicate") else [("K", f"{role}:{text}", more)] + [("R", f"{r}:{text}", 3 + more) for r in ROLES.values()]
        parts += [[(edit,) for edit in [("D", None, 4), *kept]], gaps]
    for way in itertools.product(*parts):
        edits = [e for part in way for e in part]
        lines = [line for _, line, _ in edits if line is not None]
        if re.fullmatch("(s?(ua)+)?", "".join(line[:1] for line in lines)):
            yield sum(c for *_, c in edits), "".join(e for e, *_ in edits), "\n".join(lines)


def repaired(turns):
    rows = list(edits_of((n, r.encode(), t.encode(), f) for (n, r, t), f in zip(turns, faults_of(turns))))
    text = "\n".join(f"{r[6].decode()}:{r[7].decode()}" for r in rows if r[6] is not None)
    return sum(r[2] for r in rows), "".join(r[1] for r in rows), text


def made_turns(rng, n):
    return [(k, rng.choice(["system", "user", "assistant", "tool", ""]), rng.choice(["Yes.", "No!", "and so", " ", f"Line {k}."])) for k in range(n)]


def test_repairs_equal_the_best_of_all_edits():
    rng = random.Random(4)
    for case in range(60):
        turns = made_turns(rng, case % 4 if case < 16 else 2)
        assert repaired(turns) == min(every_repair(turns, faults_of(turns)))


def test_long_conversation_is_decided_along_the_way():
    repair, most = Repair(), 0
    for k in range(5000):
        list(repair.add((k, b"user" if k % 2 == 0 or k % 50 == 1 else b"assistant", b"Fine.", None)))
        depth, step = 0, repair.survivors[0][2]
        while step is not repair.root:
            depth, step = depth + 1, step.parent
        most = max(most, depth)
    assert most < 60


def test_report_of_odd_rows(spark):
    rng = random.Random(9)
    talks = {c: made_turns(rng, 2) for c in range(30)}
    rows = [(c, *turn, "clash") for c, turns in talks.items() for turn in turns]
    rows += [(100, None, None, None, None), (100, 3, "user", "Hello there.", None), (100, 7, "assistant", "x" * 100_000 + ".", None),
             (101, 2, "user", "Twice.", None), (101, 2, "user", "Twice.", None), (None, 1, "user", "Who?", None)]
    got = {r["conv_id"]: r.asDict() for r in conversation_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(got) == {*talks, 100, 101, None}
    for c, turns in talks.items():
        cost, audit, text = min(every_repair(turns, faults_of(turns)))
        assert (got[c]["cost"], got[c]["audit"], got[c]["repaired_sha256"]) == (cost, audit, hashlib.sha256(text.encode()).hexdigest())
        assert [got[c][f] for f in ("blank", "duplicate", "truncated")] == [faults_of(turns).count(f) for f in ("blank", "duplicate", "truncated")]
        assert got[c]["illegal"] == sum((a[1][:1] + b[1][:1]) not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    assert (got[100]["gaps"], got[100]["blank"], got[100]["audit"], got[100]["illegal"]) == (3, 1, "DKK", 1)
    assert (got[101]["gaps"], got[101]["duplicate"], got[101]["audit"]) == (0, 1, "KDI")
    empty = spark.createDataFrame([], SCHEMA)
    assert conversation_report(empty).isEmpty() and repair_conversations(empty).isEmpty()
