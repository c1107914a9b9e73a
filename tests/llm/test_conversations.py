"""Conversation repair against trying all edits. All conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import numpy as np
from landfall.llm import conversations

TURNS = "conv_id long, turn long, role string, text string"
OTHER = {"u": "user", "a": "assistant"}


def faults(rows):
    """First fault of each row: blank, duplicate, truncated or none."""
    out, said = [], set()
    for role, text in rows:
        bare = re.sub(r"[\x20\x09-\x0D]", "", text)
        out.append("blank" if not bare else "duplicate" if (role, text) in said else "" if bare[-1] in ".!?" else "truncated")
        said.add((role, text))
    return out


def try_all(rows):
    """Cheapest repair of at most three rows, least audit first: cost, audit and lines."""
    best = None
    fault = faults(rows)
    for fills in itertools.product(("", "u", "a", "ua", "au"), repeat=len(rows) + 1):
        for edits in itertools.product("KDua", repeat=len(rows)):
            if any(e != "D" and f in ("blank", "duplicate") for e, f in zip(edits, fault)):
                continue
            cost, audit, lines = 2 * len("".join(fills)), "I" * len(fills[0]), [OTHER[c] + ":" for c in fills[0]]
            for (role, text), edit, f, fill in zip(rows, edits, fault, fills[1:]):
                cost += {"K": 0, "D": 3}.get(edit, 2) + (f == "truncated" and edit != "D")
                audit += {"K": "K", "D": "D"}.get(edit, "R") + "I" * len(fill)
                lines += [] if edit == "D" else [f"{OTHER.get(edit, role)}:{text}"]
                lines += [OTHER[c] + ":" for c in fill]
            if re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in lines)) and (best is None or (cost, audit) < best[:2]):
                best = (cost, audit, lines)
    return best


def test_cheapest_repairs_equal_trying_all(spark):
    rng = random.Random(4)
    chats = {k: [(rng.choice(["system", "user", "assistant", "tool"]), rng.choice(["Yes.", "No!", "cut off", " ", "Why? "])) for _ in range(rng.randrange(4))] for k in range(60)}
    turns = [(k, n, *row) for k, rows in chats.items() for n, row in enumerate(rows)]
    rng.shuffle(turns)
    frame = spark.createDataFrame(turns, TURNS)
    plans = conversations.plan_repairs(frame, spark.createDataFrame([(k,) for k in chats], "conv_id long"))
    got = {r.conv_id: r for r in conversations.repair_digests(frame, plans).collect()}
    lines = {k: [] for k in chats}
    for r in sorted(conversations.repaired_turns(frame, plans).collect(), key=lambda r: (r.conv_id, r.place)):
        lines[r.conv_id].append(f"{r.role}:{r.text}")
    assert len(got) == len(chats)
    for k, rows in chats.items():
        cost, audit, expected = try_all(rows)
        assert (got[k].cost, got[k].audit, lines[k]) == (cost, audit, expected), rows
        assert got[k].repaired_sha256 == hashlib.sha256("\n".join(expected).encode()).hexdigest()
        assert [got[k].blank, got[k].duplicate, got[k].truncated] == [faults(rows).count(f) for f in ("blank", "duplicate", "truncated")]
        pairs = ["".join(p) for p in itertools.pairwise(role[0] for role, _ in rows)]
        assert got[k].illegal == sum(p not in ("su", "ua", "au") for p in pairs)


def test_long_conversations_side_by_side():
    """Costs and audits of conversations of very different lengths equal a plain recursion."""
    rng = np.random.default_rng(1)
    lengths = np.array([700, 0, 3, 65, 1])
    role, bad, cut = rng.integers(0, 4, lengths.sum()), rng.random(lengths.sum()) < 0.2, rng.random(lengths.sum()) < 0.2
    costs, audits = conversations.cheapest_repairs(lengths, role, bad, cut & ~bad)
    ends = np.cumsum(lengths)
    for g, (low, high) in enumerate(zip(ends - lengths, ends)):
        after = None
        for i in range(high, low - 1, -1):
            now = [(0, "") if i == high and q in (0, 3) else (1 << 40, "") for q in range(4)]
            for q in range(4):
                if i < high:
                    arcs = [(3 + after[q][0], "D" + after[q][1])]
                    if not bad[i]:
                        to, kept = conversations.FILL[q], conversations.STEP[q][role[i]]
                        arcs.append((2 + cut[i] + after[to][0], "R" + after[to][1]))
                        if kept >= 0:
                            arcs.append((cut[i] + after[kept][0], "K" + after[kept][1]))
                    now[q] = min(arcs)
            for _ in range(3):
                now = [min(now[q], (2 + now[conversations.FILL[q]][0], "I" + now[conversations.FILL[q]][1])) for q in range(4)]
            after = now
        assert (costs[g], audits[g]) == after[0]


def test_odd_rows(spark):
    rows = [(None, None, None, None), (None, 3, "user", "Hi."), (1, 2, "user", "Hi."), (1, 2, "user", "Hi."), (1, 7, "assistant", "x" * 500_000), (2, None, "user", " \n")]
    frame = spark.createDataFrame([(*r, 0) for r in rows], TURNS + ", `plan.a` int")
    plans = {r.conv_id: r for r in conversations.plan_repairs(frame).collect()}
    assert {k: (p.gaps, p.blank, p.duplicate, p.truncated, p.audit) for k, p in plans.items()} == {
        None: (0, 1, 0, 0, "DKI"), 1: (4, 0, 1, 1, "KDK"), 2: (0, 1, 0, 0, "D"),
    }
    nothing = conversations.plan_repairs(frame.limit(0))
    assert nothing.collect() == [] and conversations.repair_digests(frame.limit(0), nothing).collect() == []
