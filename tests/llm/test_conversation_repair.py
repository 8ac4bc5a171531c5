"""Conversation repair against a search through every sequence of edits, on made-up turns."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from featurelake.llm.conversation_repair import MOVES, NEXT, cheapest_edits, conversation_repairs, repair_report, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, plan string"
WELL_FORMED = re.compile(r"(s?(ua)+)?")


def sorted_turns(rows):
    rows = [(t, " " if r is None else r, " " if x is None else x) for _, t, r, x, *_ in rows]
    return sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))


def faults_of(rows):
    seen, out = set(), []
    for _, role, text in rows:
        shown = re.findall(r"[^\x20\x09-\x0D]", text)
        if not shown:
            out.append("blank")
        elif (role, text) in seen:
            out.append("duplicate")
        else:
            out.append("" if shown[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def best_edits(rows):
    """Every edit of every turn, with up to two inserted turns in front of each and at the end."""
    faults, best = faults_of(rows), None
    gaps = [[], ["u"], ["a"], ["u", "a"], ["a", "u"]]
    turn_edits = []
    for (_, role, text), fault in zip(rows, faults):
        edits = [("D", 2, [])]
        if fault in ("", "truncated"):
            more = 5 if fault else 0
            edits += [("K", more, [(role, text)]), ("R", 1 + more, [("user", text)]), ("R", 1 + more, [("assistant", text)])]
        turn_edits.append(edits)
    full = {"u": ("user", ""), "a": ("assistant", "")}
    for inserts in itertools.product(gaps, repeat=len(rows) + 1):
        if sum(map(len, inserts)) > 3:
            continue
        for edits in itertools.product(*turn_edits):
            made, letters, cost = [], "", 0
            for gap, edit in itertools.zip_longest(inserts, edits):
                made += [full[x] for x in gap]
                letters += "I" * len(gap)
                cost += 5 * len(gap)
                if edit:
                    letters, cost = letters + edit[0], cost + edit[1]
                    made += edit[2]
            if WELL_FORMED.fullmatch("".join(role[:1] or "?" for role, _ in made)):
                found = (cost, letters, "\n".join(f"{r}:{x}" for r, x in made))
                best = min(best, found) if best else found
    return best


@pytest.fixture(scope="module")
def turns():
    rng = random.Random(3)
    texts = ["Yes.", "No!", "cut off", "", " \n", None, "Why? ", "é"]
    rows = []
    for conv in range(60):
        for _ in range(rng.randrange(1, 5)):
            role = rng.choice(["system", "user", "user", "assistant", "assistant", None, "tool"])
            rows.append((conv, rng.choice([None, *range(6)]), role, rng.choice(texts), "x"))
            if rng.random() < 0.2:
                rows.append(rows[-1])
    return [r for i, r in enumerate(rows) if sum(q[0] == r[0] for q in rows[:i]) < 4]


def test_repairs_equal_the_best_of_all_edits(spark, turns):
    given = spark.createDataFrame(turns + [(None, 1, "user", "Lost.", "x")], SCHEMA)
    ids = spark.createDataFrame([(i,) for i in [*range(60), 99, None]], "conv_id long")
    got = {r["conv_id"]: r for r in repair_report(given, ids).collect()}
    assert set(got) == {*range(60), 99}
    assert got[99][1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    for conv in range(60):
        rows = sorted_turns([r for r in turns if r[0] == conv])
        faults, row = faults_of(rows), got[conv]
        numbers = {t for t, _, _ in rows if t is not None}
        assert row["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert [row[f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        initials = [r[1][:1] for r in rows]
        assert row["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        cost, letters, text = best_edits(rows)
        assert (row["cost"], row["audit"]) == (cost, letters), rows
        assert row["repaired_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_empty_table_and_texts_of_repaired_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert repaired_turns(none, conversation_repairs(none)).count() == 0
    rows = [(1, 0, "user", "A?", "x"), (1, 1, "user", "B.", "x"), (1, 2, "user", "C?", "x"), (1, 3, "assistant", "D.", "x")]
    given = spark.createDataFrame(rows, SCHEMA)
    repaired = [tuple(r) for r in repaired_turns(given, conversation_repairs(given)).collect()]
    assert repaired == [(1, 0, "user", "A?"), (1, 1, "assistant", "B."), (1, 2, "user", "C?"), (1, 3, "assistant", "D.")]


def first_of_the_cheapest(codes):
    """The least (cost, letters) for each state, first turn to last, without checkpoints."""

    def with_inserts(best):
        for _ in range(3):
            for state, (cost, letters) in list(best.items()):
                to = NEXT[state]
                best[to] = min(best.get(to, (10**9, "")), (cost + 5, letters + "I"))
        return best

    best = with_inserts({0: (0, "")})
    for code in codes:
        after = {}
        for state, (cost, letters) in best.items():
            for letter, price, to in MOVES[code][state]:
                after[to] = min(after.get(to, (10**9, "")), (cost + price, letters + letter))
        best = with_inserts(after)
    return min(best[s] for s in (0, 3) if s in best)


def test_checkpoints_do_not_change_the_edits_of_long_conversations():
    rng = random.Random(1)
    for size in (1, 2, 99, 100, 1500):
        codes = bytes(rng.choice([4, 4, 8, 8, 5, 11, 7, 12, 0]) for _ in range(size))
        assert cheapest_edits(codes) == first_of_the_cheapest(codes)
