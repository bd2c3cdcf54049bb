"""Conversation repair against a search over all edits. All chat turns here are made up for the tests."""

import hashlib
import random

import pytest

from userseg.llm import conversations, edit_grammar

NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}


def search(turns):
    """Fault counts, illegal neighbours, cost, least edits and digest, turn by turn over all states."""
    seen, faults = set(), []
    for role, text in turns:
        bare = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))

    def insert(found):
        for _ in range(2):
            for state, (cost, edits) in list(found.items()):
                for role in "ua":
                    if to := NEXT.get((state, role)):
                        found[to] = min(found.get(to, (99999, "")), (cost + 3, edits + "I"))
        return found

    found = {"": (0, "")}
    for (role, _), fault in zip(turns, faults):
        options = []
        for state, (cost, edits) in insert(found).items():
            options.append((state, (cost + 4, edits + "D")))
            if fault not in ("blank", "duplicate"):
                cost += 3 * (fault == "truncated")
                options += [(NEXT.get((state, role[:1])), (cost, edits + "K"))]
                options += [(NEXT.get((state, r)), (cost + 3, edits + "R")) for r in "ua"]
        found = {s: min(v for t, v in options if t == s) for s, _ in options if s is not None}
    cost, edits = min(v for s, v in insert(found).items() if s in ("", "a"))
    lines, left, last = [], iter(turns), ""
    for e in edits:
        role, text = (None, "") if e == "I" else next(left)
        if e != "D":
            role = role if e == "K" else "assistant" if last == "u" else "user"
            last = role[0]
            lines.append(f"{role}:{text}")
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return (*map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, edits, digest)


def some_turns(rnd, size):
    roles, texts = ["system", "user", "assistant", "tool", ""], ["Hi.", "Why?", "cut off", " \t", "", "So be it! ", "é…"]
    return [(rnd.choice(roles), rnd.choice(texts) if rnd.random() < 0.5 else f"Text {rnd.random()}.") for _ in range(size)]


def test_repairs_equal_a_search(spark):
    rnd = random.Random(4)
    talks = {i: some_turns(rnd, rnd.choice([1, 2, 3, 5, 8, 13])) for i in range(300)}
    talks[300] = some_turns(rnd, 3000)  # over many partitions
    rows = [(i, n, role, text, "extra") for i, turns in talks.items() for n, (role, text) in enumerate(turns)]
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, plan string").repartition(7)
    got = {r["conv_id"]: tuple(r)[1:] for r in conversations.repair(df).collect()}
    assert got == {i: (0, *search(turns)) for i, turns in talks.items()}
    joined = {}
    for r in conversations.repaired_turns(df).orderBy("conv_id", "place").collect():
        joined.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    for i in talks:
        assert hashlib.sha256("\n".join(joined.get(i, [])).encode()).hexdigest() == got[i][-1]


def test_gaps_nulls_and_ties(spark):
    rows = [
        (1, None, "user", "First."), (1, 5, "assistant", "Second."), (1, 9, None, None), (1, 9, None, None),
        (2, None, "user", "Alone."), (None, 1, "user", "No id."), (None, 2, "assistant", "Still none."),
    ]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in conversations.repair(df).collect()}
    assert (got[1]["gaps"], got[1]["blank"], got[1]["audit"]) == (3, 2, "KKDD")
    assert (got[2]["gaps"], got[2]["audit"], got[2]["cost"]) == (0, "KI", 3)
    assert (got[None]["gaps"], got[None]["audit"]) == (0, "KK")
    assert conversations.repair(df.limit(0)).count() == 0


def test_rules_do_not_change_results():
    """Sequences repaired together, with shared rules, equal those repaired alone."""
    rnd = random.Random(9)
    sequences = ["".join(edit_grammar.turn_symbol(rnd.choice([1, 2]), rnd.choice([0, 0, 0, 3, 1])) for _ in range(rnd.randint(1, 40))) for _ in range(200)]
    together = edit_grammar.Repairer()
    got = together.repair(sequences)
    assert together.rules
    assert got == [edit_grammar.Repairer().repair([s])[0] for s in sequences]


@pytest.mark.parametrize("a, b", [("D", "DI"), ("KDIK", "KDK"), ("KKKKR", "KKKKI"), ("", "K"), ("RI", "RI")])
def test_ropes_compare_as_text(a, b):
    one, other = edit_grammar.Rope.of(a), edit_grammar.Rope.of(b)
    assert (one < other, other < one, str(one + other)) == (a < b, b < a, a + b)
