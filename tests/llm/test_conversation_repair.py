import random
from itertools import product

import pytest

from rivergrid.llm.conversation_repair import BLOCK, CODES, FAULTS, cheapest_edits, repair_conversations

COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}


def code(fault, role):
    return CODES[FAULTS.index(fault) * 4 + "suax".index(role)]


def sound(roles):
    rest = roles.removeprefix("s")
    return roles == "" or rest != "" and rest == "ua" * (len(rest) // 2)


def every_repair(codes):
    """All edits with up to two insertions before each turn and at the end, with their costs."""
    def repair(i, roles):
        for n in range(3):
            for new in product("ua", repeat=n):
                so_far = roles + "".join(new)
                if i == len(codes):
                    if sound(so_far):
                        yield 5 * n, "I" * n
                    continue
                fault, role = FAULTS[CODES.index(codes[i]) // 4], "suax"[CODES.index(codes[i]) % 4]
                options = [("D", so_far)]
                if fault in ("none", "truncated"):
                    options += [("K", so_far + role), ("R", so_far + "u"), ("R", so_far + "a")]
                for letter, after in options:
                    extra = 5 if fault == "truncated" and letter != "D" else 0
                    for cost, rest in repair(i + 1, after):
                        yield 5 * n + COSTS[letter] + extra + cost, "I" * n + letter + rest
    return repair(0, "")


def test_edits_are_the_cheapest_and_first():
    rng = random.Random(3)
    for _ in range(60):
        codes = "".join(rng.choice(CODES) for _ in range(rng.randint(0, 3)))
        assert cheapest_edits(codes)[:2] == min(every_repair(codes)), codes


def test_long_conversations_are_solved_in_blocks(monkeypatch):
    rng = random.Random(5)
    several = ["".join(rng.choices(CODES, [4, 9, 9, 1] + [1] * 12, k=n)) for n in (BLOCK, BLOCK + 1, 5 * BLOCK + 7)]
    in_blocks = [cheapest_edits(c) for c in several]
    cheapest_edits.cache_clear()
    monkeypatch.setattr("rivergrid.llm.conversation_repair.BLOCK", 10_000)
    assert in_blocks == [cheapest_edits(c) for c in several]


def test_repair(spark):
    # Chat turns made up for this test.
    rows = [
        (1, 0, "user", "Hello there."), (1, 1, "assistant", "Good day!"),
        (2, None, None, None), (2, 3, "user", "Is it far?"), (2, 7, "user", "Not at all."), (2, 7, "user", "Not at all."),
        (3, 0, "user", "  \n"), (3, 1, "user", None),
        (None, 0, "user", "Lost."),
    ]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, edits string")
    report, repaired = repair_conversations(turns)
    assert {tuple(r) for r in report.collect()} == {
        (1, 0, 0, 0, 0, 0, 0, "KK"),
        (2, 3, 1, 1, 0, 3, 5, "DKRD"),
        (3, 0, 2, 0, 0, 1, 4, "DD"),
    }
    assert sorted(tuple(r) for r in repaired.collect()) == [
        (1, 0, "user", "Hello there."), (1, 1, "assistant", "Good day!"),
        (2, 0, "user", "Is it far?"), (2, 1, "assistant", "Not at all."),
    ]


@pytest.mark.parametrize("part", [0, 1])
def test_empty_table(spark, part):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair_conversations(empty)[part].count() == 0
