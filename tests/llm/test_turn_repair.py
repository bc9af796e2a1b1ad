"""Conversation repair on invented turns."""

import random

from ledgerloom.llm.turn_repair import BlockTables, apply_repairs, digest_conversations, mark_faults, plan_repairs

CODES = ["-", "s", "u", "a", "o", "S", "U", "A", "O"]  # "-" must go, capitals are truncated


def plain(codes):
    """Least (cost, edits) from every place, worked out turn by turn."""
    step = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}
    best = {"": (0, ""), "s": (4, "II"), "u": (2, "I"), "a": (0, "")}
    for code in reversed(codes):
        role, cut, here = CODES[code].lower(), CODES[code].isupper(), {}
        for place in best:
            options = [(3 + best[place][0], "D" + best[place][1])]
            for new in "sua":
                if code and (place, new) in step:
                    if new == role:
                        options.append((cut + best[new][0], "K" + best[new][1]))
                    if new != "s":
                        options.append((2 + cut + best[new][0], "R" + best[new][1]))
            here[place] = min(options)
        for _ in range(4):
            for place, new in (("", "u"), ("s", "u"), ("u", "a"), ("a", "u")):
                here[place] = min(here[place], (2 + here[new][0], "I" + here[new][1]))
        best = here
    return best[""]


def test_block_lookup_equals_single_turns():
    rng, tables = random.Random(3), BlockTables()
    for _ in range(3000):
        codes = bytes(rng.choices(range(9), k=rng.randint(0, 23)))
        assert tables.solve(codes) == plain(codes)


def test_odd_turns(spark):
    rows = [
        (1, 3, "assistant", "Fine.", "x"),
        (1, 1, "user", "How are you?", "x"),
        (2, 1, "user", "Well", "x"),
        (2, 1, "user", "Well", "x"),
        (None, None, None, "?", "x"),
        (3, 5, "user", None, "x"),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, edit string")
    marked = mark_faults(turns)
    plans = plan_repairs(marked)
    assert {tuple(r) for r in plans.collect()} == {
        (1, 1, 0, 0, 0, 0, 0, "KK"),
        (2, 0, 0, 1, 1, 1, 6, "DD"),
        (None, 0, 0, 0, 0, 0, 3, "D"),
        (3, 0, 1, 0, 0, 0, 3, "D"),
    }
    repaired = apply_repairs(marked, plans)
    assert [tuple(r) for r in repaired.where("conv_id = 1").orderBy("position").collect()] == [
        (1, 0, "user", "How are you?", "K"),
        (1, 1, "assistant", "Fine.", "K"),
    ]
    assert digest_conversations(repaired).count() == 1
    assert plan_repairs(mark_faults(turns.limit(0))).count() == 0
