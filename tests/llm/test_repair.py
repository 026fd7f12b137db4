"""Conversation repair against a search through all edits."""

from __future__ import annotations

import itertools
import random
import re

from velado.llm.repair import cheapest_edits, compress, kept_turns, repair_conversations


def _all_repairs(sequence: str, inserts: int) -> list[tuple[int, str]]:
    """Every way to edit a short sequence into a wanted order, as (cost, edits)."""
    found = []
    for edits in itertools.product("KRD", repeat=len(sequence)):
        for gaps in itertools.product(range(inserts + 1), repeat=len(sequence) + 1):
            plan = "".join("I" * n + e for n, e in zip(gaps, [*edits, ""]))
            cost, choices, place = 0, [""], 0
            for edit in plan:
                own = sequence[place] if edit != "I" else ""
                place += edit != "I"
                if edit == "D":
                    cost += 4
                    continue
                if own == "x":
                    choices = []
                    break
                cost += (0 if edit == "K" else 3) + (3 if own.isupper() else 0)
                roles = own.lower() if edit == "K" else "ua"
                choices = [c + r for c in choices for r in roles]
            if any(re.fullmatch("(s?(ua)+)?", c) for c in choices):
                found.append((cost, plan))
    return found


def test_cheapest_edits_equal_a_full_search():
    pick = random.Random(5)
    sequences = ["", *"suaoSUAOx", *("".join(pick.choices("suaUAox", k=pick.randint(2, 4))) for _ in range(60))]
    expected = [min(_all_repairs(s, 2)) for s in sequences]
    assert cheapest_edits(sequences) == expected


def test_the_grammar_gives_back_the_sequences():
    pick = random.Random(6)
    sequences = ["".join(pick.choices("uaUx", k=n)) for n in (0, 1, 2, 50, 3000)] + ["ua" * 5000, "u" * 4097]
    compressed, rules = compress(sequences)

    def expand(symbol: str) -> str:
        return "".join(map(expand, rules[symbol])) if symbol in rules else symbol

    assert ["".join(map(expand, s)) for s in compressed] == sequences
    assert sum(map(len, compressed)) < sum(map(len, sequences)) / 5


def test_a_conversation_is_repaired_alike_alone_and_among_others():
    pick = random.Random(8)
    sequences = ["".join(pick.choices("suaUAox", k=pick.randint(0, 40))) for _ in range(80)]
    assert cheapest_edits(sequences) == [cheapest_edits([s])[0] for s in sequences]


def test_places_of_turns():
    assert kept_turns("KDIRI") == [0, None, 2, None]
    assert kept_turns("") == []


# Turns made up for the test.
ROWS = [
    (1, 0, "system", "Be kind."),
    (1, 1, "user", "Hello."),
    (1, 3, "user", "Hello."),
    (1, 4, "assistant", "Hi, how are"),
    (2, 5, "assistant", " \n"),
    (3, None, None, None),
    (4, None, "user", "No number."),
    (4, 2, None, "No role."),
    (4, 2, "assistant", None),
    (None, 1, "user", "No conversation."),
    (5, 1, "user", "Cut off"),
    (5, 1, "user", "Cut off"),
    (5, 2, "assistant", "Yes."),
]


def test_rows(spark):
    rows = spark.createDataFrame([(*r, "x", 1) for r in ROWS], "conv_id bigint, turn bigint, role string, text string, fault string, gaps int")
    found = {r.conv_id: r for r in repair_conversations(rows.repartition(3)).collect()}
    counts = {k: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for k, r in found.items()}
    assert counts == {
        1: (1, 0, 1, 1, 1, 7, "KKDK"),
        2: (0, 1, 0, 0, 0, 4, "D"),
        3: (0, 0, 0, 0, 0, 0, ""),
        4: (0, 1, 0, 0, 2, 7, "KRD"),
        5: (0, 0, 1, 1, 1, 7, "KDK"),
        None: (0, 0, 0, 0, 0, 3, "KI"),
    }
    repaired = {k: [tuple(t) for t in r.repaired] for k, r in found.items()}
    assert repaired[1] == [("system", "Be kind."), ("user", "Hello."), ("assistant", "Hi, how are")]
    assert repaired[2] == repaired[3] == []
    assert repaired[4] == [("user", "No number."), ("assistant", "No role.")]
    assert repaired[None] == [("user", "No conversation."), ("assistant", "")]


def test_empty_table(spark):
    rows = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert repair_conversations(rows).collect() == []
