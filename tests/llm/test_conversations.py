"""Conversation repair against brute force. All chat turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from chainlens.llm import conversations

STRUCTURE = re.compile("(s?(ua)+)?")


def every_way(symbols):
    """The cheapest edits by trying all of them; symbols as in the module."""
    best = (4 * len(symbols), "D" * len(symbols))

    def go(i, roles, edits, cost, inserted):
        nonlocal best
        if i == len(symbols) and STRUCTURE.fullmatch(roles):
            best = min(best, (cost, edits))
        if cost > best[0]:
            return
        if i < len(symbols):
            go(i + 1, roles, edits + "D", cost + 4, inserted)
            if symbols[i] > 1:
                late = 3 * (symbols[i] % 2)
                go(i + 1, roles + "xsua"[symbols[i] // 2 - 1], edits + "K", cost + late, inserted)
                for role in "ua":
                    go(i + 1, roles + role, edits + "R", cost + late + 3, inserted)
        if inserted < len(symbols) + 2:
            for role in "ua":
                go(i, roles + role, edits + "I", cost + 3, inserted + 1)

    go(0, "", "", 0, 0)
    return best[1], best[0]


def test_edits_are_the_cheapest_and_first_of_equals():
    rng = random.Random(3)
    cases = [s for n in range(3) for s in itertools.product(range(1, 10), repeat=n)]
    cases += [[rng.randint(1, 9) for _ in range(n)] for n in (3, 4, 5, 6) for _ in range(25)]
    for symbols in cases:
        assert conversations.cheapest_edits(bytes(symbols)) == every_way(symbols), symbols


ROWS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello."),
    (2, 3, "user", "One."), (2, 3, "user", "One."), (2, 7, "assistant", "Two"), (2, None, None, None),
    (3, 1, "tool", "x!\t"), (3, 2, "assistant", "Yes."),
    (4, 1, "user", " \n"),
    (None, 1, "user", "Lost."),
]


def _turns(spark, rows=ROWS):
    # Extra columns are ignored, also those named like the results.
    return spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id bigint, turn bigint, role string, text string, audit string, place int")


def test_faults_and_repaired_turns(spark):
    audits = conversations.audit_conversations(_turns(spark))
    assert {r.conv_id: tuple(r)[1:] for r in audits.collect()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (3, 1, 1, 1, 2, 11, "DKDK"),
        3: (0, 0, 0, 0, 1, 3, "RK"),
        4: (0, 1, 0, 0, 0, 4, "D"),
        None: (0, 0, 0, 0, 0, 3, "KI"),
    }
    repaired = conversations.repair_conversations(_turns(spark), audits).orderBy("conv_id", "place").collect()
    assert [(r.conv_id, r.place, r.role, r.text, r.edit) for r in repaired] == [
        (None, 0, "user", "Lost.", "K"), (None, 1, "assistant", "", "I"),
        (1, 0, "system", "Be kind.", "K"), (1, 1, "user", "Hi?", "K"), (1, 2, "assistant", "Hello.", "K"),
        (2, 0, "user", "One.", "K"), (2, 1, "assistant", "Two", "K"),
        (3, 0, "user", "x!\t", "R"), (3, 1, "assistant", "Yes.", "K"),
    ]
    assert repaired[4].sha256 == hashlib.sha256(b"system:Be kind.\nuser:Hi?\nassistant:Hello.").hexdigest()


def test_long_conversations_and_empty_tables(spark):
    long = [(5, i, ("user", "assistant")[i % 2], f"Turn {i}. " + "word " * (100_000 * (i == 7)) + ".") for i in range(3001)]
    audits = conversations.audit_conversations(_turns(spark, long))
    assert [r.audit for r in audits.collect()] == ["K" * 3001 + "I"]
    assert conversations.repair_conversations(_turns(spark, long), audits).count() == 3002
    none = conversations.audit_conversations(_turns(spark, []))
    assert none.count() == conversations.repair_conversations(_turns(spark, []), none).count() == 0
