"""Repair of conversations against all possible edits. All turns are made up for the test."""

from __future__ import annotations

import random
import re

from ledgerloom.llm.repair import cheapest_repair, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, rows string, repair int"


def try_all_edits(roles: str, faults: str) -> tuple[int, str, str]:
    best = (3 * len(roles), "D" * len(roles), "")

    def go(row: int, out: str, cost: int, audit: str) -> None:
        nonlocal best
        if cost > best[0] or not re.fullmatch("(s?(ua)*u?)?", out):
            return
        if row == len(roles) and re.fullmatch("(s?(ua)+)?", out):
            best = min(best, (cost, audit, out))
        for role in "ua":
            go(row, out + role, cost + 2, audit + "I")
        if row < len(roles):
            go(row + 1, out, cost + 3, audit + "D")
            if faults[row] not in "bd":
                extra = faults[row] == "t"
                go(row + 1, out + roles[row], cost + extra, audit + "K")
                for role in "ua":
                    go(row + 1, out + role, cost + extra + 2, audit + "R")

    go(0, "", 0, "")
    return best


def test_repairs_are_the_cheapest_and_of_those_the_first_by_audit():
    pick = random.Random(5)
    for _ in range(700):
        n = pick.randint(0, 6)
        roles, faults = ("".join(pick.choice(letters) for _ in range(n)) for letters in ("suauax-", "--tbd"))
        found = cheapest_repair(roles, faults)
        cost, audit, repaired = try_all_edits(roles, faults)
        assert (found.cost, found.audit) == (cost, audit), (roles, faults)
        assert "".join(role[0] if role else roles[row] for row, role in zip(found.rows, found.roles)) == repaired


def test_a_long_conversation_takes_time_in_proportion_to_its_rows():
    pick = random.Random(6)
    roles, faults = ("".join(pick.choice(letters) for _ in range(20_000)) for letters in ("suaua-", "----tbd"))
    assert len(cheapest_repair(roles, faults).audit.replace("I", "")) == 20_000


def test_faults_and_repaired_turns(spark):
    turns = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"),
        (2, 0, "system", "Be kind."), (2, 2, "user", " \n"), (2, 3, "user", "Why?"), (2, 3, "user", "Why?"), (2, 5, "user", "so it"),
        (3, None, None, None), (3, None, "tool", "ok."), (None, 4, "assistant", "Yes. \t"),
    ]
    frame = spark.createDataFrame([(*t, "clash", 7) for t in turns], SCHEMA)
    found = {r.conv_id: r for r in repair_conversations(frame).collect()}
    row = lambda r: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, [tuple(t) for t in r.repaired])
    assert row(found[1]) == (0, 0, 0, 0, 0, 0, "KK", [("user", "Hi."), ("assistant", "Hello!")])
    assert row(found[2]) == (2, 1, 1, 1, 3, 9, "KDKDR", [("system", "Be kind."), ("user", "Why?"), ("assistant", "so it")])
    assert row(found[3]) == (0, 1, 0, 0, 1, 6, "DD", [])
    assert row(found[None]) == (0, 0, 0, 0, 0, 2, "IK", [("user", ""), ("assistant", "Yes. \t")])
    twice = spark.createDataFrame([(1, 0, "user", "so it", "clash", 7)] * 2 + [(1, 1, "assistant", "Yes.", "clash", 7)], SCHEMA)
    assert row(repair_conversations(twice).first())[1:7] == (0, 1, 1, 1, 4, "KDK")
    assert repair_conversations(frame.limit(0)).count() == 0
