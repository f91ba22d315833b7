"""Repair the structure of conversations at the least cost.

A sound conversation is empty, or has an optional system turn followed by pairs
of a user and an assistant turn. Rows may be kept, given another role or deleted,
and empty turns may be inserted; blank and repeated rows have to go. The cheapest
such edits are found by a depth-first branch-and-bound over prefixes of the
conversation. Equally cheap repairs are told apart by their audit, the edits'
initials in order (``D``, ``I``, ``K``, ``R``): the one that sorts first wins.

A conversation is one training sample, so each is repaired by one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.session import ship_library

DELETE, INSERT, REROLE, CUT_OFF = 3, 2, 2, 1

# What stands at the end of a repaired prefix, and which role initials may follow there.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {NOTHING: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
COMPLETE = (NOTHING, ASSISTANT)
#: The role that an inserted turn, or a row with a new role, gets behind each end.
NEXT = {NOTHING: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}


class Step(NamedTuple):
    """One edit that leads from the prefix of ``row`` rows, ending in ``end``, at total ``cost``; ``role`` is null if kept."""

    row: int
    end: int
    cost: int
    depth: int
    letter: str
    role: str | None


class Repair(NamedTuple):
    cost: int
    audit: str
    #: For each repaired turn its row, or -1 for an inserted one, and its new role, if any.
    rows: list[int]
    roles: list[str | None]


def _edits(roles: str, faults: str, at: Step) -> Iterator[Step]:
    """All edits that may follow, by letter."""
    row, end, cost, depth = at.row, at.end, at.cost, at.depth + 1
    if row < len(roles):
        yield Step(row + 1, end, cost + DELETE, depth, "D", None)
    yield Step(row, FOLLOWS[end][NEXT[end][0]], cost + INSERT, depth, "I", NEXT[end])
    if row < len(roles) and faults[row] not in "bd":
        cost += CUT_OFF if faults[row] == "t" else 0
        kept = FOLLOWS[end].get(roles[row])
        if kept is not None:
            yield Step(row + 1, kept, cost, depth, "K", None)
        if roles[row] != NEXT[end][0]:
            yield Step(row + 1, FOLLOWS[end][NEXT[end][0]], cost + REROLE, depth, "R", NEXT[end])


def _suffix_bounds(roles: str, faults: str) -> list[dict[int, int]]:
    """For each row and each end before it, a cost that repairing it and all later rows can't go below."""
    def with_inserts(after: dict[int, int]) -> dict[int, int]:
        for _ in range(2):
            after = {end: min(cost, INSERT + after[FOLLOWS[end][NEXT[end][0]]]) for end, cost in after.items()}
        return after

    bounds = [with_inserts({end: 0 if end in COMPLETE else 2 * INSERT for end in FOLLOWS})]
    for row in range(len(roles) - 1, -1, -1):
        steps = {end: [s for s in _edits(roles, faults, Step(row, end, 0, 0, "", None)) if s.row > row] for end in FOLLOWS}
        bounds.append(with_inserts({end: min(s.cost + bounds[-1][s.end] for s in steps[end]) for end in FOLLOWS}))
    return bounds[::-1]


@lru_cache(maxsize=10_000)
def cheapest_repair(roles: str, faults: str) -> Repair:
    """The best edits for rows with these role initials and faults (``b`` blank, ``d`` duplicate, ``t`` truncated, else sound).

    The stack holds the edits still to try, those that sort first on top. So prefixes come up in the order of their
    audits, and one that reaches the same row and end as an earlier one has to be cheaper to go on. The bounds leave
    little to try in vain, so the search takes time in proportion to the rows.
    """
    bounds = _suffix_bounds(roles, faults)
    limit = bounds[0][NOTHING]
    best: Repair | None = None
    cheapest: dict[tuple[int, int], int] = {}
    path: list[Step] = []
    stack = [Step(0, NOTHING, 0, 0, "", None)]
    while stack:
        at = stack.pop()
        if at.cost + bounds[at.row][at.end] > limit or cheapest.get((at.row, at.end), at.cost + 1) <= at.cost:
            continue
        cheapest[at.row, at.end] = at.cost
        del path[max(at.depth - 1, 0):]
        if at.depth:
            path.append(at)
        if at.row == len(roles) and at.end in COMPLETE:
            kept = [(-1 if s.letter == "I" else s.row - 1, s.role) for s in path if s.letter != "D"]
            best = Repair(at.cost, "".join(s.letter for s in path), [row for row, _ in kept], [role for _, role in kept])
            limit = at.cost - 1
        else:
            stack.extend(reversed(list(_edits(roles, faults, at))))
    return best


def _repairs(roles: pd.Series, faults: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([cheapest_repair(r, f) for r, f in zip(roles, faults)], columns=Repair._fields)


def _adjacent(role: Column, after: Column) -> Column:
    return F.concat(F.substr(role, F.lit(1), F.lit(1)), F.substr(after, F.lit(1), F.lit(1)))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row for each conversation in ``conv_id, turn, role, text``, with its faults and its cheapest repair.

    Rows are taken by ``turn``, nulls first, then by role and text; null roles and texts count as one space. A row's first
    fault counts: ``blank`` (white space only), ``duplicate`` (an earlier row has the same role and text) or ``truncated``
    (doesn't end in ``.``, ``!`` or ``?``). Further columns: ``gaps`` in the turn numbers, ``illegal`` neighbouring roles,
    ``cost`` and ``audit`` of the repair, and ``repaired``, the resulting turns (``role, text``). Rows without a ``conv_id``
    form one conversation. Other columns are ignored.
    """
    ship_library(turns.sparkSession)
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in ("role", "text"))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    solid = F.regexp_replace("text", r"[\x20\x09-\x0D]+\z", "")
    fault = (F.when(solid == "", "b").when(F.col("nth") > 1, "d")
             .when(~F.substr(solid, F.lit(-1)).isin(".", "!", "?"), "t").otherwise("-"))
    # equal rows of one turn stay in the order in which they were numbered, so the first is the original
    row = F.struct("turn", "role", "text", "nth", F.rpad(F.substr("role", F.lit(1), F.lit(1)), F.lit(1), F.lit("-")).alias("initial"), "fault")
    found = (rows.repartition("conv_id").withColumn("nth", F.row_number().over(same)).withColumn("fault", fault).groupBy("conv_id")
             .agg(F.sort_array(F.collect_list(row)).alias("rows"), F.min("turn").alias("low"), F.max("turn").alias("high"), F.count_distinct("turn").alias("distinct")))
    repairs = F.pandas_udf(_repairs, "cost long, audit string, rows array<int>, roles array<string>")
    found = found.withColumn("repair", repairs(F.array_join("rows.initial", ""), F.array_join("rows.fault", "")))

    def count(letter: str) -> Column:
        return F.size(F.filter("rows.fault", lambda f: f == letter)).cast("long")

    pairs = F.zip_with("rows.role", F.slice("rows.role", F.lit(2), F.size("rows")), _adjacent)
    illegal = F.filter(F.slice(pairs, F.lit(1), F.size("rows") - 1), lambda p: ~p.isin("su", "ua", "au"))
    source = F.col("rows")
    repaired = F.zip_with("repair.rows", "repair.roles", lambda at, new: F.struct(
        F.coalesce(new, F.get(source, at)["role"]).alias("role"), F.when(at < 0, "").otherwise(F.get(source, at)["text"]).alias("text")))
    return found.select("conv_id", F.coalesce(F.col("high") - F.col("low") + 1 - F.col("distinct"), F.lit(0)).cast("long").alias("gaps"),
                        count("b").alias("blank"), count("d").alias("duplicate"), count("t").alias("truncated"), F.size(illegal).cast("long").alias("illegal"),
                        "repair.cost", "repair.audit", repaired.alias("repaired"))
