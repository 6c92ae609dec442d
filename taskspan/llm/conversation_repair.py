"""Repair of conversations whose turns don't alternate as a chat model needs them.

A sound conversation is an optional system turn and one or more pairs of a user and an
assistant turn, or nothing at all.  The repair with the least cost is found by aligning the
turns with the role sequences of every length that this allows.
"""

from __future__ import annotations

from functools import lru_cache
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

INSERT, CHANGE_ROLE, DELETE, TRUNCATED = 3, 3, 4, 3
NEVER = 1 << 29
SPACE = " \t\n\x0b\x0c\r"
# Table cells of an alignment that are all kept; larger tables keep some rows and work out the others again.
KEPT_CELLS = 20_000_000
# A turn in the alignment: the first letter of its role, a question mark for other roles, in upper
# case (or an exclamation mark) if its text is truncated; a hyphen if it can't stay.
LOST, OTHER, OTHER_TRUNCATED = "-", "?", "!"


def _greedy_cost(turns: np.ndarray, truncated: np.ndarray) -> int:
    """Cost of a plain repair from left to right, which the best one can't exceed."""
    cost, wanted = TRUNCATED * int(truncated.sum()), "u"
    for at, role in enumerate(turns):
        if role in ("u", "a"):
            cost += INSERT * (role != wanted)
            wanted = "a" if role == "u" else "u"
        elif at or role != "s":
            cost, wanted = cost + CHANGE_ROLE, "a" if wanted == "u" else "u"
    return cost + INSERT * (wanted == "a") + 2 * INSERT * (len(turns) == 1 and turns[0] == "s")


class _Alignment:
    """Costs of turning the turns from each one on into the last m roles of ``...uaua``, for every m within reach.

    Sequences of all lengths end alike, so one table serves them all.  Its columns are
    diagonals, m less the number of turns left; those that cost more than ``limit`` to reach
    are left out.
    """

    def __init__(self, turns: np.ndarray, truncated: np.ndarray, limit: int):
        self.turns, self.extra = turns, np.where(truncated, TRUNCATED, 0)
        spare = limit - int(self.extra.sum())
        self.fewer = min(limit // DELETE, spare, len(turns))
        self.shift = np.arange(-self.fewer, spare // INSERT + 1)
        self.slope = INSERT * np.arange(len(self.shift))
        row = np.where(self.shift >= 0, INSERT * self.shift, NEVER)
        step = 1 if len(turns) * len(row) <= KEPT_CELLS else isqrt(len(turns))
        self.kept, self.between = {len(turns): row}, {}
        for at in range(len(turns) - 1, -1, -1):
            row = self._before(row, at)
            if at % step == 0:
                self.kept[at] = row

    def _before(self, after: np.ndarray, at: int) -> np.ndarray:
        """The row of a turn, from that of the next one."""
        length = self.shift + len(self.turns) - at
        changed = np.where(length % 2 == 1, self.turns[at] != "a", self.turns[at] != "u")
        stays = np.where(length > 0, after + CHANGE_ROLE * changed + self.extra[at], NEVER)
        row = np.where(length >= 0, np.minimum(stays, np.append(after[1:], NEVER) + DELETE), NEVER)
        return np.minimum(np.minimum.accumulate(row - self.slope) + self.slope, NEVER)

    def _row(self, at: int) -> np.ndarray:
        if at in self.kept:
            return self.kept[at]
        if at not in self.between:
            end = next(row for row in range(at, len(self.turns) + 1) if row in self.kept)
            row, self.between = self.kept[end], {}
            while (end := end - 1) not in self.kept:
                self.between[end] = row = self._before(row, end)
        return self.between[at]

    def cost(self, at: int, lengths: np.ndarray) -> np.ndarray:
        """Costs of the turns from ``at`` on for the last ``lengths`` roles."""
        column = lengths - (len(self.turns) - at) + self.fewer
        inside = (column >= 0) & (column < len(self.shift)) & (lengths >= 0)
        return np.where(inside, self._row(at)[np.where(inside, column, 0)], NEVER)

    def audit(self, at: int, lengths: np.ndarray, cost: int) -> str:
        """The least of the texts of edits that cost ``cost`` for one of ``lengths``, found by following all of them at once."""
        letters = []
        while at < len(self.turns) or not (lengths == 0).any():
            ways = [("I", 0, 1, INSERT)]
            if at < len(self.turns):
                stays = int(self.extra[at])
                ways = [("D", 1, 0, DELETE), *ways, ("K", 1, 1, stays), ("R", 1, 1, stays + CHANGE_ROLE)]
            for letter, turns, roles, price in ways:
                rest = lengths - roles
                if letter == "K":
                    rest = rest[np.where(lengths % 2 == 1, "a", "u") == self.turns[at]]
                rest = rest[self.cost(at + turns, rest) == cost - price]
                if len(rest):
                    letters.append(letter)
                    at, lengths, cost = at + turns, rest, cost - price
                    break
        return "".join(letters)


def align(code: str) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of the turns in ``code``; :func:`repair` explains both."""
    letters = np.array(list(code), "<U1")
    left = letters[letters != LOST]
    truncated = np.char.isupper(left) | (left == OTHER_TRUNCATED)
    turns = np.char.lower(left)
    table = _Alignment(turns, truncated, _greedy_cost(turns, truncated))
    lengths = np.arange(0, len(turns) + len(table.shift) + 2, 2)
    costs = table.cost(0, lengths)
    plain = best = int(costs.min())
    # A system turn can only stay as the first one: all before it go, and a pair has to follow.
    first = None
    for at in np.flatnonzero(turns == "s").tolist():
        price = DELETE * at + int(table.extra[at])
        if price > best:
            break
        total = price + int(table.cost(at + 1, lengths[1:]).min())
        if total <= best:
            best, first = total, at  # of equal ones the last, as it has more deletions in front
    audits = [table.audit(0, lengths[costs == best], best)] if plain == best else []
    if first is not None:
        rest = best - DELETE * first - int(table.extra[first])
        audits.append("D" * first + "K" + table.audit(first + 1, lengths[1:][table.cost(first + 1, lengths[1:]) == rest], rest))
    # Lost turns go back to their places; there a deletion comes before insertions.
    edits, audit = iter(min(audits)), []
    for letter in letters:
        edit = "D" if letter == LOST else next(edits)
        while edit == "I":
            audit.append(edit)
            edit = next(edits)
        audit.append(edit)
    return best + DELETE * (len(letters) - len(left)), "".join(audit) + "".join(edits)


_align_short = lru_cache(100_000)(align)


def _align_all(codes: pd.Series) -> pd.DataFrame:
    """Repairs of many conversations; ``sources`` has the place of each repaired turn among the given ones, -1 for a new one."""
    rows = []
    for code in codes:
        cost, audit = (_align_short if len(code) <= 40 else align)(code)
        edits = np.array(list(audit), "<U1")
        places = np.where(edits == "I", -1, np.cumsum(edits != "I") - 1)
        rows.append((cost, audit, places[edits != "D"].astype(np.int32)))
    return pd.DataFrame(rows, columns=["cost", "audit", "sources"])


def repair(conversations: DataFrame) -> DataFrame:
    """Count the faults of each conversation and repair it at the least cost.

    ``conversations`` has one row per turn with ``conv_id``, ``turn``, ``role`` and ``text``.
    Rows are ordered by turn (null first), rows of one turn by role and text.  A row's first
    fault counts: its text is blank or null, an earlier row has the same role and text, or the
    text's last character that isn't white space isn't one of ``.!?``.  Roles count by their first letter.

    An edit keeps a turn (K, free), makes its role user or assistant (R, 3), deletes it (D, 4;
    blank and duplicate turns must go) or inserts an empty user or assistant turn (I, 3).
    Truncated turns that stay cost 3 more.  What is left is empty, or an optional system turn
    and pairs of user and assistant.  Of the cheapest repairs, the one whose edits come first in the
    alphabet is taken.

    Returns a row per ``conv_id`` (null ids form one conversation): ``gaps`` (turn numbers
    missing between the first and last one), ``blank``, ``duplicate``, ``truncated``,
    ``illegal`` (neighbours in a wrong order of roles), ``cost``, ``audit`` (the edits) and
    ``turns``, the repaired conversation as an array of ``role`` and ``text``.  A conversation has to fit into a task.
    """
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    trimmed = F.rtrim(F.coalesce("text", F.lit("")), F.lit(SPACE))
    judged = conversations.select("conv_id", "turn", "role", "text").repartition("conv_id").withColumn("nth", F.row_number().over(same)).withColumn(
        "fault", F.when(trimmed == "", "blank").when(F.col("nth") > 1, "duplicate").when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), "truncated"))
    chats = judged.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text", "nth", "fault"))).alias("given"),
        *(F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")))

    def initial(turn: Column) -> Column:
        letter = F.left(turn["role"], F.lit(1))
        return F.when(letter.isin("s", "u", "a"), letter).otherwise(OTHER)

    def code(turn: Column) -> Column:
        return (F.when(turn["fault"].isin("blank", "duplicate"), LOST)
                .when(turn["fault"] == "truncated", F.translate(F.upper(initial(turn)), OTHER, OTHER_TRUNCATED)).otherwise(initial(turn)))

    numbers = F.array_distinct(F.filter(F.transform("given", lambda turn: turn["turn"].cast("long")), lambda turn: turn.isNotNull()))
    initials = F.transform("given", initial)
    pairs = F.zip_with(F.slice(initials, 1, F.size("given") - 1), F.slice(initials, 2, F.size("given")), lambda one, other: F.concat(one, other))
    align_all = F.pandas_udf(_align_all, "cost long, audit string, sources array<int>")
    aligned = chats.select(
        "*", F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers), F.lit(0)).cast("long").alias("gaps"),
        F.size(F.filter(pairs, lambda pair: ~pair.isin("su", "ua", "au"))).cast("long").alias("illegal"),
        align_all(F.array_join(F.transform("given", code), "")).alias("repair"))
    sources = F.col("repair")["sources"]

    def turn(source: Column, at: Column) -> Column:
        given = F.when(source >= 0, F.get("given", source))
        role = F.when((F.size(sources) - at) % 2 == 1, "assistant").otherwise("user")
        stays = (F.left(given["role"], F.lit(1)) == F.left(role, F.lit(1))) | ((at == 0) & (F.size(sources) % 2 == 1))
        return F.struct(F.when(stays, given["role"]).otherwise(role).alias("role"), F.coalesce(given["text"], F.lit("")).alias("text"))

    return aligned.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "repair.cost", "repair.audit", F.transform(sources, turn).alias("turns"))
