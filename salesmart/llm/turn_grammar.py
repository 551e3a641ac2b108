"""Repair of conversations whose turns do not alternate, by aligning them with the turns they should have.

A sound conversation is empty, or has an optional system turn and then pairs of a
user's and an assistant's turn: role initials ``(s?(ua)+)?``.  Turns are kept (free),
given another role, deleted, or inserted without text, at least cost.  The turns of a
conversation are aligned with every initial string of feasible length by Wagner and
Fischer's table, of which only Ukkonen's band is filled: the cells that can still lead
to the cheapest repair found so far.  Among equally cheap repairs the one whose audit (the
initials of its edits in order) comes first in ASCII wins.

Long conversations are aligned in blocks of ``BLOCK`` turns.  What a block does to the
rest depends only on the last role before it, so blocks are joined by that role and the
result is the same as that of one large table.

Only role initials and digests of turns are gathered per conversation, some fifty bytes a
turn; texts stay where they are and meet their edits in a join.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 8
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

# The initial that may follow each one; "" is the start of the conversation.
_NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
_ROLES = {"u": "user", "a": "assistant"}
_COMPLETE = ("", "a")
_NEVER = 1 << 60


def _targets(last: str, length: int) -> list[str]:
    """The initial strings of one length that may follow ``last``."""
    if length == 0:
        return [""]
    first = _NEXT[last]
    pair = first + _NEXT[first]
    plain = (pair * (length // 2 + 1))[:length]
    return [plain] if last else [plain, ("s" + "ua" * (length // 2))[:length]]


def _align(turns: str, target: str, most: int) -> tuple[int, str] | None:
    """Cheapest edits from turns to target and their first audit, or None if they cost more than ``most``.

    ``turns`` has a letter per turn: its initial, in upper case if its text is truncated, "x" if it must be deleted.
    """
    n, m = len(turns), len(target)
    usable = [0]
    for t in turns:
        usable.append(usable[-1] + (t != "x"))
    forced, extra = DELETE * (n - usable[n]), usable[n] - m

    def even(d: int) -> int:
        """Least cost of bringing a surplus of ``d`` turns to nothing."""
        return DELETE * d if d > 0 else -INSERT * d

    # The band: surpluses of turns over target places that a repair within ``most`` can have on its way.
    low, high = min(0, extra), max(0, extra)
    while forced + even(low - 1) + even(extra - low + 1) <= most:
        low -= 1
    while forced + even(high + 1) + even(extra - high - 1) <= most:
        high += 1
    # cost[i][j]: from turn i and target place j to both ends.
    cost = [[_NEVER] * (m + 2) for _ in range(n + 2)]
    cost[n][m] = 0
    for i in range(n, -1, -1):
        row, below, turn = cost[i], cost[i + 1], turns[i:i + 1]
        for j in range(min(m, usable[i] - low), max(0, usable[i] - high) - 1, -1):
            best = min(row[j], below[j] + DELETE)
            if j < m:
                if target[j] != "s":
                    best = min(best, row[j + 1] + INSERT)
                if turn and turn != "x":
                    best = min(best, below[j + 1] + _match(turn, target[j]))
            row[j] = best
    if cost[0][0] > most:
        return None
    i = j = 0
    audit = []
    while i < n or j < m:  # of the edits on a cheapest way, the first in ASCII
        left = cost[i][j]
        if i < n and cost[i + 1][j] + DELETE == left:
            audit.append("D")
            i += 1
        elif j < m and target[j] != "s" and cost[i][j + 1] + INSERT == left:
            audit.append("I")
            j += 1
        else:
            audit.append("K" if turns[i].lower() == target[j] else "R")
            i, j = i + 1, j + 1
    return cost[0][0], "".join(audit)


def _match(turn: str, wanted: str) -> int:
    """Cost of letting a turn stand for the wanted initial."""
    truncated = TRUNCATED if turn.isupper() else 0
    if turn.lower() == wanted:
        return truncated
    return _NEVER if wanted == "s" else REROLE + truncated


@lru_cache(maxsize=50_000)
def _repair_block(turns: str, last: str) -> dict[str, tuple[int, str]]:
    """Cheapest repair of a block that follows ``last``, for every last initial that it can end with."""
    kept = sum(t != "x" for t in turns)
    forced = DELETE * (len(turns) - kept)
    # Giving every usable turn its role and inserting two reaches any end, so no repair costs more.
    enough = forced + (REROLE + TRUNCATED) * kept + 2 * INSERT
    best: dict[str, tuple[int, str]] = {}
    # Lengths next to the number of usable turns come first, which soon narrows the band for the rest.
    for length in sorted(range(3 * kept + 3), key=lambda m: abs(m - kept)):
        at_least = forced + (DELETE * (kept - length) if length < kept else INSERT * (length - kept))
        for target in _targets(last, length):
            after = target[-1:] or last
            most = best[after][0] if after in best else enough
            found = _align(turns, target, most) if at_least <= most else None
            if found is not None:
                best[after] = min(best.get(after, found), found)
    return best


def repair(turns: str) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of a conversation given as one letter per turn."""
    reached = {"": (0, "")}
    for start in range(0, len(turns), BLOCK):
        grown: dict[str, tuple[int, str]] = {}
        for last, (cost, audit) in reached.items():
            for after, (more, edits) in _repair_block(turns[start:start + BLOCK], last).items():
                found = (cost + more, audit + edits)
                grown[after] = min(grown.get(after, found), found)
        reached = grown
    return min(reached[last] for last in _COMPLETE if last in reached)


def _edited(turns: str, audit: str) -> list[dict]:
    """The repaired turns: the place of the turn each comes from (None if inserted) and its new role, if any."""
    out, last, i = [], "", 0
    for edit in audit:
        if edit in "KR":
            now = turns[i].lower() if edit == "K" else _NEXT[last]
            out.append({"turn": i, "role": None if edit == "K" else _ROLES[now]})
        elif edit == "I":
            now = _NEXT[last]
            out.append({"turn": None, "role": _ROLES[now]})
        if edit != "D":
            last = now
        i += edit != "I"
    return out


_REPORT = ("struct<blank: long, duplicate: long, truncated: long, illegal: long, cost: long, audit: string, "
           "edited: array<struct<turn: int, role: string>>>")


def _report(conversations: pa.Array) -> pa.Array:
    """Faults and repair of each conversation, given as its turns' (place, role initial, fault, digest) in order."""
    out = []
    for turns in conversations:
        seen: set[bytes] = set()
        letters, initials = [], []
        faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        for t in turns.as_py():
            fault = t["fault"]
            if fault != "blank" and t["said"] in seen:
                fault = "duplicate"
            seen.add(t["said"])
            if fault:
                faults[fault] += 1
            initials.append(t["initial"])
            letter = t["initial"] if t["initial"] in ("s", "u", "a") else "o"
            letters.append("x" if fault in ("blank", "duplicate") else letter.upper() if fault else letter)
        code = "".join(letters)
        cost, audit = repair(code)
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        out.append({**faults, "illegal": illegal, "cost": cost, "audit": audit, "edited": _edited(code, audit)})
    kind = pa.struct([*((n, pa.int64()) for n in ("blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string()),
                      ("edited", pa.list_(pa.struct([("turn", pa.int32()), ("role", pa.string())])))])
    return pa.array(out, kind)


def _fault(text: Column) -> Column:
    """Why a turn is not whole by itself: no character but ASCII white space, or no full stop, ! or ? at its end."""
    last = F.right(F.rtrim(text, F.lit(" \t\n\v\f\r")), F.lit(1))
    return F.when(last == "", "blank").when(~last.isin(".", "!", "?"), "truncated")


def placed_turns(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """Columns conversation, place (from 0), turn, role and text; NULL turns come first, ties go by role and text.

    Rows that repeat another stay as turns of their own.  NULL roles and texts become one space.
    """
    rows = turns.select(F.col(conversation).alias("conversation"), F.col(turn).alias("turn"),
                        F.coalesce(F.col(role), F.lit(" ")).alias("role"), F.coalesce(F.col(text), F.lit(" ")).alias("text"))
    order = Window.partitionBy("conversation").orderBy(F.asc_nulls_first("turn"), "role", "text")
    return rows.withColumn("place", (F.row_number().over(order) - 1).cast("int"))


def conversation_repairs(placed: DataFrame) -> DataFrame:
    """Per conversation of :func:`placed_turns`: its faults, the cost and audit of its cheapest repair, and the repaired turns.

    ``gaps`` counts the turn numbers missing between the lowest and the highest.  A turn is blank, a duplicate
    of an earlier one (role and text) or truncated, whichever comes first; blank and duplicate turns are always deleted.
    ``illegal`` counts neighbours whose role initials do not alternate.  ``edited`` lists the repaired turns in order.
    """
    said = F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), F.col("role"), F.col("text"))))
    slim = placed.select("conversation", "turn", F.struct("place", F.left("role", F.lit(1)).alias("initial"),
                                                          _fault(F.col("text")).alias("fault"), said.alias("said")).alias("t"))
    whole = slim.groupBy("conversation").agg(
        F.sort_array(F.collect_list("t")).alias("turns"), F.min("turn").alias("low"), F.max("turn").alias("high"),
        F.size(F.collect_set("turn")).alias("numbers"))
    gaps = F.coalesce(F.col("high") - F.col("low") + 1 - F.col("numbers"), F.lit(0)).cast("long")
    return (whole.select("conversation", gaps.alias("gaps"), F.arrow_udf(_report, _REPORT)("turns").alias("r"))
            .select("conversation", "gaps", "r.*"))


def repaired_turns(placed: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns after repair: conversation, place, role and text; inserted turns have an empty text."""
    edits = (repairs.select("conversation", F.posexplode("edited").alias("place", "e"))
             .select("conversation", "place", F.col("e.turn").alias("from"), F.col("e.role").alias("new_role")))
    old = placed.select("conversation", F.col("place").alias("from"), F.col("role").alias("old_role"), "text")
    kept = edits.where(F.col("from").isNotNull()).join(old, ["conversation", "from"])
    return (kept.select("conversation", "place", F.coalesce("new_role", "old_role").alias("role"), "text")
            .unionByName(edits.where(F.col("from").isNull())
                         .select("conversation", "place", F.col("new_role").alias("role"), F.lit("").alias("text"))))
