"""Repairing the structure of logged conversations at the lowest cost.

A sound conversation has one optional system turn, then user and assistant turns in alternation that
end with the assistant. Logs have blank, repeated and cut-off turns, wrong roles and gaps. Turns can
be kept, given another role, deleted, and missing ones inserted; each edit has a whole-number cost.

The cheapest edits are a shortest path through a lattice of (turns handled, role of the last turn
left). It is found by the auction algorithm: every node has a price, a lower bound of what the rest
costs. A path grows from the start to the node where the next step plus its price is cheapest; if that
is dearer than the price of the path's end, the price rises to it and the path steps back. When the
path arrives, prices differ by exactly the costs along all cheapest paths. Following such tight arcs,
the first letter first, gives the first of the cheapest edits in alphabetical order.

Long conversations are solved in blocks from the end, whose prices hold for the blocks before, so the
time grows with the number of turns. Texts stay out of it: a conversation is gathered as one letter and
one key per turn.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from rivergrid.llm.staging import staged
from rivergrid.llm.workers import send_package

REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
#: White space, as far as blank turns are concerned.
SPACE = " \t\n\v\f\r"
FAULTS = ("none", "blank", "duplicate", "truncated")
#: One letter for each pair of fault and role (system, user, assistant, any other).
CODES = "ABCDEFGHIJKLMNOP"
#: Turns solved together.
BLOCK = 64
#: What the last turn left was: nothing yet, system, user or assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
END = -1


def _after(state: int, role: int) -> int | None:
    """The state after a turn of ``role`` (0 system, 1 user, 2 assistant), if it may follow."""
    if role == 0:
        return SYSTEM if state == NOTHING else None
    if role == 1:
        return USER if state != USER else None
    return ASSISTANT if role == 2 and state == USER else None


def _steps(codes: str, i: int, state: int) -> list[tuple[str, int, int, int]]:
    """Edits possible at a node: letter, cost, and the node they lead to, by letter."""
    wanted = ASSISTANT if state == USER else USER
    steps = []
    if i < len(codes):
        fault, role = divmod(CODES.index(codes[i]), 4)
        steps.append(("D", DELETE, i + 1, state))
        extra = CUT_OFF if FAULTS[fault] == "truncated" else 0
        if FAULTS[fault] in ("none", "truncated"):
            if (kept := _after(state, role)) is not None:
                steps.append(("K", extra, i + 1, kept))
            steps.append(("R", REROLE + extra, i + 1, wanted))
    return sorted([*steps, ("I", INSERT, i, wanted)])


def _least(code: str) -> int:
    """The least that a turn can cost, whatever stands around it."""
    return 0 if FAULTS[CODES.index(code) // 4] == "none" else DELETE


class Auction:
    """Prices of the nodes of one block, given what the rest costs from the nodes behind it."""

    def __init__(self, codes: str, lo: int, hi: int, rest: list[int]):
        self.codes, self.hi, self.last = codes, hi, hi == len(codes)
        self.prices, floor = {}, min(rest)
        if self.last:
            self.prices |= {(hi, s): 0 for s in range(4)}
        else:
            self.prices |= {(hi, s): p for s, p in enumerate(rest)}
        for i in range(hi - 1, lo - 1, -1):
            floor += _least(codes[i])
            self.prices |= {(i, s): floor for s in range(4)}
        self.prices[END] = 0
        self.arcs: dict = {}

    def steps(self, node) -> list[tuple[str, int, object]]:
        if node not in self.arcs:
            i, state = node
            if i == self.hi and not self.last:
                self.arcs[node] = [("", self.prices[node], END)]
            else:
                done = [("", 0, END)] if i == len(self.codes) and state in (NOTHING, ASSISTANT) else []
                self.arcs[node] = done + [(edit, cost, (j, s)) for edit, cost, j, s in _steps(self.codes, i, state)]
        return self.arcs[node]

    def settle(self, start) -> int:
        """Raise prices until a cheapest path from ``start`` is tight; returns its cost."""
        prices, path = self.prices, [start]
        while path[-1] != END:
            node = path[-1]
            cost, follower = min(((c + prices[n], n) for _, c, n in self.steps(node)), key=lambda x: x[0])
            if prices[node] < cost:
                prices[node] = cost
                if len(path) > 1:
                    path.pop()
            else:
                path.append(follower)
        return prices[start]

    def trace(self, start) -> tuple[list[tuple[str, object]], object]:
        """The first tight path in alphabetical order, as (edit, node it leads to), and its last node."""
        path, left, dead = [("", start)], [iter(self.steps(start))], set()
        while True:
            node = path[-1][1]
            for edit, cost, follower in left[-1]:
                if self.prices[node] == cost + self.prices[follower] and follower not in dead:
                    if follower == END:
                        return path[1:], node
                    path.append((edit, follower))
                    left.append(iter(self.steps(follower)))
                    break
            else:
                dead.add(node)
                path.pop(), left.pop()


@lru_cache(maxsize=20_000)
def cheapest_edits(codes: str) -> tuple[int, str, tuple[tuple[int | None, str | None], ...]]:
    """Cost, letters of the edits, and the turns left: (place among the turns or None if inserted,
    new role or None if kept)."""
    blocks, rest = [], [0] * 4
    for lo in range((max(len(codes) - 1, 0) // BLOCK) * BLOCK, -1, -BLOCK):
        auction = Auction(codes, lo, min(lo + BLOCK, len(codes)), rest)
        rest = [auction.settle((lo, s)) for s in (range(4) if lo else [NOTHING])]
        blocks.append(auction)
    node, edits, turns = (0, NOTHING), [], []
    for auction in reversed(blocks):
        path, end = auction.trace(node)
        for edit, after in path:
            edits.append(edit)
            if edit != "D":
                role = None if edit == "K" else ("user" if after[1] == USER else "assistant")
                turns.append((None if edit == "I" else after[0] - 1, role))
        node = end
    return rest[0], "".join(edits), tuple(turns)


def _illegal(codes: str) -> int:
    roles = "".join("suax"[CODES.index(c) % 4] for c in codes)
    return sum(roles[i : i + 2] not in ("su", "ua", "au") for i in range(len(roles) - 1))


def _solve(turns: list[str]) -> dict:
    """``turns`` has the letters of each turn: its own and those of its copies."""
    codes = "".join(turns)
    cost, edits, left = cheapest_edits(codes)
    count = {f: sum(CODES.index(c) // 4 == k for c in codes) for k, f in enumerate(FAULTS) if k}
    owner = [i for i, t in enumerate(turns) for _ in t]
    return {**count, "illegal": _illegal(codes), "cost": cost, "edits": edits,
            "turns": [{"place": None if p is None else owner[p], "role": r} for p, r in left]}


SOLUTION = pa.struct([
    *((c, pa.int64()) for c in ("blank", "duplicate", "truncated", "illegal", "cost")), ("edits", pa.string()),
    ("turns", pa.list_(pa.struct([("place", pa.int32()), ("role", pa.string())])))])


def _solve_all(turns: pa.Array) -> pa.Array:
    return pa.array([_solve(t) for t in turns.to_pylist()], SOLUTION)


def _code(fault: Column, role: Column) -> Column:
    initial = F.substring(role, 1, 1)
    kind = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    return F.substring(F.lit(CODES), fault * 4 + kind + 1, F.lit(1))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair conversations given as rows of conv_id, turn, role and text.

    Returns two tables. The first has a row per conversation: ``gaps`` (turn numbers missing between
    the lowest and the highest), how many turns are ``blank``, ``duplicate`` (role and text seen
    earlier) or ``truncated`` (no end mark), each counted by its first fault, ``illegal`` (neighbours
    whose roles may not follow each other), the ``cost`` of the cheapest edits and the ``edits``: K(eep),
    R(ole changed), D(elete), I(nsert). The second has the repaired turns: conv_id, position, role, text.

    Turns are taken by number, those without one first; of turns with the same number, by role and a
    digest of the text. A null role or text counts as one space. Only the first letter of a role says
    what it is. Equal rows are repetitions. Rows without a conv_id belong to no conversation and are
    left out; a conversation of which nothing is left has a row in the first table only. Other columns
    are ignored.
    """
    send_package(turns.sparkSession)
    solve = F.arrow_udf(_solve_all, from_arrow_type(SOLUTION))
    text, role = F.coalesce("text", F.lit(" ")), F.coalesce("role", F.lit(" "))
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", role.alias("role"), F.md5(text.cast("binary")).alias("digest"), text.alias("text"))
    key = ["conv_id", "turn", "role", "digest"]
    rows = staged(rows.groupBy(*key).agg(F.first("text").alias("text"), F.count(F.lit(1)).cast("int").alias("copies")), "turns")

    place = F.struct(F.col("turn").isNotNull().alias("numbered"), F.coalesce("turn", F.lit(0)).alias("number"))
    ending = F.substring(F.rtrim(F.col("text"), F.lit(SPACE)), -1, 1)
    marked = rows.select(*key, "copies", place.alias("place"), ending.alias("ending"))
    first = marked.groupBy("conv_id", "role", "digest").agg(F.min("place").alias("earliest"))
    fault = (F.when(F.col("ending") == "", 1).when(F.col("place") != F.col("earliest"), 2)
             .when(F.col("ending").isin(".", "!", "?"), 0).otherwise(3))
    again = F.when(F.col("ending") == "", 1).otherwise(2)
    code = F.concat(_code(fault, F.col("role")), F.repeat(_code(again, F.col("role")), F.col("copies") - 1))
    coded = marked.join(first, ["conv_id", "role", "digest"]).select("conv_id", F.struct("place", "role", "digest", "turn", code.alias("code")).alias("row"))
    gathered = coded.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    numbers = F.array_compact(F.col("rows.turn"))
    gaps = F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(F.array_distinct(numbers)), F.lit(0))
    solved = staged(gathered.select("conv_id", "rows", gaps.cast("long").alias("gaps"), solve(F.col("rows.code")).alias("found")), "repairs")
    report = solved.select("conv_id", "gaps", *[f"found.{c}" for c in ("blank", "duplicate", "truncated", "illegal", "cost", "edits")])

    sources = F.transform("found.turns", lambda t: F.struct(t["role"].alias("new_role"), F.get("rows", t["place"]).alias("source")))
    left = solved.select("conv_id", F.posexplode(sources).alias("position", "left")).select(
        "conv_id", "position", "left.new_role", *[F.col(f"left.source.{c}").alias(c) for c in ("turn", "role", "digest")])
    same = [left.conv_id == rows.conv_id, left.turn.eqNullSafe(rows.turn), left.role == rows.role, left.digest == rows.digest]
    repaired = left.join(rows, same, "left").select(
        left.conv_id, "position", F.coalesce("new_role", left.role).alias("role"), F.coalesce(rows.text, F.lit("")).alias("text"))
    return report, repaired
