"""The cheapest edits that turn damaged conversations into well-formed ones.

A well-formed conversation is empty, or an optional system line and then lines
of user and assistant by turns, the last one by the assistant. A line may be
kept, given another role or deleted, and empty lines may be inserted.

Every line is reduced to a symbol for its role and its fault. Equal neighbours
form a run, and a run changes the costs by a power of one small min-plus matrix.
Texts stay where they are until the edits are known; lines of one conversation
are dealt out over all tasks in order, so that only a symbol or less for each
line meets in one place, no more than the audit that is returned for them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, groupby, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campaign_metrics.llm.storage import stored

INITIALS = "sua"  # system, user, assistant; any other role has to change
FAULTS = ("clean", "blank", "duplicate", "truncated")
BLANK, DUPLICATE, TRUNCATED = 1, 2, 3
REROLE, DELETE, INSERT, UNFINISHED = 3, 4, 3, 3
# What has been said so far: nothing, a system line, a user's line or an assistant's line last.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)  # the only role that can follow, but for a first system line
KEEPS = {(EMPTY, 0): SYSTEM, (EMPTY, 1): USER, (SYSTEM, 1): USER, (USER, 2): ASSISTANT, (ASSISTANT, 1): USER}
END = (0, 2 * INSERT, INSERT, 0)  # cost of completing a conversation after its last line
ROLES = {USER: "user", ASSISTANT: "assistant"}
NEVER = float("inf")
BLOCK = 1024  # lines of a run whose costs are held at a time
PIECE = 4096  # lines that are packed together

Vector = tuple[float, ...]
Runs = tuple[tuple[int, int], ...]


def choices(symbol: int) -> Iterator[tuple[str, int, int, int]]:
    """What can be done with a line, as (letter, state before, state after, cost)."""
    role, fault = divmod(symbol, len(FAULTS))
    more = UNFINISHED if fault == TRUNCATED else 0
    for state in range(4):
        yield "D", state, state, DELETE
        if fault not in (BLANK, DUPLICATE):
            yield "R", state, NEXT[state], REROLE + more
            if (state, role) in KEEPS:
                yield "K", state, KEEPS[state, role], more


def _product(a: tuple[Vector, ...], b: tuple[Vector, ...]) -> tuple[Vector, ...]:
    return tuple(tuple(min(x + y for x, y in zip(row, column)) for column in zip(*b)) for row in a)


class Powers(dict):
    """Least costs from state to state over 2 ** ``exponent`` lines with one ``symbol``, insertions before each included."""

    def __missing__(self, key: tuple[int, int]) -> tuple[Vector, ...]:
        symbol, exponent = key
        if exponent:
            half = self[symbol, exponent - 1]
            found = _product(half, half)
        else:
            step = [[NEVER] * 4 for _ in range(4)]
            for _, before, after, cost in choices(symbol):
                step[before][after] = min(step[before][after], cost)
            insert = [[0 if a == b else NEVER for b in range(4)] for a in range(4)]
            for state in range(4):
                insert[state][NEXT[state]] = INSERT
            found = _product(_product(insert, insert), step)
        self[key] = found
        return found

    def advance(self, symbol: int, count: int, after: Vector) -> Vector:
        """Least costs from every state to the end, ``count`` equal lines before the point where they are ``after``."""
        exponent = 0
        while count:
            if count & 1:
                after = tuple(min(x + y for x, y in zip(row, after)) for row in self[symbol, exponent])
            count, exponent = count >> 1, exponent + 1
        return after


def repair(runs: Runs, powers: Powers) -> tuple[int, str, str]:
    """The least cost of repairing lines, given as runs of (symbol, count), and the edits that reach it.

    The edits are letters: Keep, Rerole, Delete, Insert. Of equally cheap ones, those first in the alphabet are
    taken. The second string has beside each letter the role that the line gets: ``u``, ``a`` or ``-`` (as it was).
    """
    costs = [END]
    for symbol, count in reversed(runs):
        costs.append(powers.advance(symbol, count, costs[-1]))
    total, state, letters, roles = costs.pop()[EMPTY], EMPTY, [], []

    def insert() -> int:
        letters.append("I")
        roles.append(ROLES[NEXT[state]][0])
        return NEXT[state]

    for symbol, count in runs:
        after = costs.pop()
        options = sorted(choices(symbol))
        while count:
            block = min(count, BLOCK)
            count -= block
            ahead = [powers.advance(symbol, count, after)]
            for _ in range(block):
                ahead.append(powers.advance(symbol, 1, ahead[-1]))
            here = ahead.pop()
            while ahead:
                left = here[state]
                possible = [(x, end) for x, start, end, cost in options if start == state and cost + ahead[-1][end] == left]
                if INSERT + here[NEXT[state]] == left and (not possible or possible[0][0] > "I"):
                    state = insert()
                    continue
                letter, state = possible[0]
                letters.append(letter)
                roles.append(ROLES[state][0] if letter == "R" else "-")
                here = ahead.pop()
    while END[state]:
        state = insert()
    return int(total), "".join(letters), "".join(roles)


def _said(column: str) -> Column:
    """A line's role or text; a null is a space."""
    return F.coalesce(F.col(column), F.lit(" "))


def _digest(*parts: Column) -> Column:
    """Equal for equal parts only."""
    text = [F.concat(F.length(p).cast("string"), F.lit(":"), p) for p in parts]
    return F.unhex(F.sha2(F.concat(*text), 256))


def _line() -> Column:
    """Names a line by its conversation, turn, role and text; its copies have the same name."""
    place = [F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("conv_id", "turn")]
    return _digest(*place, _said("role"), _said("text"))


def marked_lines(rows: DataFrame) -> DataFrame:
    """Different lines with their number of ``copies``, and a symbol for the first copy and one for the ``others``."""
    last = F.substring(F.rtrim(_said("text"), F.lit(" \t\n\v\f\r")), -1, 1)
    fault = F.when(last == "", BLANK).when(~last.isin(*".!?"), TRUNCATED).otherwise(0)
    role = F.instr(F.lit(INITIALS), F.substring(_said("role"), 1, 1))
    turn = F.col("turn").cast("long").alias("turn")
    start = F.substring(_said("text"), 1, 32).alias("text")
    light = rows.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct(turn, _said("role").alias("role"), start, _line().alias("line")).alias("place"),
        _digest(_said("role"), _said("text")).alias("said"),
        F.when((role > 0) & (_said("role") != ""), role - 1).otherwise(len(INITIALS)).alias("role"),
        fault.alias("fault"),
    )
    lines = stored(light.groupBy(*light.columns).agg(F.count(F.lit(1)).alias("copies")))
    first = lines.groupBy(F.col("conv_id").alias("id"), F.col("said").alias("same")).agg(F.min("place").alias("first"))
    symbol = lambda fault: (F.col("role") * len(FAULTS) + fault).cast("int")
    again = F.when(F.col("fault") == BLANK, BLANK).otherwise(DUPLICATE)
    return lines.join(first, F.col("conv_id").eqNullSafe(F.col("id")) & (F.col("said") == F.col("same"))).select(
        "conv_id",
        "place",
        "copies",
        symbol(F.when(F.col("place") > F.col("first"), again).otherwise(F.col("fault"))).alias("symbol"),
        symbol(again).alias("others"),
    )


def _runs(symbols: Iterable[tuple[int, int]]) -> Runs:
    """Neighbouring (symbol, count) with the same symbol joined."""
    return tuple((s, sum(n for _, n in same)) for s, same in groupby(symbols, lambda run: run[0]))


def _missing(turns: list[int]) -> int:
    """How many numbers the ascending ``turns`` leave out."""
    return sum(max(b - a - 1, 0) for a, b in pairwise(turns))


def packed(lines: DataFrame) -> DataFrame:
    """Up to ``PIECE`` neighbouring lines of a conversation in a row, with the runs of their symbols.

    Lines are sorted over all tasks, by turn (nulls first), then role and text, so a long conversation is packed by many.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, PIECE):
                pieces = []
                lines = batch.slice(start, PIECE).to_pylist()
                for conv_id, group in groupby(lines, lambda line: line["conv_id"]):
                    places, listed, names, size = [], [], [], 0
                    for line in group:
                        names.append({"line": line["place"]["line"], "at": size})
                        size += line["copies"]
                        listed += [(line["symbol"], 1), (line["others"], line["copies"] - 1)]
                        places.append(line["place"])
                    known = [p["turn"] for p in places if p["turn"] is not None]
                    runs = [{"symbol": s, "count": n} for s, n in _runs(r for r in listed if r[1])]
                    pieces.append((conv_id, places[0], size, known[:1] + known[-1:], _missing(known), runs, names))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*pieces), schema)], schema=schema)

    types = (
        "conv_id long, place struct<turn:long,role:string,text:string,line:binary>, size long, turns array<long>, "
        "missing long, runs array<struct<symbol:int,count:long>>, names array<struct<line:binary,at:long>>"
    )
    schema = lines.sparkSession.createDataFrame([], types).toArrow().schema
    ordered = lines.repartitionByRange("conv_id", "place").sortWithinPartitions("conv_id", "place")
    return stored(ordered.mapInArrow(pack, types))


def _repairs(pieces: DataFrame) -> DataFrame:
    """One row per conversation: ``gaps``, a count for each fault, ``illegal``, and what :func:`repair` gives."""
    names = ["conv_id", "gaps", *FAULTS[1:], "illegal", "cost", "audit", "roles"]
    legal = {(0, 1), (1, 2), (2, 1)}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers, solved = Powers(), {}
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                parts = row["parts"]
                between = batched([t for p in parts for t in p["turns"]][1:-1], 2)
                gaps = sum(p["missing"] for p in parts) + sum(map(_missing, between))
                runs = _runs((r["symbol"], r["count"]) for p in parts for r in p["runs"])
                faults = [sum(n for s, n in runs if s % len(FAULTS) == f) for f in range(1, len(FAULTS))]
                roles = [s // len(FAULTS) for s, _ in runs]
                # No role can follow itself.
                illegal = sum(n - 1 for _, n in runs) + sum(pair not in legal for pair in pairwise(roles))
                if runs not in solved:
                    if len(solved) == PIECE:
                        solved.clear()
                    solved[runs] = repair(runs, powers)
                found.append((row["conv_id"], gaps, *faults, illegal, *solved[runs]))
            columns = zip(*found) if found else [()] * len(names)
            types = [pa.int64()] * 7 + [pa.string()] * 2
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names)

    parts = F.sort_array(F.collect_list(F.struct("place", "turns", "missing", "runs"))).alias("parts")
    schema = ", ".join(f"{n} long" for n in names[:7]) + ", audit string, roles string"
    return pieces.groupBy("conv_id").agg(parts).mapInArrow(scan, schema)


def _edits(repairs: DataFrame) -> DataFrame:
    """What becomes of lines that stay or are new: their ``position`` afterwards, and their ``new_role`` if they get one.

    ``at`` is a line's place before the repair, copies counted; new lines have none.
    """
    names = ["conv_id", "at", "position", "new_role"]

    def edits(conv_id: int | None, audit: str, roles: str) -> Iterator[tuple]:
        at = position = 0
        for letter, role in zip(audit, roles):
            if letter != "D":
                new = {"u": ROLES[USER], "a": ROLES[ASSISTANT]}.get(role)
                yield conv_id, None if letter == "I" else at, position, new
                position += 1
            at += letter != "I"

    def unroll(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (e for row in batch.to_pylist() for e in edits(row["conv_id"], row["audit"], row["roles"]))
            for some in batched(found, PIECE):
                types = [pa.int64()] * 3 + [pa.string()]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*some), types)], names)

    return repairs.select("conv_id", "audit", "roles").mapInArrow(
        unroll, "conv_id long, at long, position long, new_role string"
    )


def _repaired_lines(rows: DataFrame, pieces: DataFrame, repairs: DataFrame) -> DataFrame:
    before = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    based = pieces.select("conv_id", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"), "names")
    places = based.select(F.col("conv_id").alias("id"), "base", F.inline("names"))
    places = places.select("id", (F.col("base") + F.col("at")).alias("place"), "line")
    edits = stored(_edits(repairs))
    old = edits.join(places, F.col("conv_id").eqNullSafe(F.col("id")) & (F.col("at") == F.col("place")))
    texts = rows.groupBy(_line().alias("line")).agg(F.first(_said("role")).alias("role"), F.first(_said("text")).alias("text"))
    old = old.join(texts, "line").select("conv_id", "position", F.coalesce("new_role", "role").alias("role"), "text")
    new = edits.where("at is null").select("conv_id", "position", F.col("new_role").alias("role"), F.lit("").alias("text"))
    return old.union(new)


@dataclass(frozen=True)
class RepairedConversations:
    """``audits`` has a row per conversation, ``lines`` the repaired lines."""

    audits: DataFrame
    lines: DataFrame


def repair_conversations(rows: DataFrame) -> RepairedConversations:
    """Find the faults of conversations (``conv_id``, ``turn``, ``role``, ``text``) and repair them at the least cost.

    A line's first fault counts: ``blank`` (white space only), ``duplicate`` (role and text came before) or
    ``truncated`` (it doesn't end in a full stop, exclamation or question mark). Blank and repeated lines have to be
    deleted, for 4; other lines can be. A line can be inserted or get another role for 3, and each truncated line that
    stays adds 3.

    ``audits`` has ``conv_id``, ``gaps`` (turn numbers left out between the first and the last), the number of lines
    with each fault, ``illegal`` (neighbours whose roles can't follow each other), ``cost`` and ``audit``, the initials
    of the edits Keep, Rerole, Delete and Insert in order. ``lines`` has ``conv_id``, ``position`` (from 0), ``role``
    and ``text``. Roles are told apart by their first letter. A null role or text counts as a space; null turns come
    first; lines of the same turn are taken in order of role and text; rows with a null ``conv_id`` are one conversation.
    """
    pieces = packed(marked_lines(rows))
    repairs = stored(_repairs(pieces))
    return RepairedConversations(repairs.drop("roles"), _repaired_lines(rows, pieces, repairs))
