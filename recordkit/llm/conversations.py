"""Repair the structure of conversations: who speaks when, without losing what was said.

A well-formed conversation is an optional system turn and then user and assistant in turns.
The turns of a conversation are aligned with target strings of that form, of every length that
can pay off, by the edit distance of Wagner and Fischer: a turn is kept, given the other role
or deleted, and missing turns are inserted. A simple alignment gives a first cost; cells of the
table that can't lead to a cheaper or equal one lie outside a band and are left out. Of the
cheapest alignments the one whose backtraced edits come first in the alphabet is taken.

Long conversations are aligned in chunks: a chunk's costs depend on the turns after it only by
what is left of the target, which is nothing, an assistant's turn first, or a user's.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordkit.sources.tables import materialize

DELETE, INSERT, REROLE, UNFINISHED = 2, 5, 1, 5
# Turns that are aligned at once, and turns whose roles and faults travel in one row.
CHUNK, BLOCK = 32, 4096

# What is left of the target: nothing, "a", "aua"...; "ua", "uaua"...; "sua", "suaua"...
NOTHING, ODD, EVEN, WHOLE = range(4)
NEVER = float("inf")


def _costs(role: str, fault: str) -> tuple[float, float, float]:
    """What it costs to have a turn stand for a user's, an assistant's and a system turn."""
    if fault in "bd":
        return NEVER, NEVER, NEVER
    more = UNFINISHED * (fault == "t")
    return tuple(more + (0 if role == c else NEVER if c == "s" else REROLE) for c in "uas")


class Chunk:
    """Successive turns aligned with every string of alternating roles that can pay off.

    ``table[end][i][n]`` is the cost of aligning the turns from i on with the last n roles of a
    string that ends with an assistant (``end`` 0) or a user (1); ``first`` is the same with a
    system turn before those roles. Turns can be inserted after the last one only if no other
    chunk follows (``final``).
    """

    def __init__(self, roles: str, faults: str, final: bool):
        self.turns = [_costs(*turn) for turn in zip(roles, faults)]
        m = len(self.turns)
        # The simplest alignment: as many roles as turns can stay, and two more at most to end well.
        stay = [t for t in self.turns if t[0] < NEVER]
        simple = DELETE * (m - len(stay)) + max(
            sum(t[(i + shift) % 2] for i, t in enumerate(stay)) for shift in (0, 1)) + 2 * INSERT
        fewer, self.most = int(simple) // DELETE, m + int(simple) // INSERT
        self.table, self.first = [], []
        for end in (0, 1):
            rows = [[NEVER] * (self.most + 1) for _ in range(m + 1)]
            rows[m][:] = [n * INSERT if final or not n else NEVER for n in range(self.most + 1)]
            for i in range(m - 1, -1, -1):
                turn, row, after = self.turns[i], rows[i], rows[i + 1]
                left = m - i
                for n in range(max(0, left - fewer), min(self.most, left + self.most - m) + 1):
                    best = DELETE + after[n]
                    if n:
                        best = min(best, INSERT + row[n - 1], turn[(n + end) % 2] + after[n - 1])
                    row[n] = best
            self.table.append(rows)
            start = [[NEVER] * (self.most + 1) for _ in range(m + 1)]
            if "s" in roles:
                for i in range(m - 1, -1, -1):
                    start[i] = [min(DELETE + a, self.turns[i][2] + b) for a, b in zip(start[i + 1], rows[i + 1])]
            self.first.append(start)

    def ways(self, entry: int, after: list[float]) -> Iterator[tuple[float, int, int]]:
        """(cost, what is left after the chunk, length) of each way through the chunk if
        ``entry`` is left before it; ``after`` is the cost of what may be left. A length of -1
        deletes all turns."""
        if after[entry] < NEVER:
            yield DELETE * len(self.turns) + after[entry], entry, -1
        for left in (NOTHING, ODD, EVEN):
            end = int(left == ODD)
            costs = (self.first if entry == WHOLE else self.table)[end][0]
            if after[left] == NEVER or entry == NOTHING:
                continue
            shortest = 1 if entry != WHOLE or left == NOTHING else 0
            for n in range(shortest, self.most + 1):
                if (n + end) % 2 == (entry == ODD) and costs[n] < NEVER:
                    yield costs[n] + after[left], left, n

    def edits(self, entry: int, left: int, n: int) -> str:
        """The first in the alphabet of the cheapest edits of one way."""
        if n < 0:
            return "D" * len(self.turns)
        end, found, i = int(left == ODD), [], 0
        if entry == WHOLE:
            start = self.first[end]
            while start[i][n] == DELETE + start[i + 1][n]:
                found.append("D")
                i += 1
            found.append("K")
            i += 1
        rows, m = self.table[end], len(self.turns)
        while i < m or n:
            cost = rows[i][n]
            if i < m and cost == DELETE + rows[i + 1][n]:
                found.append("D")
                i += 1
            elif n and cost == INSERT + rows[i][n - 1]:
                found.append("I")
                n -= 1
            else:
                found.append("R" if self.turns[i][(n + end) % 2] % UNFINISHED else "K")
                i, n = i + 1, n - 1
        return "".join(found)


def cheapest_edits(roles: str, faults: str, chunk: int = CHUNK) -> tuple[int, str]:
    """(cost, edits) that make a conversation well-formed.

    ``roles`` has an initial for each turn (s, u, a or another character), ``faults`` b
    (blank), d (duplicate), t (truncated) or another character. Edits are K (keep), R (give
    the other role), D (delete) and I (insert), in order.
    """
    starts = range(0, len(roles), chunk)

    def aligned(at: int) -> Chunk:
        return Chunk(roles[at:at + chunk], faults[at:at + chunk], at + chunk >= len(roles))

    after = [[0, NEVER, NEVER, NEVER]]
    part = None
    for at in reversed(starts):
        part = aligned(at)
        after.append([min((way[0] for way in part.ways(entry, after[-1])), default=NEVER) for entry in range(4)])
    cost = least = min(after[-1][entry] for entry in (NOTHING, EVEN, WHOLE))
    entries, edits = [entry for entry in (NOTHING, EVEN, WHOLE) if after[-1][entry] == cost], []
    after.pop()
    for at in starts:
        part = part or aligned(at)
        rest = after.pop()
        found = [(part.edits(entry, left, n), left) for entry in entries for total, left, n in part.ways(entry, rest)
                 if total == cost]
        edits.append(min(found)[0])
        # Until a turn is kept, the target can still begin in several ways.
        entries, part = {left for way, left in found if way == edits[-1]}, None
        cost = rest[min(entries)]
    return least, "".join(edits)


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for roles, faults in zip(batch.column("roles").to_pylist(), batch.column("faults").to_pylist()):
            illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
            found.append((*(faults.count(f) for f in "bdt"), illegal, *cheapest_edits(roles, faults)))
        columns = [pa.array(c) for c in zip(*found)] if found else [pa.array([], t) for t in [pa.int64()] * 5 + [pa.string()]]
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv"), batch.column("start"), *columns],
            ["conv", "start", "blank", "duplicate", "truncated", "illegal", "cost", "audit"])


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every turn of the repaired conversations, its place, which old turn it is (NULL if
    inserted), and its role (NULL if unchanged)."""
    def ready(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), (batch.column("conv").type, pa.int64(), pa.int64(), pa.string()))],
            ["conv", "place", "nth", "new_role"])

    for batch in batches:
        rows = []
        for conv, nth, audit in zip(*(batch.column(c).to_pylist() for c in ("conv", "start", "audit"))):
            place, system = 0, (len(audit) - audit.count("D")) % 2
            for edit in audit:
                if edit != "D":
                    role = None if edit == "K" else ("user", "assistant")[(place + system) % 2]
                    rows.append((conv, place, None if edit == "I" else nth, role))
                    place += 1
                nth += edit != "I"
                if len(rows) >= 10_000:
                    yield ready(rows)
                    rows = []
        if rows:
            yield ready(rows)


def _numbered(turns: DataFrame) -> DataFrame:
    """``turns`` with their number ``nth`` in the order of conversation and turn. Conversations
    are cut between tasks wherever they are long."""
    order = ["conv", "turn", "role", "text"]
    ordered = materialize(turns.repartitionByRange("conv", "turn").sortWithinPartitions(*order).select(
        "*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")), "turns")
    # One row for each partition.
    sizes = ordered.groupBy("part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    offsets = F.broadcast(sizes.select("part", (before - F.col("first")).alias("offset")))
    return ordered.join(offsets, "part").select(*turns.columns, (F.col("at") + F.col("offset")).alias("nth"))


def repair_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """(report, repaired): what is wrong with each conversation, and its well-formed version.

    ``report`` is [conv_col, gaps, blank, duplicate, truncated, illegal, cost, audit]: missing
    turn numbers; turns without text, said before in the same conversation by the same role,
    and not ending in a full stop or the like (a turn's first fault counts); neighbours whose
    roles can't follow each other; the cost and letters of the edits (see
    :func:`cheapest_edits`). ``repaired`` is [conv_col, place, role, text], counted from 0.

    Turns are taken in order of their number, NULL first, then role and text. A NULL role or
    text counts as one space, so such a turn is given a role or deleted. Repeated rows are
    duplicates. Rows without a conversation form one. Other columns are not read; an empty
    table gives no conversations.

    Texts are never gathered by conversation. Only a role and a fault for each turn are, which is
    no longer than the audit itself.
    """
    rows = _numbered(turns.select(
        F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"),
        *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(name) for c, name in ((role_col, "role"), (text_col, "text"))]))
    said = F.sha2(F.concat("role", F.lit("\n"), "text"), 256)
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    judged = materialize(rows.select("conv", "turn", "nth", F.substring("role", 1, 1).alias("initial"), said.alias("said"),
                                     last.alias("last")), "turn_faults")
    first_said = judged.groupBy("conv", "said").agg(F.min("nth").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    first_said = materialize(first_said.select(F.col("conv").alias("of"), "said", "first"), "repeated_turns")
    fault = F.when(F.col("last") == "", "b").when(F.col("nth") > F.col("first"), "d").when(
        ~F.col("last").isin(".", "!", "?"), "t").otherwise(".")
    initial = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("-")
    codes = judged.join(first_said, F.col("conv").eqNullSafe(F.col("of")) & (judged["said"] == first_said["said"]), "left").select(
        "conv", "nth", initial.alias("roles"), fault.alias("faults"))

    def joined(order: str, name: str) -> Column:
        """The strings of a group one after the other."""
        parts = F.sort_array(F.collect_list(F.struct(order, name)))
        return F.array_join(F.transform(parts, lambda part: part[name]), "").alias(name)

    blocks = codes.groupBy("conv", F.floor(F.col("nth") / BLOCK).alias("block")).agg(
        F.min("nth").alias("start"), joined("nth", "roles"), joined("nth", "faults"))
    whole = blocks.groupBy("conv").agg(F.min("start").alias("start"), joined("block", "roles"), joined("block", "faults"))
    conv_type = rows.schema["conv"].dataType.simpleString()
    aligned = materialize(whole.mapInArrow(
        _align, f"conv {conv_type}, start bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
                "cost bigint, audit string"), "conversation_edits")

    places = aligned.select("conv", "start", "audit").mapInArrow(
        _places, f"conv {conv_type}, place bigint, nth bigint, new_role string")
    repaired = places.join(rows.select("nth", "role", "text"), "nth", "left").select(
        F.col("conv").alias(conv_col), "place", F.coalesce("new_role", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))

    numbers = judged.groupBy("conv").agg(F.coalesce(
        F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("bigint").alias("gaps"))
    report = aligned.join(numbers.withColumnRenamed("conv", "of"), F.col("conv").eqNullSafe(F.col("of"))).select(
        F.col("conv").alias(conv_col), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    return report, repaired


def conversation_digests(repaired: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """[conv_col, repaired_sha256]: digest of each conversation's ``role:text`` lines."""
    lines = F.sort_array(F.collect_list(F.struct("place", F.concat("role", F.lit(":"), "text").alias("line"))))
    return repaired.groupBy(conv_col).agg(F.sha2(F.array_join(F.transform(lines, lambda t: t["line"]), "\n"), 256).alias(
        "repaired_sha256"))
