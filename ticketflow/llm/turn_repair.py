"""Repair of conversations whose turns are lost, doubled, cut off or given to the wrong side.

A sound conversation is an optional system turn and then pairs of a user and an assistant turn. The cheapest edits
that lead there are found by weighted CYK parsing. The grammar is in Chomsky normal form: a symbol stands for what can
lie between two points of a sound conversation (start, after the system turn, after a user turn, after an
assistant turn), each made of two symbols that meet at a third point, or of one edited turn with any turns inserted
behind it. A cell holds the least (cost, edits) for each symbol over its span of turns.

Every symbol can be split at every turn, so one way of halving a span gives the best parse of all. Spans are therefore
combined bottom-up, neighbour with neighbour: first within stretches of ``STRETCH`` turns, then over the stretches. Cells
grow in proportion to the turns, and a conversation that holds much of the table is parsed by many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketflow.llm.common import WHITE_SPACE, stored
from ticketflow.operators.ordering import number_rows_stored
from ticketflow.workspace import job_folder

STRETCH = 4096
START, SYSTEM, USER, ASSISTANT = range(4)
#: Which point a role's initial leads to from each point.
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
REROLE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1  # costs; a turn left as it is costs nothing, a cut-off one that stays 1
ROLES = {"u": "user", "a": "assistant"}
FAULTS = ["blank", "duplicate", "truncated"]

Cell = dict[tuple[int, int], tuple[int, str]]


def joined(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans. Edits of equal cost over the same turns are never the beginning of one
    another, so the least of the whole is made of the least of its parts."""
    best: Cell = {}
    for (a, b), (cost, edits) in left.items():
        for (c, d), (more, rest) in right.items():
            if b == c and ((a, d) not in best or (cost + more, edits + rest) < best[a, d]):
                best[a, d] = (cost + more, edits + rest)
    return best


def insertions() -> Cell:
    """What inserted turns alone can bridge."""
    step = {(a, b): (INSERT, "I") for (a, c), b in NEXT.items() if c in ROLES}
    closed: Cell = {(p, p): (0, "") for p in range(4)}
    for _ in range(3):
        longer = joined(closed, step)
        closed |= {k: v for k, v in longer.items() if k not in closed or v < closed[k]}
    return closed


INSERTED = insertions()


@lru_cache(maxsize=1024)
def turn_cell(initial: str, fault: str) -> Cell:
    """The cell of one turn, with insertions after it."""
    edited: Cell = {(p, p): (DELETE, "D") for p in range(4)}
    if fault not in ("blank", "duplicate"):
        extra = CUT_OFF if fault == "truncated" else 0
        edited |= {(a, b): (REROLE + extra, "R") for (a, c), b in NEXT.items() if c in ROLES}
        edited |= {(a, b): (extra, "K") for (a, c), b in NEXT.items() if c == initial}
    return joined(edited, INSERTED)


def illegal(before: str, after: str) -> bool:
    """Whether roles with these initials can't follow each other."""
    return before + after not in ("su", "ua", "au")


def combined(cells: list[Cell]) -> Cell:
    """The cell of a span, from those of its turns or stretches in order."""
    while len(cells) > 1:
        cells = [joined(*cells[i:i + 2]) if i + 1 < len(cells) else cells[i] for i in range(0, len(cells), 2)]
    return cells[0]


def runs(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[list]:
    """Rows as tuples, run by run of equal keys; rows with equal keys come together."""
    last, rows = None, []
    for batch in batches:
        for row in batch.itertuples(index=False):
            key = tuple(getattr(row, k) for k in keys)
            if rows and key != last:
                yield rows
                rows = []
            last = key
            rows.append(row)
    if rows:
        yield rows


def frames(rows: Iterator[tuple], columns: list[str]) -> Iterator[pd.DataFrame]:
    """The rows in frames of up to a thousand, fewer if their texts are long."""
    found, size = [], 0
    for row in rows:
        found.append(row)
        size += sum(len(v) for v in row if isinstance(v, str))
        if len(found) == 1000 or size > 1 << 24:
            yield pd.DataFrame(found, columns=columns)
            found, size = [], 0
    if found:
        yield pd.DataFrame(found, columns=columns)


def stretch_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per stretch of turns with its cell."""
    def cells() -> Iterator[tuple]:
        for rows in runs(batches, ["conversation", "stretch"]):
            cell = combined([turn_cell(r.initial, r.fault) for r in rows])
            roles = [r.initial for r in rows]
            yield (rows[0].conversation, rows[0].stretch, roles[0], roles[-1], sum(map(illegal, roles, roles[1:])),
                   [4 * a + b for a, b in cell], [c for c, _ in cell.values()], [e for _, e in cell.values()])

    return frames(cells(), ["conversation", "stretch", "first", "last", "illegal", "points", "costs", "edits"])


def conversation_edits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """conversation, illegal, cost and audit (the edits' initials) of each conversation."""
    def edits() -> Iterator[tuple]:
        for rows in runs(batches, ["conversation"]):
            cells = [{divmod(int(p), 4): (int(c), e) for p, c, e in zip(r.points, r.costs, r.edits)} for r in rows]
            whole = combined([INSERTED, *cells])
            cost, audit = min(whole[START, end] for end in (START, ASSISTANT))
            wrong = sum(r.illegal for r in rows) + sum(illegal(a.last, b.first) for a, b in zip(rows, rows[1:]))
            yield rows[0].conversation, wrong, cost, audit

    return frames(edits(), ["conversation", "illegal", "cost", "audit"])


def edited_turns(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, str | None, str | None]]:
    """conversation, role, text of the repaired turns. A conversation's first row, numbered -1, has its audit as text, the
    others are its turns in order; after each conversation comes one entry without a role."""
    conversation, audit, at, place = None, "", 0, 0
    for batch in batches:
        for row in batch.itertuples(index=False):
            if row.n < 0:
                if conversation is not None:
                    yield conversation, None, None
                conversation, audit, at = row.conversation, row.text, 0
                place = -((len(audit) - audit.count("D")) % 2)  # an odd number of turns begins with the system's
            else:
                edit, at = audit[at], at + 1
                if edit != "D":
                    yield conversation, row.role if edit == "K" else ROLES["ua"[place % 2]], row.text
                    place += 1
            while at < len(audit) and audit[at] == "I":
                yield conversation, ROLES["ua"[place % 2]], ""
                at, place = at + 1, place + 1
    if conversation is not None:
        yield conversation, None, None


def repaired_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def rows() -> Iterator[tuple]:
        place = 0
        for conversation, role, text in edited_turns(batches):
            if role is None:
                place = 0
            else:
                yield conversation, place, role, text
                place += 1

    return frames(rows(), ["conversation", "turn", "role", "text"])


def repaired_digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """conversation, repaired_sha256: of ``role:text``, line by line, in constant memory."""
    def digests() -> Iterator[tuple]:
        digest, mark = hashlib.sha256(), b""
        for conversation, role, text in edited_turns(batches):
            if role is None:
                yield conversation, digest.hexdigest()
                digest, mark = hashlib.sha256(), b""
            else:
                digest.update(mark + f"{role}:{text}".encode("utf-8", "surrogatepass"))
                mark = b"\n"

    return frames(digests(), ["conversation", "repaired_sha256"])


def ordered_turns(rows: DataFrame) -> DataFrame:
    """n (from 0, in order), conversation, turn, role, text, digest. ``conversation`` is the id as text, empty for null."""
    text = F.coalesce("text", F.lit(" "))
    rows = rows.select(F.coalesce(F.concat(F.lit(":"), F.col("conv_id").cast("string")), F.lit("")).alias("conversation"),
                       "turn", F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"), F.sha2(text, 256).alias("digest"))
    return number_rows_stored(rows, ["conversation", "turn", "role", "digest"], job_folder(rows.sparkSession, "turn_order"), "n")


def turn_faults(turns: DataFrame) -> DataFrame:
    """n, conversation, turn, initial (of the role) and fault (the first that applies, else empty) of every turn."""
    firsts = turns.groupBy("conversation", "role", "digest").agg(F.min("n").alias("n")).select("n", F.lit(True).alias("new"))
    words = F.regexp_replace("text", WHITE_SPACE, "")
    rows = turns.select("n", "conversation", "turn", F.substring("role", 1, 1).alias("initial"), (words == "").alias("blank"),
                        F.right(words, F.lit(1)).rlike("[.!?]").alias("ended"))
    fault = F.when(F.col("blank"), "blank").when(F.col("new").isNull(), "duplicate").when(~F.col("ended"), "truncated")
    return rows.join(firsts, "n", "left").select("n", "conversation", "turn", "initial", F.coalesce(fault, F.lit("")).alias("fault"))


def best_edits(faults: DataFrame) -> DataFrame:
    """conversation, gaps, the number of each fault, illegal, cost and audit."""
    tasks = int(faults.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # named, since so few bytes would be merged into one task
    cells = (faults.withColumn("stretch", F.expr(f"n div {STRETCH}")).repartition(tasks, "conversation", "stretch")
             .sortWithinPartitions("conversation", "stretch", "n").select("conversation", "stretch", "initial", "fault")
             .mapInPandas(stretch_cells, "conversation string, stretch bigint, first string, last string, illegal bigint, "
                                         "points array<int>, costs array<bigint>, edits array<string>"))
    edits = (cells.repartition(tasks, "conversation").sortWithinPartitions("conversation", "stretch")
             .mapInPandas(conversation_edits, "conversation string, illegal bigint, cost bigint, audit string"))
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    counts = faults.groupBy("conversation").agg(F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"),
                                                *[F.count_if(F.col("fault") == f).alias(f) for f in FAULTS])
    return counts.join(edits, "conversation")


class Repair:
    """The repair of a table of turns: conv_id, turn, role, text.

    Turns are taken by number, those without one first; equal numbers by role and digest of the text. Null roles and texts
    count as one space. A turn that repeats an earlier one's role and text is a duplicate. Rows without a conv_id
    are one conversation. Other columns are ignored; an empty table gives no rows.
    """

    def __init__(self, rows: DataFrame):
        self.id_type = dict(rows.dtypes)["conv_id"]
        self.turns = ordered_turns(rows)
        self.edits = stored(best_edits(stored(turn_faults(self.turns))))

    def _edited(self) -> DataFrame:
        """Audits and turns, conversation by conversation in order. Each conversation is written turn after turn by one
        task, which never holds more than a batch of it."""
        heads = self.edits.select("conversation", F.lit(-1).cast("long").alias("n"), F.lit("").alias("role"), F.col("audit").alias("text"))
        return (heads.union(self.turns.select("conversation", "n", "role", "text"))
                .repartition("conversation").sortWithinPartitions("conversation", "n"))

    def _conv_id(self) -> Column:
        return F.when(F.col("conversation") != "", F.expr("substring(conversation, 2)")).cast(self.id_type).alias("conv_id")

    def repaired(self) -> DataFrame:
        """conv_id, turn (from 0), role, text of the repaired conversations."""
        found = self._edited().mapInPandas(repaired_rows, "conversation string, turn bigint, role string, text string")
        return found.select(self._conv_id(), "turn", "role", "text")

    def report(self) -> DataFrame:
        """One row per conversation: its faults, the cost and initials of the edits, and a digest of the outcome.

        conv_id, gaps (missing turn numbers), blank, duplicate, truncated (turns by first fault), illegal (neighbours whose
        roles can't follow each other), cost, audit (K keep, R other role, D delete, I insert), repaired_sha256.
        """
        digests = self._edited().mapInPandas(repaired_digests, "conversation string, repaired_sha256 string")
        return self.edits.join(digests, "conversation").select(
            self._conv_id(), "gaps", *FAULTS, "illegal", "cost", "audit", "repaired_sha256")
