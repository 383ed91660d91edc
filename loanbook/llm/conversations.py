"""Repair of conversations whose turns are lost, repeated, cut off or given to
the wrong speaker.

A sound conversation begins with at most one system turn and then alternates
between user and assistant, who has the last word. The cheapest edits that
make a conversation sound are found by a Viterbi search over its turns. Every
state that the repaired conversation can be in keeps one survivor, its cheapest
edits so far, in a tree of back pointers. A step that no survivor refers to any
more is dropped; once all survivors share an ancestor, everything up to it is
decided and leaves the tree. Memory therefore depends on the longest undecided
stretch, not on the length of a conversation.

Of equally cheap edits, the first in alphabetical order are taken. Survivors are
kept in the order of their complete undecided edits, so a tie compares whole
suffixes without reading them again.

Turns are dealt by conversation and sorted by Spark, which spills to disk; each
task reads its conversations as a stream."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

START, SYSTEM, USER, ASSISTANT = range(4)
STATE_OF = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
#: Which role may follow in each state, besides a system turn at the start.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: b"user", ASSISTANT: b"assistant"}
KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3
#: From any state a conversation can go on as from any other for this much more:
#: one insertion to let the right speaker follow, and one system turn deleted that
#: only an empty conversation could have kept. A survivor that costs more than the
#: cheapest one by a larger sum cannot win.
MOST_BEHIND = COSTS[INSERT] + COSTS[DELETE]
WHITE_SPACE = " \t\n\x0b\f\r"

EDITS = ("conv_id bigint, place bigint, edit string, cost bigint, turn bigint, fault string, old_role binary, "
         "role binary, text binary")
_ARROW = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("cost", pa.int64()),
                    ("turn", pa.int64()), ("fault", pa.string()), ("old_role", pa.binary()), ("role", pa.binary()),
                    ("text", pa.binary())])


def choices(initial: str, fault: str | None) -> dict[int, list[tuple[int, int, str]]]:
    """For each state before a turn, the ways past it: ``(state after, cost,
    edits)``. Insertions come before the edit of the turn itself."""
    found = {}
    for before in range(4):
        ways, state = {}, before
        for inserted in range(3):
            after = [(state, DELETE)]
            if fault not in ("blank", "duplicate"):
                after.append((NEXT[state], REROLE))
                kept = STATE_OF.get(initial)
                if kept == NEXT[state] or (kept == SYSTEM and state == START):
                    after.append((kept, KEEP))
            for end, edit in after:
                cost = inserted * COSTS[INSERT] + COSTS[edit] + (TRUNCATED_COST if fault == "truncated" and edit != DELETE else 0)
                way = (cost, INSERT * inserted + edit)
                ways[end] = min(way, ways.get(end, way))
            state = NEXT[state]
        found[before] = [(end, *way) for end, way in ways.items()]
    return found


CHOICES = {(i, f): choices(i, f) for i in ("s", "u", "a", "") for f in (None, "blank", "duplicate", "truncated")}
#: Insertions that complete a conversation which ends in a state.
ENDINGS = {START: "", SYSTEM: INSERT * 2, USER: INSERT, ASSISTANT: ""}


class Step:
    """The edits at one turn, with a back pointer; ``heirs`` are the steps that refer to it."""

    __slots__ = ("parent", "edits", "turn", "heirs")

    def __init__(self, parent: Step | None, edits: str, turn: tuple | None):
        self.parent, self.edits, self.turn, self.heirs = parent, edits, turn, []
        if parent:
            parent.heirs.append(self)


class Repair:
    """The search over one conversation. A turn is ``(turn, role, text, fault)``;
    :meth:`add` and :meth:`finish` give the steps that are decided."""

    def __init__(self):
        self.root = Step(None, "", None)
        #: (state, cost, last step), in the order of their undecided edits.
        self.survivors = [(START, 0, self.root)]

    def add(self, turn: tuple) -> Iterator[tuple[str, tuple]]:
        initial = turn[1][:1].decode("ascii", "replace")
        ways = CHOICES[initial if initial in STATE_OF else "", turn[3]]
        best: dict[int, tuple] = {}
        for order, (state, cost, step) in enumerate(self.survivors):
            for end, more, edits in ways[state]:
                found = (cost + more, order, edits, step)
                if end not in best or found[:3] < best[end][:3]:
                    best[end] = found
        most = min(best.values())[0] + MOST_BEHIND
        ranked = sorted((order, edits, end, cost, step) for end, (cost, order, edits, step) in best.items() if cost <= most)
        before = self.survivors
        self.survivors = [(end, cost, Step(step, edits, turn)) for _, edits, end, cost, step in ranked]
        for _, _, step in before:
            while not step.heirs and step.parent:
                step.parent.heirs.remove(step)
                step = step.parent
        while len(self.root.heirs) == 1:
            self.root = self.root.heirs[0]
            self.root.parent = None
            yield self.root.edits, self.root.turn

    def finish(self) -> Iterator[tuple[str, tuple | None]]:
        _, _, ending, step = min((cost + len(ENDINGS[state]) * COSTS[INSERT], order, ENDINGS[state], step)
                                 for order, (state, cost, step) in enumerate(self.survivors))
        path = []
        while step is not self.root:
            path.append((step.edits, step.turn))
            step = step.parent
        yield from reversed(path)
        yield ending, None


def edits_of(turns: Iterator[tuple]) -> Iterator[tuple]:
    """Rows of ``EDITS`` without the id, for the turns of one conversation."""
    repair, state, place = Repair(), START, 0

    def decided():
        for turn in turns:
            yield from repair.add(turn)
        yield from repair.finish()

    for edits, turn in decided():
        for edit in edits:
            cost, number, old_role, text, fault, role = COSTS[edit], None, None, b"", None, None
            if edit != INSERT:
                number, old_role, text, fault = turn
                if fault == "truncated" and edit != DELETE:
                    cost += TRUNCATED_COST
            if edit == DELETE:
                text = None
            elif edit == KEEP:
                role, state = old_role, STATE_OF[chr(old_role[0])]
            else:
                state = NEXT[state]
                role = ROLES[state]
            yield place, edit, cost, number, fault, old_role, role, text
            place += 1


def with_faults(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Turns with their first fault, dealt by conversation and sorted."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in (role_col, text_col))
    rows = turns.select(F.col(id_col).cast("bigint").alias("conv_id"), F.col(turn_col).cast("bigint").alias("turn"),
                        role.alias("role"), text.alias("text")).repartition("conv_id")
    bare = F.rtrim("text", F.lit(WHITE_SPACE))
    # The window needs no shuffle of its own: rows are dealt by conversation already.
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    fault = F.when(bare == "", "blank").when(F.col("copy") > 1, "duplicate") \
        .when(~F.right(bare, F.lit(1)).isin(".", "!", "?"), "truncated")
    return rows.withColumn("copy", F.row_number().over(same)).withColumn("fault", fault) \
        .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text", "copy") \
        .select("conv_id", "turn", F.col("role").cast("binary"), F.col("text").cast("binary"), "fault")


def by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[tuple]]]:
    """Each id with its rows, read as they are used."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for conv_id, group in groupby(rows, key=lambda row: row[0]):
        yield conv_id, (row[1:] for row in group)


def as_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for part in batched(rows, 4096):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)


def repair_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """The cheapest edits that make every conversation sound.

    Returns a row for each edit, in order within a partition: ``conv_id``,
    ``place`` (from 0), ``edit`` (K keep, R give to the other speaker, D delete,
    I insert an empty turn), ``cost``, ``turn``, ``fault`` and ``old_role`` of
    the turn as it was (NULL if inserted), and ``role`` and ``text`` as they are
    now (NULL if deleted). Turns that say nothing or repeat an earlier one are
    always deleted; one that does not end a sentence costs more to keep.

    Turns are read by number, NULL first; equal numbers by role and text. NULL
    roles and texts count as one space, and unknown roles must be changed or
    deleted. Rows with a NULL id are one conversation. Repeated rows are repeated
    turns. Texts may be of any length; other columns are ignored; an empty table
    gives an empty result."""
    def repair(batches):
        return as_batches(((conv_id, *edit) for conv_id, rows in by_conversation(batches) for edit in edits_of(rows)), _ARROW)

    return with_faults(turns, id_col, turn_col, role_col, text_col).mapInArrow(repair, EDITS)


REPORT = ("conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
          "audit string, repaired_sha256 string")
LEGAL = {b"su", b"ua", b"au"}


def report_of(edits: Iterator[tuple]) -> tuple:
    """Columns of ``REPORT`` without the id, for the edits of one conversation."""
    faults, audit, text = {"blank": 0, "duplicate": 0, "truncated": 0}, [], hashlib.sha256()
    last = before = None
    missing, illegal, total, said = 0, 0, 0, False
    for _, edit, cost, turn, fault, old_role, role, words in edits:
        total += cost
        audit.append(edit)
        if fault:
            faults[fault] += 1
        if edit != INSERT:
            illegal += before is not None and before + old_role[:1] not in LEGAL
            before = old_role[:1]
        if turn is not None and turn != last:
            missing += turn - last - 1 if last is not None else 0
            last = turn
        if role is not None:
            text.update(b"\n" * said + role + b":" + words)
            said = True
    return missing, *faults.values(), illegal, total, "".join(audit), text.hexdigest()


def conversation_report(turns: DataFrame) -> DataFrame:
    """One row for each conversation: turn numbers that are missing between its
    first and last, turns by fault, neighbours that may not follow each other,
    and the cost, the edits and a checksum of the repaired text. For columns and
    odd rows see :func:`repair_conversations`."""
    schema = pa.schema([(c.split()[0], pa.string() if c.endswith("string") else pa.int64()) for c in REPORT.split(", ")])

    def report(batches):
        return as_batches(((conv_id, *report_of(edits)) for conv_id, edits in by_conversation(batches)), schema)

    # Rows of one conversation stay together and in order: there is no shuffle in between.
    return repair_conversations(turns).mapInArrow(report, REPORT)
