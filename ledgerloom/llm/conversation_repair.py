"""Conversations brought back into turn-taking order by the cheapest edits, with an audit of them.

A sound conversation is empty, or an optional system message and then pairs of a user and an
assistant message.  A dynamic programme reads a conversation's messages in order and keeps the
cheapest way into each of four states.  Ways share their beginnings: an edit is a node that
points to the one before it.  Of two ways that cost the same, the smaller audit wins; a binary
search over ancestors and rolling hashes finds where the two part.

Spark finds repeated messages, deals conversations to tasks and sorts them, and a task streams
through them.  Texts stay out of that stream: it carries a digest of each message.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.text import slices
from ledgerloom.session import fresh_dir, stage

WHITE = " \t\n\x0b\f\r"
DELETE, RENAME, INSERT, CUT_OFF = 4, 3, 3, 3
# Where each kind of message leads from each state: nothing yet, after system, after user, after assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
ALLOWED = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
ROLES = {USER: "user", ASSISTANT: "assistant"}
BASE, MODULUS = 1_000_003, (1 << 61) - 1


class Edits:
    """Sequences of edits as linked nodes; node 0 is the empty sequence."""

    def __init__(self) -> None:
        self.edit, self.message, self.state = [""], [None], [START]
        self.depth, self.hash, self.ancestors = [0], [0], [(0,)]

    def add(self, parent: int, edit: str, state: int, message: object = None) -> int:
        """A node for ``edit`` after ``parent``; ancestor k lies 2 ** k edits back."""
        ancestors = [parent]
        while (k := len(ancestors) - 1) < len(self.ancestors[ancestors[k]]) and ancestors[k]:
            ancestors.append(self.ancestors[ancestors[k]][k])
        self.edit.append(edit)
        self.message.append(message)
        self.state.append(state)
        self.depth.append(self.depth[parent] + 1)
        self.hash.append((self.hash[parent] * BASE + ord(edit)) % MODULUS)
        self.ancestors.append(tuple(ancestors))
        return len(self.edit) - 1

    def back_to(self, node: int, depth: int) -> int:
        while (steps := self.depth[node] - depth) > 0:
            node = self.ancestors[node][steps.bit_length() - 1]
        return node

    def same(self, a: int, b: int) -> bool:
        """Whether two sequences of one length are equal; equal hashes are checked edit by edit."""
        if a != b and self.hash[a] != self.hash[b]:
            return False
        while a != b:
            if self.edit[a] != self.edit[b]:
                return False
            a, b = self.ancestors[a][0], self.ancestors[b][0]
        return True

    def less(self, a: int, b: int) -> bool:
        """Whether sequence ``a`` comes before ``b`` in ASCII order."""
        shorter = min(self.depth[a], self.depth[b])
        x, y = self.back_to(a, shorter), self.back_to(b, shorter)
        if self.same(x, y):
            return self.depth[a] < self.depth[b]
        # The longest common beginning ends just before the first edits that differ.
        for k in range(len(self.ancestors[x]) - 1, -1, -1):
            if k < len(self.ancestors[x]) and not self.same(self.ancestors[x][k], self.ancestors[y][k]):
                x, y = self.ancestors[x][k], self.ancestors[y][k]
        return self.edit[x] < self.edit[y]

    def path(self, node: int) -> list[int]:
        out = []
        while node:
            out.append(node)
            node = self.ancestors[node][0]
        return out[::-1]


class Repair:
    """The cheapest edits of one conversation, message by message."""

    def __init__(self) -> None:
        self.edits = Edits()
        self.best: dict[int, tuple[int, int]] = {START: (0, 0)}
        self._insert()

    def _offer(self, best: dict, cost: int, parent: int, edit: str, state: int, message: object = None) -> bool:
        held = best.get(state)
        if held and held[0] < cost:
            return False
        node = self.edits.add(parent, edit, state, message)
        if held and held[0] == cost and not self.edits.less(node, held[1]):
            return False
        best[state] = cost, node
        return True

    def _insert(self) -> None:
        """Missing messages may be added anywhere."""
        changed = True
        while changed:
            changed = False
            for state, (cost, node) in list(self.best.items()):
                after = ASSISTANT if state == USER else USER
                held = self.best.get(after)
                if not held or held[0] >= cost + INSERT and self.edits.ancestors[held[1]][0] != node:
                    changed |= self._offer(self.best, cost + INSERT, node, "I", after)

    def read(self, initial: str, drop: bool, cut_off: bool, message: object) -> None:
        """The next message: its role's initial, and whether it has to go or lacks its end."""
        best: dict[int, tuple[int, int]] = {}
        for state, (cost, node) in self.best.items():
            self._offer(best, cost + DELETE, node, "D", state, message)
            if not drop:
                cost += CUT_OFF * cut_off
                if initial in ALLOWED[state]:
                    self._offer(best, cost, node, "K", ALLOWED[state][initial], message)
                self._offer(best, cost + RENAME, node, "R", ASSISTANT if state == USER else USER, message)
        self.best = best
        self._insert()

    def result(self) -> tuple[int, list[tuple[str, str | None, object]]]:
        """Cost, and each edit with the role that it gives and the message that it concerns."""
        cost, node = self.best[START]
        if ASSISTANT in self.best:
            other, end = self.best[ASSISTANT]
            if other < cost or other == cost and self.edits.less(end, node):
                cost, node = other, end
        e = self.edits
        return cost, [(e.edit[i], ROLES[e.state[i]] if e.edit[i] in "RI" else None, e.message[i]) for i in e.path(node)]


def _messages(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """``conv, turn, role, text, digest``; a null role or text is one space."""
    space = F.lit(" ")
    given = turns.filter(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).alias("conv"), F.col(turn_col).cast("long").alias("turn"),
        F.coalesce(F.col(role_col).cast("string"), space).alias("role"), F.coalesce(F.col(text_col).cast("string"), space).alias("text"))
    # The role's length tells where it ends.
    content = F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")
    return given.withColumn("digest", F.unhex(F.sha2(content, 256)))


def audit(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: what is wrong with it, and the cheapest edits that mend it.

    Messages are taken by turn (nulls first), then by role and text.  Each is counted under its
    first fault: ``blank``, ``duplicate`` (role and text seen earlier) or ``truncated`` (doesn't end
    in ``.``, ``!`` or ``?``).  ``illegal`` counts neighbours out of order, ``gaps`` missing turn
    numbers.  ``cost`` sums the edits: keep (K) 0, change the role (R) 3, delete (D) 4, which blank
    and duplicate messages must be, insert an empty message (I) 3; a truncated message that stays
    adds 3.  ``steps`` lists the edits in order; ties go to the ASCII-least sequence.

    Null roles and texts are read as one space.  Rows without a conversation id belong to none and
    are left out; an empty table gives no rows.  Other columns are ignored.
    """
    folder = fresh_dir(turns.sparkSession, "conversation_repair")
    end = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    marked = stage(_messages(turns, conv_col, turn_col, role_col, text_col).select(
        "conv", "turn", "role", F.substring("text", 1, 32).alias("head"), "digest", end.alias("end"),
        F.monotonically_increasing_id().alias("row")), f"{folder}/messages")
    # Equal messages are combined before the shuffle; the join's sides are plain tables, so a hot one is split.
    repeated = stage(marked.groupBy("conv", "digest").agg(F.min(F.struct("turn", "row")).alias("first"), F.count(F.lit(1)).alias("n"))
                     .filter("n > 1").drop("n"), f"{folder}/repeated")
    flagged = marked.join(repeated, ["conv", "digest"], "left").select(
        "conv", "turn", "role", "head", "digest", "row", F.expr("""
            CASE WHEN end = '' THEN 'blank' WHEN row != first.row THEN 'duplicate' WHEN end NOT IN ('.', '!', '?') THEN 'truncated' END
            """).alias("fault"))
    order = ["conv", "turn", "role", "head", "digest", "row"]
    names = ["conv", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "steps"]
    step_type = pa.list_(pa.struct([("edit", pa.string()), ("role", pa.string()), ("digest", pa.binary())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []
        held, repair, turn_numbers, counts, before = None, None, [], {}, None

        def close() -> None:
            cost, steps = repair.result()
            first, last, distinct = turn_numbers or (0, -1, 0)
            done.append((held, last - first + 1 - distinct, counts["blank"], counts["duplicate"], counts["truncated"],
                         counts["illegal"], cost, [dict(zip(("edit", "role", "digest"), s)) for s in steps]))

        def pack() -> pa.RecordBatch:
            columns = list(zip(*done)) or [()] * len(names)
            types = [conv_type, *[pa.int64()] * 6, step_type]
            done.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

        for batch in slices(batches, 4 << 20):
            conv_type = batch.schema.field("conv").type
            for conv, turn, role, digest, fault in zip(*(c.to_pylist() for c in batch.columns)):
                if repair is None or conv != held:
                    if repair:
                        close()
                    held, repair, turn_numbers, before = conv, Repair(), [], None
                    counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
                if turn is not None:
                    first, last, distinct = turn_numbers or (turn, None, 0)
                    turn_numbers = [first, turn, distinct + (turn != last)]
                if fault:
                    counts[fault] += 1
                initial = role[:1]
                counts["illegal"] += before is not None and before + initial not in ("su", "ua", "au")
                before = initial
                repair.read(initial, fault in ("blank", "duplicate"), fault == "truncated", digest)
            if len(done) > 1000:
                yield pack()
        if repair:
            close()
            yield pack()

    kind = marked.schema["conv"].dataType.simpleString()
    return stage(
        flagged.repartition("conv").sortWithinPartitions(*order).select("conv", "turn", "role", "digest", "fault")
        .mapInArrow(run, f"conv {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                         "steps array<struct<edit: string, role: string, digest: binary>>")
        .withColumnRenamed("conv", conv_col), f"{folder}/audit")


def repaired_messages(turns: DataFrame, audits: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                      role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The messages that remain: ``conv_col, place`` (from 0)``, edit, role, text``.

    ``audits`` is what ``audit`` gave for the same ``turns``.  Inserted messages have empty texts.
    A conversation of which nothing remains has no rows.
    """
    steps = (audits.select(F.col(conv_col).alias("conv"), F.posexplode(F.filter("steps", lambda s: s["edit"] != "D")).alias("place", "step"))
             .select("conv", "place", F.col("step.edit").alias("edit"), F.col("step.role").alias("new_role"), F.col("step.digest").alias("digest")))
    # Repeats are deleted, so a conversation and a digest name one message.
    texts = (_messages(turns, conv_col, turn_col, role_col, text_col).groupBy("conv", "digest")
             .agg(F.min("role").alias("role"), F.min("text").alias("text")))
    return steps.join(texts, ["conv", "digest"], "left").select(
        F.col("conv").alias(conv_col), "place", "edit", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
