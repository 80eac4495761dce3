"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A sound conversation is empty or an optional system turn and then pairs of user
and assistant turns.  The cheapest edits to one are found from the end backwards:
a cost vector holds what finishing costs from each state.  There are few
vectors up to a common amount, so what a block of turns does to each is
computed once, and conversations are processed by looking up whole blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from monthwise.llm.text import slices

DELETE, INSERT, KEEP, REROLE = "DIKR"
COST = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
CUT_OFF_COST = 1

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
# The state after the next user or assistant turn.
NEXT = np.array([USER, USER, ASSISTANT, USER])
ROLES = ["", "system", "user", "assistant"]
# Role letters that may follow each other: system and user, user and assistant, assistant and user.
LEGAL = [0 * 4 + 1, 1 * 4 + 2, 2 * 4 + 1]

# A turn's symbol: 0 to 2 for its role's letter or 3 for another, plus 4 if it is cut off; or one that must go; or padding.
CUT_OFF, MUST_GO, PADDING = 4, 8, 9
SYMBOLS = 10
BLOCK = 4

SPACE = "\t\n\v\f\r "
# Stands for a null turn number.
NO_TURN = np.iinfo(np.int64).min


def choices(after: np.ndarray, symbol: int, state: int) -> Iterator[tuple[str, int, int]]:
    """Edits of one turn in a state: letter, state after it, and cost up to the end given the costs ``after`` it."""
    yield DELETE, state, COST[DELETE] + after[state]
    if symbol < MUST_GO:
        role, extra = symbol % CUT_OFF, CUT_OFF_COST * (symbol >= CUT_OFF)
        if role == 0 and state == START:
            yield KEEP, SYSTEM, COST[KEEP] + extra + after[SYSTEM]
        if role == NEXT[state] - 1:
            yield KEEP, NEXT[state], COST[KEEP] + extra + after[NEXT[state]]
        yield REROLE, NEXT[state], COST[REROLE] + extra + after[NEXT[state]]


def with_inserts(costs: np.ndarray) -> np.ndarray:
    for _ in NEXT:
        costs = np.minimum(costs, COST[INSERT] + costs[NEXT])
    return costs


def before(after: np.ndarray, symbol: int) -> np.ndarray:
    """Costs up to the end from before a turn, by state."""
    if symbol == PADDING:
        return after
    return with_inserts(np.array([min(cost for _, _, cost in choices(after, symbol, state)) for state in range(4)]))


AT_END = with_inserts(np.array([0, 1000, 1000, 0]))


@cache
def tables() -> tuple[np.ndarray, np.ndarray, list, np.ndarray, np.ndarray]:
    """Everything that can happen, by number of a cost vector less its minimum.

    The vectors; the vector before each symbol; the edit, and state after it, of
    a turn by symbol and state (of equally cheap ones the first in ASCII order);
    and for each block of turns the vector before it and the amount taken off.
    """
    vectors, steps, edits = [tuple((AT_END - AT_END.min()).tolist())], [], []
    for vector in vectors:
        after = np.array(vector)
        steps.append([])
        edits.append([])
        for symbol in range(SYMBOLS):
            costs = before(after, symbol)
            less = tuple((costs - costs.min()).tolist())
            if less not in vectors:
                vectors.append(less)
            steps[-1].append((vectors.index(less), costs.min()))
            edits[-1].append([min((letter, int(to)) for letter, to, cost in [
                *choices(after, symbol, state), (INSERT, NEXT[state], COST[INSERT] + costs[NEXT[state]])]
                if cost == costs[state]) if symbol != PADDING else None for state in range(4)])
    to, amount = np.moveaxis(np.array(steps), 2, 0)
    block, total = to, amount
    for _ in range(BLOCK - 1):
        # One more turn in front: the first turn of a block is the highest digit of its number.
        total = np.swapaxes(total[..., None] + amount[block], 1, 2).reshape(len(vectors), -1)
        block = np.swapaxes(to[block], 1, 2).reshape(len(vectors), -1)
    return np.array(vectors), to, edits, block, total


def cheapest_edits(symbols: np.ndarray) -> tuple[int, str]:
    """The least cost of a sound conversation, and its edits' letters in order."""
    vectors, to, edits, block, amount = tables()
    padded = np.append(symbols, np.full(-len(symbols) % BLOCK, PADDING)).astype(np.int64).reshape(-1, BLOCK)
    numbers = padded @ SYMBOLS ** np.arange(BLOCK)[::-1]
    vector, cost, ends = 0, int(AT_END.min()), []
    for number in numbers[::-1].tolist():
        ends.append(vector)
        cost += int(amount[vector, number])
        vector = int(block[vector, number])
    state, letters = START, []
    for turns, end in zip(padded.tolist(), reversed(ends)):
        after = [end]
        for symbol in turns[:0:-1]:
            after.append(int(to[after[-1], symbol]))
        for symbol, here in zip(turns, reversed(after)):
            letter = INSERT if symbol != PADDING else ""
            while letter == INSERT:
                letter, state = edits[here][symbol][state]
                letters.append(letter)
    while state in (SYSTEM, USER):
        letters.append(INSERT)
        state = NEXT[state]
    return cost + int(vectors[vector][START]), "".join(letters)


def marked_turns(conversations: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Turns with their ``fault``: 1 blank, 2 same role and text as an earlier turn of the conversation, 3 cut off, else 0.

    Null roles and texts count as empty.
    """
    rows = conversations.select(F.col(key).alias("conv_id"), F.col(turn).cast("long").alias("turn"),
                                F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    # Equal texts have equal digests, which keep long texts out of the window's keys.
    same = Window.partitionBy("conv_id", "role", F.sha2("text", 256)).orderBy("turn")
    bare = F.rtrim("text", F.lit(SPACE))
    return rows.select("*", F.when(bare == "", 1).when(F.row_number().over(same) > 1, 2)
                       .when(~F.substring(bare, -1, 1).isin(".", "!", "?"), 3).otherwise(0).alias("fault"))


def runs(keys: pa.Array) -> Iterator[tuple[object, int, int]]:
    """Runs of equal neighbouring keys: key, begin, end."""
    codes = keys.dictionary_encode().indices.to_numpy()
    cuts = [0, *(np.flatnonzero(np.diff(codes)) + 1).tolist(), len(codes)]
    for begin, end in zip(cuts, cuts[1:]):
        if end > begin:
            yield keys[begin].as_py(), begin, end


def findings(parts: list[np.ndarray]) -> tuple:
    """What ``audit`` reports of one conversation, given its turns' numbers, role letters and faults in order."""
    turns, letters, faults = np.concatenate(parts, axis=1)
    known = turns[turns != NO_TURN]
    gaps = int(known.max() - known.min() + 1 - len(np.unique(known))) if len(known) else 0
    legal = np.isin(letters[:-1] * 4 + letters[1:], LEGAL)
    symbols = np.where((faults == 1) | (faults == 2), MUST_GO, letters + CUT_OFF * (faults == 3))
    return gaps, *(int((faults == k).sum()) for k in (1, 2, 3)), int((~legal).sum()), *cheapest_edits(symbols)


def audit(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``marked_turns``, its turns taken by number, then role and text.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and
    ``truncated`` the faults, ``illegal`` neighbours whose roles do not follow
    each other.  ``cost`` and ``audit`` are those of the cheapest edits: Delete,
    Insert, Keep, Rerole.  A task holds a few bytes for each turn of one
    conversation, never its texts.
    """
    role = F.col("role")
    letter = F.when(role.startswith("s"), 0).when(role.startswith("u"), 1).when(role.startswith("a"), 2).otherwise(3)
    rows = (turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", F.coalesce("turn", F.lit(NO_TURN)), letter.cast("long"), F.col("fault").cast("long")))
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    kind = turns.schema["conv_id"].dataType.simpleString()

    def check(batches):
        key, parts = None, []
        for batch in batches:
            values = np.array([c.to_numpy() for c in batch.columns[1:]])
            done = []
            for own, begin, end in runs(batch.column(0)):
                if parts and own != key:
                    done.append((key, *findings(parts)))
                    parts = []
                key = own
                parts.append(values[:, begin:end])
            yield table(done, batch.schema.field(0).type)
            kept = batch.schema.field(0).type
        if parts:
            yield table([(key, *findings(parts))], kept)

    def table(done, key_type):
        columns = list(zip(*done)) or [()] * len(names)
        types = [key_type] + [pa.int64()] * 6 + [pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return rows.mapInArrow(check, f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns of sound conversations in order within one partition: ``conv_id``, ``role``, ``text``.

    ``audits`` are those of the same turns.  Inserted turns have an empty text.
    """
    rows = turns.select("conv_id", F.lit(None).cast("string").alias("audit"), "turn", "role", "text").unionByName(
        audits.select("conv_id", "audit", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text")))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "text")
    kind = turns.schema["conv_id"].dataType.simpleString()

    def apply(batches):
        key, edits, state, out = None, iter(""), START, []

        def inserted():
            """Insert turns up to the next edit of another kind, which is returned."""
            nonlocal state
            for letter in edits:
                if letter != INSERT:
                    return letter
                state = NEXT[state]
                out.append((key, ROLES[state], ""))

        for batch in slices(batches):
            for own, audit, role, text in zip(*(batch.column(k).to_pylist() for k in range(4))):
                if audit is not None:
                    inserted()
                    key, edits, state = own, iter(audit), START
                    continue
                letter = inserted()
                if letter != DELETE:
                    state = SYSTEM if letter == KEEP and role.startswith("s") else NEXT[state]
                    out.append((key, role if letter == KEEP else ROLES[state], text))
            yield rows_of(out, batch.schema)
            out.clear()
            kept = batch.schema
        if key is not None:
            inserted()
            yield rows_of(out, kept)

    def rows_of(out, schema):
        columns = list(zip(*out)) or [()] * 3
        return pa.RecordBatch.from_arrays([pa.array(c, schema.field(k).type) for c, k in zip(columns, (0, 2, 3))], ["conv_id", "role", "text"])

    return ordered.select("conv_id", "audit", "role", "text").mapInArrow(apply, f"conv_id {kind}, role string, text string")


def repaired_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines; ``repaired`` holds its turns in order within one partition."""
    kind = repaired.schema["conv_id"].dataType.simpleString()

    def digest(batches):
        key, sha = None, None
        for batch in slices(batches):
            keys, done = batch.column(0), []
            lines = pc.binary_join_element_wise(batch.column(1), batch.column(2), ":").to_pylist()
            for own, begin, end in runs(keys):
                if sha and own != key:
                    done.append((key, sha.hexdigest()))
                    sha = None
                lead = "\n" if sha else ""
                key, sha = own, sha or hashlib.sha256()
                sha.update((lead + "\n".join(lines[begin:end])).encode())
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], keys.type), pa.array([d for _, d in done], pa.string())], ["conv_id", "sha256"])
            kept = keys.type
        if sha:
            yield pa.RecordBatch.from_arrays([pa.array([key], kept), pa.array([sha.hexdigest()])], ["conv_id", "sha256"])

    return repaired.mapInArrow(digest, f"conv_id {kind}, sha256 string")


def audited_conversations(conversations: DataFrame) -> DataFrame:
    """``audit`` of every conversation with the digest of its repaired turns, ``repaired_sha256``."""
    turns = marked_turns(conversations)
    audits = audit(turns)
    digests = repaired_digests(repaired_turns(turns, audits)).withColumnRenamed("sha256", "repaired_sha256")
    nothing = F.lit(hashlib.sha256().hexdigest())
    return audits.join(digests, "conv_id", "left").withColumn("repaired_sha256", F.coalesce("repaired_sha256", nothing))
