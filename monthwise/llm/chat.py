"""Conversations as training text, with a mask over what the model should learn.

Each turn becomes ``<|turn|>role``, a line break, the text, ``<|end|>`` and a line
break.  Control strings inside a text are escaped by a backslash after their
first character, which reading takes away again.
"""

from __future__ import annotations

import hashlib
import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from monthwise.llm.text import slices

TURN, END = "<|turn|>", "<|end|>\n"
# What follows the first character of strings that chat models treat as control marks.
MARKS = r"\|turn\|>|\|end\|>|\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\]|</?SYS>>"
ESCAPE = rf"([<\[])(\\*)({MARKS})", r"\1\\\2\3"
UNESCAPE = rf"([<\[])\\(\\*)({MARKS})", r"\1\2\3"
LEARNED_ROLE = "assistant"


def header(role: str | None) -> bytes:
    """A turn's first line; the role is quoted as in JSON, so it stays on one line, and escaped like a text."""
    quoted = json.dumps(role or "", ensure_ascii=False)[1:-1]
    return f"{TURN}{re.sub(ESCAPE[0], ESCAPE[1], quoted)}\n".encode()


def scatter(out: np.ndarray, to: np.ndarray, source: np.ndarray, begin: np.ndarray, size: np.ndarray) -> None:
    """Copy many pieces of ``source`` to their places in ``out`` at once."""
    ends = np.cumsum(size)
    step = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - size, size)
    out[np.repeat(to, size) + step] = source[np.repeat(begin, size) + step]


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Format a batch of turns into one buffer; also where each text starts and ends in its turn, in bytes."""
    texts = pc.replace_substring_regex(pc.fill_null(texts, "").cast(pa.large_string()), *ESCAPE)
    coded = pc.fill_null(roles, "").dictionary_encode()
    heads = [header(x) for x in coded.dictionary.to_pylist()]
    of_role = np.fromiter(map(len, heads), np.int64, len(heads))
    codes = coded.indices.to_numpy()
    head = of_role[codes]
    ends = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    body, tail = np.diff(ends), len(END)
    offsets = np.concatenate([[0], np.cumsum(head + body + tail)])
    out = np.empty(offsets[-1], np.uint8)
    scatter(out, offsets[:-1], np.frombuffer(b"".join(heads), np.uint8), (np.cumsum(of_role) - of_role)[codes], head)
    scatter(out, offsets[:-1] + head, np.frombuffer(texts.buffers()[2] or b"", np.uint8), ends[:-1], body)
    out[(offsets[1:] - tail)[:, None] + np.arange(tail)] = np.frombuffer(END.encode(), np.uint8)
    formatted = pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(out)])
    return formatted.cast(pa.string()), head, head + body


def format_conversations(conversations: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """One row per turn, each conversation's in order within one partition: ``conv_id``, ``formatted``, ``learn_from``, ``learn_to``.

    A conversation's training text is its ``formatted`` values put together.
    Bytes from ``learn_from`` to ``learn_to`` of a turn are under the loss mask;
    both are 0 for turns of other roles than the assistant.  Null texts and
    roles count as empty, a null turn comes first, and rows with equal turns are
    all kept, ordered by role and text.
    """
    rows = conversations.select(F.col(key).cast("long").alias("conv_id"), F.col(turn).alias("turn"), F.col(role).alias("role"),
                                F.col(text).alias("text"))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").drop("turn")

    def write(batches):
        for batch in slices(batches):
            if batch.num_rows:
                formatted, begin, end = assemble(batch.column(1), batch.column(2))
                learned = pc.fill_null(pc.equal(batch.column(1), LEARNED_ROLE), False).to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays([batch.column(0), formatted, pa.array(begin * learned), pa.array(end * learned)],
                                                 ["conv_id", "formatted", "learn_from", "learn_to"])

    return ordered.mapInArrow(write, "conv_id long, formatted string, learn_from long, learn_to long")


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn; the text is still escaped."""
    first, _, rest = formatted.partition("\n")
    return json.loads(f'"{first[len(TURN):]}"'), rest[:-len(END)]


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted turns back: per conversation its size and checksums of its turns and of the text under the mask.

    Expects each conversation's turns in order within one partition, and holds one turn at a time.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def read(batches):
        state = None
        for batch in slices(batches):
            plain = pc.replace_substring_regex(batch.column(1), *UNESCAPE).to_pylist()
            learned = [raw.encode()[a:b].decode() if b else "" for raw, a, b in zip(*(c.to_pylist() for c in batch.columns[1:]))]
            learned = pc.replace_substring_regex(pa.array(learned, pa.string()), *UNESCAPE).to_pylist()
            done = []
            for key, raw, turn, loss in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), plain, learned):
                if state is None or state[0] != key:
                    if state:
                        done.append(state)
                    state = [key, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text = read_turn(turn)
                state[1] += 1
                state[2].update(f"{role}\n{text}\n".encode())
                state[3] += len(loss)
                state[4].update(loss.encode())
                state[5] += len(raw)
            yield digest_rows(done, names)
        if state:
            yield digest_rows([state], names)

    return formatted.mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def digest_rows(states: list[list], names: list[str]) -> pa.RecordBatch:
    columns = list(zip(*states)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array([x.hexdigest() for x in c], pa.string()) if k in (2, 4) else pa.array(c, pa.int64())
                                       for k, c in enumerate(columns)], names)
