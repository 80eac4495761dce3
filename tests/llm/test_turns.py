"""Conversation repair against a search through all edits, on turns made up for the test."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from monthwise.llm import turns

ROLE = {1: "s", 2: "u", 3: "a"}


def cheapest(symbols):
    """Least cost and first letters by keeping, for each state, the best way to it."""
    def grown(ways):
        for _ in range(4):
            for state, (cost, letters) in list(ways.items()):
                to = int(turns.NEXT[state])
                ways[to] = min(ways.get(to, (10 ** 6, "")), (cost + 2, letters + "I"))
        return ways

    ways = grown({0: (0, "")})
    for symbol in symbols:
        new = {}
        for state, (cost, letters) in ways.items():
            to, cut = int(turns.NEXT[state]), int(4 <= symbol < 8)
            options = [(state, 3, "D")]
            if symbol < 8:
                options.append((to, 2 + cut, "R"))
                options += [(k, cut, "K") for k in (1, 2, 3) if symbol % 4 == k - 1 and (k == to or k == 1 and state == 0)]
            for k, more, letter in options:
                new[k] = min(new.get(k, (10 ** 6, "")), (cost + more, letters + letter))
        ways = grown(new)
    return min(ways[k] for k in (0, 3) if k in ways)


def test_edits_match_a_full_search():
    draw = random.Random(4)
    for length in [0, 1, 2, 3, 4, 5, 8, 13, 40] * 40:
        symbols = draw.choices(range(9), k=length)
        assert turns.cheapest_edits(np.array(symbols, np.int64)) == cheapest(symbols)


TURNS = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"),
         (2, 0, "user", "Hi."), (2, 1, "user", "Hi. "), (2, 1, "user", "Hi."), (2, 4, "assistant", "cut of"),
         (3, None, None, None), (3, 2, "tool", " \t"), (4, 7, "assistant", "Yes."),
         (5, 0, "system", "Be kind."), (5, 1, "user", "Who?\n"), (5, 2, "assistant", "Me. " * 100_000)]


@pytest.fixture(scope="module")
def found(spark):
    table = spark.createDataFrame(TURNS, "conv_id long, turn int, role string, text string").withColumn("audit", F.lit("clash"))
    return {r["conv_id"]: r for r in turns.audited_conversations(table).collect()}


def test_faults_and_edits(found):
    shown = {key: tuple(r)[1:8] for key, r in found.items()}
    assert shown == {1: (0, 0, 0, 0, 0, 0, "KK"), 2: (2, 0, 1, 1, 2, 6, "KDIKK"), 3: (0, 2, 0, 0, 1, 6, "DD"),
                     4: (0, 0, 0, 0, 0, 2, "IK"), 5: (0, 0, 0, 0, 0, 0, "KKK")}


def test_repaired_conversations_are_sound(spark):
    table = spark.createDataFrame(TURNS, "conv_id long, turn int, role string, text string")
    marked = turns.marked_turns(table)
    repaired = {}
    for row in turns.repaired_turns(marked, turns.audit(marked)).collect():
        repaired.setdefault(row["conv_id"], []).append((row["role"], row["text"]))
    assert repaired[1] == [("user", "Hi."), ("assistant", "Hello!")] and 3 not in repaired
    assert repaired[4] == [("user", ""), ("assistant", "Yes.")]
    for own in repaired.values():
        roles = [role for role, _ in own]
        assert roles[roles[0] == "system":] == ["user", "assistant"] * (len(roles) // 2)


def test_no_conversations(spark):
    table = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert turns.audited_conversations(table).count() == 0
