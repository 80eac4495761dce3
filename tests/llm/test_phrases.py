"""Phrase counts and scores against a plain count of every phrase."""

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from monthwise.llm import phrases


def expected(rows, min_count, reported):
    pieces = defaultdict(list)
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        pieces[lang or "und"] += [re.findall(r"[^ \t]+", piece) for piece in re.split(r"[.,;:!?\n-\r]", lowered)]
    for lang, own in pieces.items():
        count = Counter(tuple(words[i:i + size]) for words in own for size in range(1, 5) for i in range(len(words) - size + 1))
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= min_count}
        covered = {p[i:i + size] for p, a in frequent.items() for size in range(2, len(p)) for i in range(len(p) - size + 1)
                   if 100 * a >= 80 * count[p[i:i + size]]}
        found = []
        for p, a in frequent.items():
            if p not in covered:
                score, k = min((2_000_000 * a // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        total = sum(map(len, own))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:reported], 1):
            yield lang, rank, phrase.decode(), -a, left, right, total, -score


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(3)
    words = ["New", "york", "city", "hall", "é", "的", "of", "the", "a\tb", "x."]
    texts = [" ".join(draw.choices(words, range(1, 11), k=draw.randrange(60))) + draw.choice(["", "\n", " , "]) for _ in range(150)]
    texts += ["new york city hall of the people"] * 12
    return [(text, draw.choice(["en", "en", "fr", None])) for text in texts] + [(None, "en"), ("", "de"), (" .\n", "de"), ("the city " * 20_000, "fr")]


@pytest.mark.parametrize("reported", [5, 2000])
def test_phrases_match_a_plain_count(spark, rows, reported):
    documents = spark.createDataFrame(rows, "text string, lang string").selectExpr("*", "'clash' phrase", "1 a")
    found = phrases.collocations(documents.repartition(5), min_count=6, reported=reported).collect()
    assert sorted(map(tuple, found)) == sorted(expected(rows, 6, reported))


def test_no_phrases(spark):
    documents = spark.createDataFrame([], "text string, lang string")
    assert phrases.collocations(documents).count() == 0
    assert phrases.collocations(spark.createDataFrame([(None, None), ("one", "en")], documents.schema), min_count=1).count() == 0


def test_only_frequent_phrases_are_spelled_out(spark):
    draw = random.Random(4)
    texts = [" ".join(f"w{draw.randrange(300)}" for _ in range(1000)) for _ in range(100)]
    rows = spark.createDataFrame([("en", text) for text in texts] + [("en", "one two three " * 50)], "lang string, text string").coalesce(1)
    words = phrases.count_phrases(rows, range(1, 2)).selectExpr("shiftrightunsigned(xxhash64(concat_ws(' ', lang, phrase)), 24) key")
    pairs = phrases.frequent_keys(rows, words, range(2, 3), 40, 100_150)
    longer = phrases.frequent_keys(rows, pairs, range(3, 5), 40, 100_150)
    assert (pairs.count(), longer.count()) == (3, 6)
    spelled = phrases.count_phrases(rows, range(2, 5), pairs.union(longer)).collect()
    assert {row["a"] for row in spelled} == {49, 50} and len(spelled) == 9


def test_packed_keys_take_little_room_and_come_back():
    values = np.sort(np.random.default_rng(1).integers(0, 1 << 32, 500_000).astype(np.uint64))
    packed = phrases.packed(values)
    assert (phrases.unpacked(packed) == values).all()
    assert len(zlib.compress(packed, 1)) < 2.2 * len(values)
