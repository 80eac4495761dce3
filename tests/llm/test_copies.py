"""Near copies, repeated strings and near vectors against brute-force versions."""

import hashlib
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from monthwise.llm import caps, overlap, repeats
from monthwise.llm.components import connected_components
from monthwise.llm.suffixes import suffix_array

TEXTS = "doc_id long, text string, source string"


def classes(ids, close):
    """Smallest id that links reach, for every id."""
    least = {i: i for i in ids}
    moved = True
    while moved:
        moved = False
        for a, b in close:
            low = min(least[a], least[b])
            if (least[a], least[b]) != (low, low):
                least[a] = least[b] = low
                moved = True
    return least


def shingles(text):
    words = (text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def edited(draw, words, changes):
    words = list(words)
    for at in draw.sample(range(len(words)), changes):
        words[at] = f"new{draw.randrange(10 ** 6)}"
    return " ".join(words)


def brute_overlaps(rows, similarity):
    sets = {i: shingles(text) for i, text in rows}
    close = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b])]
    least = classes(sets, close)
    return {i: (least[i], sum(i in pair for pair in close)) for i in sets}


@pytest.mark.parametrize("piece", [1000, 4])
def test_overlaps_equal_brute_force(spark, monkeypatch, piece):
    monkeypatch.setattr(overlap.in_pieces, "__defaults__", (piece,))
    draw = random.Random(3)
    rows = [(0, None), (1, ""), (2, " \n "), (3, "one two"), (4, "one two"), (5, "one two three")]
    for group in range(12):
        words = [f"w{draw.randrange(5000)}" for _ in range(draw.choice([30, 120, 400]))]
        for _ in range(draw.randrange(1, 7)):
            rows.append((len(rows), edited(draw, words, draw.randrange(len(words) // 40 + 1))))
    docs = spark.createDataFrame([(i, t, "s") for i, t in rows], TEXTS).withColumn("class_id", F.lit("clash")).withColumn("keys", F.lit(1))
    found = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in overlap.overlapping_documents(docs).collect()}
    assert found == brute_overlaps(rows, overlap.SIMILARITY)


def test_overlaps_of_an_empty_table(spark):
    assert overlap.overlapping_documents(spark.createDataFrame([], TEXTS)).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.range(200).select(F.col("id").alias("x"), (F.col("id") + 1).alias("y"))
    more = spark.createDataFrame([(500, 501), (501, 500), (7, 7), (None, 3)], "x long, y long")
    found = {r["node"]: r["component"] for r in connected_components(edges.union(more)).collect()}
    assert found == {**dict.fromkeys(range(201), 0), 500: 500, 501: 500}


def brute_removal(rows):
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        raw = (text or "").encode()
        gone = np.zeros(len(raw) + 1, int)
        for at in range(len(raw) - repeats.LENGTH + 1):
            part = raw[at:at + repeats.LENGTH]
            if part in seen:
                gone[at:at + repeats.LENGTH] = 1
            seen.add(part)
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        out[doc_id] = (len(raw), int(gone.sum()), int((np.diff(gone, prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest())
    return out


def test_removed_strings_equal_brute_force(spark):
    draw = random.Random(5)
    letters = "abcdefgh é\n"
    shared = ["".join(draw.choices(letters, k=draw.choice([98, 99, 100, 140, 600]))) for _ in range(8)]
    rows = [(0, None), (1, ""), (2, "x" * 450), (3, "x" * 99), (4, "ab" * 300), (5, "é" * 80)]
    for doc_id in range(6, 60):
        parts = [draw.choice([draw.choice(shared), draw.choice(shared)[5:], "".join(draw.choices(letters, k=draw.randrange(150)))])
                 for _ in range(draw.randrange(6))]
        rows.append((doc_id, "".join(parts)))
    docs = spark.createDataFrame([(i, t, "s") for i, t in rows], TEXTS).repartition(5).withColumn("kept", F.lit(0)).withColumn("begin", F.lit(0))
    result = repeats.without_repeats(docs).withColumn("digest", F.sha2("kept", 256)).drop("kept")
    assert {r[0]: tuple(r)[1:] for r in result.collect()} == brute_removal(rows)


def test_a_passage_of_many_documents_makes_no_large_group(spark, monkeypatch):
    monkeypatch.setattr(repeats.dealt_segments, "__defaults__", (20,))
    draw = random.Random(8)
    passage, *around = ["".join(draw.choices("abcdefgh ", k=k)) for k in [400] + [150] * 600]
    rows = [(k, around[2 * k] + passage + around[2 * k + 1]) for k in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    largest = repeats.dealt_segments(docs).where("body is not null").groupBy("anchor").count().agg(F.max("count")).first()[0]
    assert largest <= 20
    result = repeats.without_repeats(docs).withColumn("digest", F.sha2("kept", 256)).drop("kept")
    assert {r[0]: tuple(r)[1:] for r in result.collect()} == brute_removal(rows)


def test_a_copied_text_is_dealt_as_one_row(spark):
    text = "".join(random.Random(9).choices("abcdefgh ", k=5000))
    docs = spark.createDataFrame([(k, text) for k in range(4)], "doc_id long, text string").coalesce(1)
    copies = repeats.dealt_segments(docs).where("body is null").orderBy("doc_id").select("doc_id", "start", "n").collect()
    assert [tuple(row) for row in copies] == [(k, 0, 5000 - repeats.LENGTH + 1) for k in range(1, 4)]


def test_cutting_texts_takes_little_memory():
    texts = pa.array(["".join(random.Random(k).choices("abcdefgh ", k=2000)) for k in range(1000)])
    repeats.segments(texts)
    tracemalloc.start()
    repeats.segments(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 24 * 2_000_000


def test_removed_strings_of_an_empty_table(spark):
    assert repeats.without_repeats(spark.createDataFrame([], TEXTS)).count() == 0


@pytest.mark.parametrize("text", [b"a", b"aaaaaaa", b"mississippi", b"abracadabra" * 5, bytes(range(50)) * 3])
def test_suffix_array_sorts_all_suffixes(text):
    order = suffix_array(np.frombuffer(text, np.uint8).astype(np.int64), len(text))
    assert list(order) == sorted(range(len(text)), key=lambda at: text[at:])


def test_near_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(2)
    rows = []
    for group in range(25):
        centre = draw.standard_normal(16)
        for _ in range(int(draw.integers(1, 12))):
            vector = centre + draw.standard_normal(16) * draw.choice([0.0, 0.05, 0.14, 0.2])
            rows.append((len(rows), [float(x) for x in vector * draw.choice([0.01, 1, 50])], int(group % 3)))
    usable = dict((i, (np.array(v) / np.linalg.norm(v), label)) for i, v, label in rows)
    odd = [None, [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, []]
    rows += [(1000 + k, v, 0) for k, v in enumerate(odd)] + [(2000, rows[0][1], None)]
    close = [(a, b) for a in usable for b in usable
             if a < b and usable[a][1] == usable[b][1] and usable[a][0] @ usable[b][0] >= caps.SIMILARITY]
    least = classes([r[0] for r in rows], close)
    expected = {i: (sum(i in pair for pair in close), least[i]) for i, *_ in rows}
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("node", F.lit("clash"))
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in caps.near_vectors(table).collect()}
    wrong = {i for i in expected if found[i] != expected[i]}
    assert found.keys() == expected.keys() and not wrong
    assert caps.near_vectors(table.limit(0)).count() == 0
