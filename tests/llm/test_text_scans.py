"""Credentials and benchmark passages in texts that the tests make up."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from monthwise.llm import decontamination, secrets

DOCS = "doc_id long, text string, source string"
# Made up for the test; none of these opens anything.
CREDENTIALS = ["password = 'hunter22'", "API_KEY: abcdef123456", "secret=short", "AKIA" + "Q7" * 9, "AKIA123", "0123456789abcdef" * 2,
               "token:token=abcdefgh", "été Passwd : zzzzzz.=/", "é" * 5, "\n"]
BASE = [("assign", r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 6),
        ("access", r"AKIA[A-Z0-9]+", 0, 20), ("hex", r"[0-9a-f]+", 0, 24)]


def base_spans(text):
    """Spans as plain regular expressions find them; only the key words may be in either case."""
    found = []
    for order, (kind, pattern, group, least) in enumerate(BASE):
        if kind == "assign":
            pattern = pattern.replace("(password|passwd|secret|token|api_?key)", "((?i:password|passwd|secret|token|api_?key))")
        found += [(m.start(), order, m.end(), kind) for m in re.finditer(pattern, text or "") if len(m.group(group)) >= least]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def test_known_credentials_equal_plain_patterns(spark):
    draw = random.Random(4)
    rows = [(k, "".join(draw.choice(["", " ", "x ", "\n"]) + c for c in draw.choices(CREDENTIALS, k=draw.randrange(9))), "s") for k in range(80)]
    rows += [(100, None, None), (101, "", "s")]
    found = secrets.secret_spans(spark.createDataFrame(rows, DOCS).withColumn("row", F.lit(0)).withColumn("kind", F.lit("clash")))
    spans = {r["doc_id"]: [(secrets.KINDS[x.kind][0], x.start, x.end) for x in r["found"] if x.kind < secrets.KNOWN] for r in found.collect()}
    assert spans == {doc_id: base_spans(text) for doc_id, text, _ in rows}
    assert secrets.secret_spans(spark.createDataFrame([], DOCS)).count() == 0


def test_tokens_of_few_owners_are_found_with_their_frequency(spark):
    # Made up for the test; none of these opens anything.
    own, shared = "Zk3-" * 6 + "q9", "Ex4mple_T0ken_000000001"
    rows = [(1, f"use {own} here", "a"), (2, f"again {own}", "a"), (3, f"docs: {shared}", "a"), (4, f"docs: {shared}", "b")]
    found = {r["doc_id"]: [(x.start, x.copies, x.owners) for x in r["found"]] for r in secrets.secret_spans(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == {1: [(4, 2, 1)], 2: [(6, 2, 1)], 3: [(6, 2, 2)], 4: [(6, 2, 2)]}


def test_tokens_in_mirrored_texts_are_found_and_examples_stand_apart(spark):
    # Made up for the test; none of these opens anything.
    own, example = "Zk3-" * 6 + "q9", "Ex4mple_T0ken_000000001"
    rows = [(k, f"use {own} here", f"mirror{k}") for k in range(8)] + [(8, f"again {own}", "other")]
    rows += [(10 + k, f"page {k}: {example}", f"site{k}") for k in range(8)]
    found = {r["doc_id"]: tuple([(x.start, x.copies, x.owners) for x in r[part]] for part in ("found", "examples"))
             for r in secrets.secret_spans(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == {**{k: ([(4, 9, 9)], []) for k in range(8)}, 8: ([(6, 9, 9)], []), **{10 + k: ([], [(8, 8, 8)]) for k in range(8)}}


def test_names_and_identifiers_are_no_credentials(spark):
    texts = ["covid-19-vaccine-update-today", "IMG_20210304_summer_holiday", "ReleaseNotes_v2_Final_Draft",
             "3f2b8c1d-9a4e-4d27-8b6f-5c1e7a9d0b3f", "3F2B8C1D-9A4E-4D27-8B6F-5C1E7A9D0B3F", "x" * 200_000, "g1" * 100_000 + "\n" + "A-" * 100_000]
    found = secrets.secret_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("source", F.lit("s")))
    assert found.where("size(found) + size(examples) > 0").count() == 0


def test_benchmark_items_are_found_in_copied_and_edited_form(spark):
    draw = random.Random(6)

    def words(n):
        return [f"w{draw.randrange(3000)}" for _ in range(n)]

    items = {k: words(draw.randrange(20, 70)) for k in range(30)}
    rows, expected = [(1000, None, "s"), (1001, "", "s")], set()
    for k, item in items.items():
        copy = list(item)
        for at in range(7, len(copy), 12):
            copy[at] = "changed"
        rows.append((k, " ".join(words(200) + item + words(50)), "s"))
        rows.append((k + 100, " ".join(words(3) + copy), "s"))
        rows.append((k + 200, " ".join(words(40) + item[:len(item) // 2] + words(40)), "s"))
        rows.append((k + 300, " ".join(words(150)), "s"))
        expected |= {(k, k), (k + 100, k)}
    docs = spark.createDataFrame(rows, DOCS).withColumn("item_id", F.lit("clash")).withColumn("words", F.lit(1))
    benchmark = spark.createDataFrame([(k, " ".join(v)) for k, v in items.items()] + [(900, None), (901, "")], "item_id long, text string")
    found = decontamination.leaked_items(docs, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == expected
    whole = next(r for r in found if r["doc_id"] == 5)
    assert (whole["similarity"], whole["first_word"], whole["end_word"]) == (1.0, 200, 200 + len(items[5]))
    assert decontamination.leaked_items(docs, benchmark.limit(0)).count() == 0
    assert decontamination.leaked_items(docs.limit(0), benchmark).count() == 0


def test_a_copy_with_every_fifth_word_changed_is_found(spark):
    items = {size: [f"item{size}x{k}" for k in range(size)] for size in (16, 20, 33, 50)}
    rows = []
    for size, item in items.items():
        for shift in range(5):
            copy = [f"new{k}" if k % 5 == shift and sum(j % 5 == shift for j in range(k)) < size // 5 else word for k, word in enumerate(item)]
            rows += 2 * [(10 * size + shift, " ".join(["before"] * 9 + copy + ["after"] * 9), "s")]
    benchmark = spark.createDataFrame([(size, " ".join(item)) for size, item in items.items()], "item_id long, text string")
    found = decontamination.leaked_items(spark.createDataFrame(rows, DOCS), benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == sorted({(doc_id, doc_id // 10) for doc_id, *_ in rows})


def plain_alignment(item, passage):
    """The best Smith-Waterman score, cell by cell."""
    above, best = [0] * (len(passage) + 1), 0
    for word in item:
        here = [0]
        for k, other in enumerate(passage):
            here.append(max(0, above[k] + (1 if word == other else -1), above[k + 1] - 1, here[k] - 1))
        above, best = here, max(best, *here)
    return best


def test_alignment_equals_a_plain_one():
    draw = random.Random(9)
    for _ in range(400):
        item, passage = ([draw.randrange(5) for _ in range(draw.randrange(1, 15))] for _ in range(2))
        score, begin, end = decontamination.align(np.array(item, np.uint64), np.array(passage, np.uint64))
        assert score == plain_alignment(item, passage) == plain_alignment(item, passage[begin:end] or [-1])


def test_an_edited_copy_is_found_behind_a_short_quote(spark):
    item = [f"item{k}" for k in range(50)]
    copy = [*item[:22], "changed", *item[23:]]
    longer = [*item[:25], *["added"] * 20, *item[25:]]
    text = [*item[20:25], *[f"other{k}" for k in range(60)]]
    rows = [(1, " ".join(text + copy), "s"), (2, " ".join(text), "s"), (3, " ".join(text + longer), "s")]
    benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    found = decontamination.leaked_items(spark.createDataFrame(rows, DOCS), benchmark).collect()
    assert sorted(map(tuple, found)) == [(1, 7, 0.98, 65, 115), (3, 7, 0.8, 65, 135)]
