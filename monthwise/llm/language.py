"""Language identification by rank order of character n-grams.

A language's profile lists its most frequent 1- to 3-letter sequences by rank.
A document gets the language whose profile its own ranking differs from least:
the sum over its n-grams of how far each is out of place.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from monthwise.llm.text import even_sample, slices

PROFILE_SIZE = 400
# Labelled documents that profiles are learned from, about; ranks of frequent n-grams need no more.
TRAINING_DOCUMENTS = 20_000
UNDETERMINED = "und"

# A code point needs 21 bits, so three of them fit one 64-bit integer.
CODE_BITS = 21


def gram_counts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each text's distinct n-grams of one to three letters (word ends count as a letter) and their counts."""
    lowered = pc.utf8_lower(pc.fill_null(texts, ""))
    spaced = pc.replace_substring_regex(lowered, r"[^\p{L}]+", " ").to_pylist()
    points = np.frombuffer("".join(spaced).encode("utf-32-le"), np.uint32).astype(np.int64)
    ends = list(accumulate(map(len, spaced), initial=0))
    for start, end in zip(ends, ends[1:]):
        one = points[start:end]
        two = one[:-1] << CODE_BITS | one[1:]
        three = two[:-1] << CODE_BITS | one[2:]
        grams, counts = np.unique(np.concatenate([one, two, three]), return_counts=True)
        blank = grams == ord(" ")
        yield grams[~blank], counts[~blank]


def ranked(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The most frequent n-grams first; equal counts in code order."""
    return grams[np.argsort(-counts, kind="stable")[:size]]


def learn_profiles(labelled: DataFrame, text: str = "text", language: str = "lang", size: int = PROFILE_SIZE,
                   max_documents: int = TRAINING_DOCUMENTS) -> dict[str, list[int]]:
    """Ranked n-grams of each language among ``labelled`` rows.

    Uses all rows up to ``max_documents``, else an even sample of about that
    many, drawn by text hash.  Rows without a language or text are left out.
    """
    rows = labelled.select(F.col(language).alias("language"), F.col(text).alias("text")).dropna()
    rows = even_sample(rows, max_documents)

    def count(batches):
        for batch in slices(batches):
            languages = np.array(batch.column(0).to_pylist(), object)
            found = list(gram_counts(batch.column(1)))
            for name in set(languages):
                own = [found[i] for i in np.flatnonzero(languages == name)]
                grams, at = np.unique(np.concatenate([g for g, _ in own]), return_inverse=True)
                counts = np.bincount(at, np.concatenate([c for _, c in own]), len(grams)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(grams)), pa.array(grams), pa.array(counts)],
                                                 ["language", "gram", "n"])

    counted = rows.mapInArrow(count, "language string, gram long, n long").groupBy("language", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("language").orderBy(F.desc("n"), "gram")
    best = counted.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
    profiles: dict[str, list[int]] = {}
    for row in best.orderBy("language", "rank").collect():
        profiles.setdefault(row["language"], []).append(row["gram"])
    return profiles


def identify(documents: DataFrame, profiles: dict[str, list[int]], key: str = "doc_id", text: str = "text",
             size: int = PROFILE_SIZE) -> DataFrame:
    """One row per document: ``key``, ``language`` and ``score``.

    The score is 1 for a document in the very order of the profile and 0 for
    one that shares no n-gram with it.  Equal distances go to the language that
    comes first by name.  A text that is null or has no letter is ``und`` with
    score 0, as is every text when there are no profiles.
    """
    names = sorted(profiles)
    known = np.unique(np.array([g for name in names for g in profiles[name]], np.int64))
    ranks = np.full((len(known) + 1, len(names)), -1, np.int64)
    for k, name in enumerate(names):
        ranks[np.searchsorted(known, profiles[name]), k] = np.arange(len(profiles[name]))
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def compare(batches):
        for batch in slices(batches):
            languages, scores = [], []
            for grams, counts in gram_counts(batch.column(1)):
                own = ranked(grams, counts, size)
                if not len(own) or not names:
                    languages.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                at = np.searchsorted(known, own)
                at[known[np.minimum(at, len(known) - 1)] != own] = len(known)
                of_each = ranks[at]
                apart = np.where(of_each < 0, size, np.abs(of_each - np.arange(len(own))[:, None])).sum(axis=0)
                best = int(np.argmin(apart))
                languages.append(names[best])
                scores.append(1 - apart[best] / (size * len(own)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                                             ["key", "language", "score"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(compare, f"key {kind}, language string, score double").withColumnRenamed("key", key)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones.

    Documents whose id hashes to the remaining quarter are marked ``held_out``
    and never learned from, so accuracy can be measured on them.
    """
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    profiles = learn_profiles(documents.where(~held_out))
    found = identify(documents, profiles)
    return found.select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score")
