"""Benchmark passages inside training documents, copied or slightly edited.

Runs of four words that a document shares with a benchmark item are seeds.  Each
document passage and item are laid over each other at every offset that common
seeds point to, and a Smith-Waterman alignment says how much of the item the
passage holds there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from monthwise.llm.text import shingle_hashes, signed, slices, word_hashes
from monthwise.session import ensure_checkpoint_dir

# With one word in five changed, runs of four are what is left of an item.
SEED_WORDS = 4
SIMILARITY = 0.8
# Bits of the filter that passes seeds; 2 MB whatever the size of the benchmark.
FILTER_BITS = 1 << 24
BITMAP_BITS = 32768

# Texts are searched in parts of about this many bytes; each byte takes some fifty more while its part is searched.
TEXT_BYTES = 2 << 20


def _lists(values: np.ndarray, starts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), signed(values))


def hashed_items(benchmark: DataFrame, key: str, text: str) -> DataFrame:
    """Per item its id, its words and its runs of words, as hashes."""

    def read(batches):
        for batch in slices(batches, TEXT_BYTES):
            words, starts = word_hashes(batch.column(1))
            seeds, seed_starts = shingle_hashes(words, starts, SEED_WORDS)
            yield pa.RecordBatch.from_arrays([batch.column(0), _lists(words, starts), _lists(seeds, seed_starts)],
                                             ["item_id", "item_words", "seeds"])

    items = benchmark.select(F.col(key).cast("long").alias("item_id"), F.col(text).alias("text")).dropDuplicates()
    return items.mapInArrow(read, "item_id long, item_words array<long>, seeds array<long>").where("size(seeds) > 0")


def seed_filter(items: DataFrame) -> np.ndarray:
    """A bitmap of fixed size in which the bits of all seeds are set."""
    seeds = items.select(F.explode("seeds").alias("seed"))
    bits = seeds.select((F.col("seed").bitwiseAND(F.lit(FILTER_BITS - 1)) + 1).alias("bit"))  # bitmaps count from 1
    rows = bits.groupBy(F.bitmap_bucket_number("bit").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("map"))
    found = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in rows.collect():
        start = (row["bucket"] - 1) * BITMAP_BITS // 8
        found[start:start + BITMAP_BITS // 8] = np.frombuffer(row["map"], np.uint8)
    return found


def passages(documents: DataFrame, bitmap: np.ndarray, reach: int) -> DataFrame:
    """The parts of documents that hold seeds, with ``reach`` more words on either side.

    Columns: ``doc_id``, ``first`` (the passage's place in the document, in
    words), ``words``, ``seeds`` and ``places`` (where in the passage they start).
    """

    def find(batches):
        for batch in slices(batches, TEXT_BYTES):
            words, starts = word_hashes(batch.column(1))
            seeds, seed_starts = shingle_hashes(words, starts, SEED_WORDS)
            bit = seeds & np.uint64(FILTER_BITS - 1)
            hits = np.flatnonzero(bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1)
            if not len(hits):
                continue
            document = np.searchsorted(seed_starts, hits, "right") - 1
            place = hits - seed_starts[document] + starts[document]
            new = np.flatnonzero(np.concatenate([[True], (np.diff(document) > 0) | (np.diff(place) > 2 * reach)]))
            last = np.append(new[1:], len(hits)) - 1
            low = np.maximum(place[new] - reach, starts[document[new]])
            high = np.minimum(place[last] + SEED_WORDS + reach, starts[document[new] + 1])
            size = high - low
            ends = np.concatenate([[0], np.cumsum(size)])
            inside = np.repeat(low - ends[:-1], size) + np.arange(ends[-1])
            cuts = np.append(new, len(hits))
            own = np.repeat(low, np.diff(cuts))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(document[new])), pa.array(low - starts[document[new]]), _lists(words[inside], ends),
                 _lists(seeds[hits], cuts), _lists((place - own).astype(np.int64), cuts)],
                ["doc_id", "first", "words", "seeds", "places"])

    return documents.mapInArrow(find, "doc_id long, first long, words array<long>, seeds array<long>, places array<long>")


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Best local alignment (1 for equal words, -1 for others and for gaps): its score and where it begins and ends in the passage."""
    column = np.arange(len(passage) + 1)
    point = len(passage) + 1  # values hold the score in points, and below one point where the alignment begins
    above, best, end = column, 0, 0
    for word in item:
        here = np.maximum(above - point, column)
        here[1:] = np.maximum(here[1:], above[:-1] + np.where(passage == word, point, -point))
        above = np.maximum.accumulate(here + column * point) - column * point
        scores = above // point
        k = int(scores.argmax())
        if scores[k] > best // point:
            best, end = int(above[k]), k
    return best // point, best % point, end


def leaked_items(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                 item_key: str = "item_id", item_text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """One row per document and benchmark item that it holds a copy of.

    Columns: ``doc_id``, ``item_id``, ``similarity``, and ``first_word`` and
    ``end_word`` of the best copy.  The similarity is the share of the item's
    words that agree when the copy has changed words only; missing and added
    words lower it alike.  A copy with changed words is always found if the item
    has over 15 words; of a shorter one, four words in a row must be unchanged.
    Items of fewer than four words are found only in texts that consist of them.
    Null and empty texts hold and match nothing, and an empty benchmark gives no
    rows.  Rows with equal ids count as parts of one document; long texts are
    searched whole.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    # Added and missing words shift the rest of a copy, by no more than this if it is to be similar enough.
    slack = F.ceil(F.size("item_words") * (2 - 2 * similarity)) + 1
    items = hashed_items(benchmark, item_key, item_text).withColumn("slack", slack).checkpoint()
    reach = items.agg(F.max(F.size("item_words") + F.col("slack"))).first()[0] or 0
    rows = documents.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    found = passages(rows, seed_filter(items), reach).checkpoint()
    found = found.withColumn("passage", F.monotonically_increasing_id())

    seeds = found.select("passage", F.explode(F.arrays_zip("seeds", "places")).alias("hit")).select(
        "passage", F.col("hit.seeds").alias("seed"), F.col("hit.places").alias("place"))
    of_items = items.select("item_id", "slack", F.posexplode("seeds").alias("item_place", "seed"))
    band = F.floor((F.col("place") - F.col("item_place")) / F.col("slack"))
    pairs = seeds.join(of_items, "seed").groupBy("passage", "item_id").agg(F.collect_set(band).alias("bands"))
    laid = (pairs.join(found.select("passage", "doc_id", "first", "words"), "passage").join(items.select("item_id", "slack", "item_words"), "item_id")
            .select("doc_id", "item_id", "first", "slack", "bands", "words", "item_words"))

    def compare(batches):
        for batch in batches:
            kept = []
            for doc_id, item_id, first, slack, bands, words, item in zip(*(c.to_pylist() for c in batch.columns[:5]), *batch.columns[5:]):
                words, item = words.values.to_numpy(), item.values.to_numpy()
                for band in bands:
                    low = max(0, (band - 1) * slack)
                    window = words[low:(band + 2) * slack + len(item)]
                    if (1 + np.isin(item, window).sum() / len(item)) / 2 < similarity:  # too few common words for the score
                        continue
                    score, begin, end = align(item, window)
                    alike = (1 + score / len(item)) / 2
                    if alike >= similarity:
                        kept.append((doc_id, item_id, alike, first + low + begin, first + low + end))
            columns = list(zip(*kept)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names)

    names = ["doc_id", "item_id", "similarity", "first_word", "end_word"]
    kinds = [pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()]
    copies = laid.mapInArrow(compare, "doc_id long, item_id long, similarity double, first_word long, end_word long")
    best = F.max(F.struct("similarity", F.negative("first_word").alias("before"), "end_word")).alias("best")
    return copies.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", "best.similarity", F.negative("best.before").alias("first_word"), "best.end_word")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the place."""
    return leaked_items(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
