"""Phrases that stand together more often than their parts suggest.

Each slice of the corpus gets an index over its word numbers: all places in the
order of the words that follow them.  Extending every interval of equal phrases
by the word before it lists all phrases one word longer with their counts.
Counts are then summed over the slices.  Nearly all phrases are rare, so they are
first counted by key alone, many keys packed into one row: pairs of frequent
words, then longer phrases whose word pairs are all frequent.  Only phrases with
a frequent key are spelled out and counted exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from xxhash import xxh64_intdigest

from monthwise.llm.suffixes import sort_names
from monthwise.llm.text import GOLDEN, mix, signed, slices
from monthwise.session import ensure_checkpoint_dir

MIN_COUNT = 30
MAX_WORDS = 4
REPORTED = 2000
# A phrase is left out when a longer one makes up this share of its occurrences.
COVERED_PERCENT = 80
SCORE_SCALE = 2_000_000
NO_LANGUAGE = "und"

# A fixed number of bits marks which phrases may be frequent; phrases that share a bit are counted in vain, never lost.
FILTER_BITS = 1 << 27
# Keys keep the upper 40 bits of a hash: enough to tell a trillion pairs apart, and they take less room.
KEY_SHIFT = np.uint64(24)
# Packed keys carry their count in this many bits.
COUNT_BITS = 24
# Words of the corpus for each range of keys that is counted in one group.
WORDS_PER_RANGE = 4_000_000

# Letters in lower case; marks that end a piece, and all line breaks, become line feeds; tabs become spaces.
FOLDED = bytes(10 if chr(c) in ".,;:!?\n\v\f\r" else 32 if c == 9 else c + 32 if 65 <= c <= 90 else c for c in range(256))


def numbered_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """All words of the texts in order as numbers from 1, with 0 after each piece, and the words themselves."""
    whole = b"\n".join(text.encode() for text in pc.fill_null(texts, "").to_pylist()) + b"\n"
    words = pa.array(whole.translate(FOLDED).replace(b"\n", b" \n ").split(b" "), pa.binary())
    coded = words.filter(pc.not_equal(words, b"")).dictionary_encode()
    numbers = coded.indices.to_numpy().astype(np.int64) + 1
    gap = pc.index(coded.dictionary, pa.scalar(b"\n", pa.binary())).as_py()
    numbers[numbers == gap + 1] = 0
    return numbers, coded.dictionary


def intervals(words: np.ndarray, depth: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For phrases of 1, 2, ... ``depth`` words: a place of each distinct one, and how often it occurs.

    ``words`` ends with a 0, and no phrase holds one.
    """
    order = sort_names(words, depth)
    row = np.empty(len(order), np.int64)
    row[order] = np.arange(len(order))
    follower = row[np.minimum(order + 1, len(order) - 1)]
    first = words[order]
    rest, whole = np.zeros(len(order), np.int64), first > 0
    for _ in range(depth):
        begins = np.append(True, (first[1:] != first[:-1]) | (rest[1:] != rest[:-1]))
        start = np.flatnonzero(begins)
        count = np.diff(np.append(start, len(order)))
        found = whole[start]
        yield order[start[found]], count[found]
        rest = np.cumsum(begins)[follower]
        whole = (first > 0) & whole[follower]


def spelled(places: np.ndarray, words: np.ndarray, names: pa.Array, size: int) -> pa.Array:
    """The phrases of ``size`` words at the given places."""
    parts = [names.take(pa.array(words[places + k] - 1)) for k in range(size)]
    return pc.binary_join_element_wise(*parts, b" ") if size > 1 else parts[0]


def word_hashes(language: str, names: pa.Array) -> np.ndarray:
    """Hashes of a language's words, the same as Spark's ``xxhash64`` of language, space and word."""
    start = f"{language} ".encode()
    return np.fromiter((xxh64_intdigest(start + name, 42) for name in names.to_pylist()), np.uint64, len(names)) >> KEY_SHIFT


def phrase_keys(places: np.ndarray, words: np.ndarray, hashes: np.ndarray, size: int) -> np.ndarray:
    """Keys of the phrases of ``size`` words, two at least, at the given places."""
    value = hashes[words[places] - 1]
    for k in range(1, size):
        value = mix(value * GOLDEN + hashes[words[places + k] - 1])
    return value >> KEY_SHIFT


def frequent_bits(keys: DataFrame) -> np.ndarray:
    """One bit for each remainder of a ``key``, packed; as large for any corpus."""
    at = F.pmod("key", F.lit(FILTER_BITS)) + 1
    marked = keys.groupBy(F.bitmap_bucket_number(at).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits"))
    packed = np.zeros(FILTER_BITS // 8, np.uint8)
    for bucket, bits in marked.collect():
        packed[(bucket - 1) * len(bits):bucket * len(bits)] = np.frombuffer(bits, np.uint8)
    return packed


def passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys % np.uint64(FILTER_BITS)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def cut_at_rare(words: np.ndarray, hashes: np.ndarray, bits: np.ndarray, size: int) -> np.ndarray:
    """Word numbers with a 0 wherever no frequent phrase can pass: at rare words, or between the words of rare pairs."""
    if size == 1:
        return words * np.append(False, passes(bits, hashes))[words]
    at = np.flatnonzero((words[:-1] > 0) & (words[1:] > 0))
    return np.insert(words, at[~passes(bits, phrase_keys(at, words, hashes, 2))] + 1, 0)


def word_parts(batches: Iterable[pa.RecordBatch], bits: np.ndarray | None = None,
               size: int = 0) -> Iterator[tuple[str, np.ndarray, pa.Array, np.ndarray]]:
    """Language, word numbers, words and their hashes of each slice and language, cut at rare parts of ``size`` words."""
    for batch in slices(batches):
        for language in batch.column(0).unique().to_pylist():
            words, names = numbered_words(batch.column(1).filter(pc.equal(batch.column(0), language)))
            hashes = word_hashes(language, names) if size else None
            yield language, cut_at_rare(words, hashes, bits, size) if size else words, names, hashes


def packed(values: np.ndarray) -> bytes:
    """Sorted values as their differences, all lowest bytes first: the upper bytes are nearly all zero and compress to nothing."""
    return np.diff(values, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel(), dtype=np.uint64)


def frequent_keys(texts: DataFrame, parts: DataFrame, sizes: range, min_count: int, total: int) -> DataFrame:
    """The ``key`` of each phrase of the given sizes that occurs ``min_count`` times and is made of frequent ``parts``.

    ``parts`` are keys of single words for pairs, and of pairs for longer phrases; ``total`` is the number of all words.
    Phrases that share a key are counted together, so some of these are not frequent, but no frequent one is missing.
    """
    # Fewer bits take less room; there are always at least twice as many keys as words.
    width = min(max(total.bit_length() + 1, 32), 64 - int(KEY_SHIFT))
    upper = (total // WORDS_PER_RANGE).bit_length()
    lower = np.uint64(width - upper)
    low_bits, most = np.uint64((1 << int(lower)) - 1), (1 << COUNT_BITS) - 1
    bits = texts.sparkSession.sparkContext.broadcast(frequent_bits(parts))

    def count(batches):
        for _, words, _, hashes in word_parts(batches, bits.value, sizes[0] - 1):
            found = [(phrase_keys(places, words, hashes, size), counts)
                     for size, (places, counts) in enumerate(intervals(words, sizes[-1]), 1) if size in sizes]
            keys = np.concatenate([keys for keys, _ in found]) & np.uint64((1 << width) - 1)
            counts = np.minimum(np.concatenate([counts for _, counts in found]), most).astype(np.uint64)
            # Sorted by count first, neighbours differ little.
            values = np.sort((keys >> lower << np.uint64(COUNT_BITS) | counts) << lower | keys & low_bits)
            ranges = (values >> lower + np.uint64(COUNT_BITS)).astype(np.int64)
            start = np.flatnonzero(np.diff(ranges, prepend=-1))
            values &= np.uint64((1 << int(lower) + COUNT_BITS) - 1)
            rows = [packed(part) for part in np.split(values, start[1:])] if len(start) else []
            yield pa.RecordBatch.from_arrays([pa.array(ranges[start]), pa.array(rows, pa.binary())], ["range", "keys"])

    def add(group: pa.Table) -> pa.Table:
        values = np.concatenate([unpacked(row) for row in group["keys"].to_pylist()])
        values = np.sort((values & low_bits) << np.uint64(COUNT_BITS) | values >> lower)
        keys, counts = values >> np.uint64(COUNT_BITS), (values & np.uint64(most)).astype(np.int64)
        start = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        kept = keys[start[np.add.reduceat(counts, start) >= min_count]]
        return pa.table({"key": signed(np.uint64(group["range"][0].as_py()) << lower | kept)})

    return texts.mapInArrow(count, "range long, keys binary").groupBy("range").applyInArrow(add, "key long")


def count_phrases(texts: DataFrame, sizes: range, keys: DataFrame | None = None) -> DataFrame:
    """Occurrences ``a`` of every phrase of the given sizes in ``lang``, ``text`` rows, by ``lang``, ``size`` and ``phrase``.

    With ``keys``, those of all frequent phrases of two words or more, others are left out.
    """
    bits = texts.sparkSession.sparkContext.broadcast(frequent_bits(keys)) if keys else None

    def count(batches):
        for language, words, names, hashes in word_parts(batches, bits and bits.value, 2 if bits else 0):
            for size, (places, counts) in enumerate(intervals(words, sizes[-1]), 1):
                if size in sizes:
                    if bits:
                        kept = passes(bits.value, phrase_keys(places, words, hashes, size))
                        places, counts = places[kept], counts[kept]
                    phrases = spelled(places, words, names, size).cast(pa.string())
                    yield pa.RecordBatch.from_arrays([pa.array([language] * len(places), pa.string()), pa.array(np.full(len(places), size, np.int32)),
                                                      phrases, pa.array(counts)], ["lang", "size", "phrase", "a"])

    return texts.mapInArrow(count, "lang string, size int, phrase string, a long").groupBy("lang", "size", "phrase").agg(F.sum("a").alias("a"))


def words_between(first: Column, count: Column) -> Column:
    """Part of a phrase: ``count`` words from number ``first`` on."""
    return F.array_join(F.slice(F.split("phrase", " "), first, count), " ")


def uncovered(frequent: DataFrame, percent: int = COVERED_PERCENT) -> DataFrame:
    """Phrases of two words or more that no longer one makes up mostly.

    Looking one word to the left and right is enough: what a still longer phrase covers, the one between covers too.
    """
    size = F.col("size")
    extended = frequent.where(size > 2).select(
        "lang", F.explode(F.array(words_between(F.lit(1), size - 1), words_between(F.lit(2), size - 1))).alias("phrase"), F.col("a").alias("longer"))
    extended = extended.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    exact = F.col("longer").cast("decimal(20,0)") * 100 >= F.col("a").cast("decimal(20,0)") * percent
    return frequent.where(size > 1).join(extended, ["lang", "phrase"], "left").where(F.col("longer").isNull() | ~exact).drop("longer")


def cohesion(phrases: DataFrame, frequent: DataFrame) -> DataFrame:
    """``phrases`` with ``score``, ``l`` and ``r`` of the cut where they hold together least; equal scores take the first cut."""
    size = F.col("size")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
    cuts = cuts.withColumn("left", words_between(F.lit(1), F.col("k"))).withColumn("right", words_between(F.col("k") + 1, size - F.col("k")))
    parts = frequent.select("lang", "phrase", "a")
    cuts = (cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l")), ["lang", "left"])
            .join(parts.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r")), ["lang", "right"]))
    score = F.expr(f"cast(a as decimal(20,0)) * {SCORE_SCALE} div (l + r)")
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    return weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def collocations(documents: DataFrame, text: str = "text", language: str = "lang", min_count: int = MIN_COUNT,
                 reported: int = REPORTED) -> DataFrame:
    """The ``reported`` most cohesive phrases of two to four words of each language.

    Columns: ``lang``, ``rank`` from 1, ``phrase``, its count ``a``, those of its
    two parts ``l`` and ``r``, all words ``n`` of the language, and ``score``: a
    million times the phrase's share of its parts' mean count.  Letters A to Z
    count as small ones, and phrases end at punctuation and line breaks.  A null
    text is empty, a null language is ``und``, repeated rows count each time, and
    a table without words gives no rows.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    texts = documents.select(F.coalesce(F.col(language), F.lit(NO_LANGUAGE)).alias("lang"), F.col(text).alias("text"))
    enough = F.col("a") >= min_count
    words = count_phrases(texts, range(1, 2)).checkpoint()
    total = words.agg(F.coalesce(F.sum("a"), F.lit(0))).first()[0]
    single = words.where(enough).select(F.shiftrightunsigned(F.xxhash64(F.concat_ws(" ", "lang", "phrase")), int(KEY_SHIFT)).alias("key"))
    pairs = frequent_keys(texts, single, range(2, 3), min_count, total).checkpoint()
    keys = pairs.union(frequent_keys(texts, pairs, range(3, MAX_WORDS + 1), min_count, total))
    frequent = words.where(enough).union(count_phrases(texts, range(2, MAX_WORDS + 1), keys).where(enough)).checkpoint()
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = cohesion(uncovered(frequent), frequent).withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= reported)
    totals = words.groupBy("lang").agg(F.sum("a").alias("n"))
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The most cohesive phrases of each language among all documents."""
    return collocations(spark.read.parquet(f"{sf_dir}/documents.parquet"))
