"""Document quality as a score learned from preferences.

Every pair of a document marked good and one marked bad is a preference.  A
Bradley-Terry model gives each document a score that is linear in simple shape
features of its text, such that the logistic loss on score differences is least.
Documents below a quantile of the scores are rejected.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from monthwise.llm.text import slices

# Scores are told apart in so many steps when all good documents are compared with all bad ones.
SCORE_STEPS = 4000
# The score that documents must reach to be kept.
ACCEPTED_SCORE = 0.3

LOWER, UPPER, DIGIT, SPACE, STOP, MARK, OTHER = range(7)
BYTE_CLASS = np.full(256, MARK, np.uint8)
BYTE_CLASS[128:] = OTHER
for _kind, _bytes in ((LOWER, b"abcdefghijklmnopqrstuvwxyz"), (UPPER, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
                      (DIGIT, b"0123456789"), (SPACE, b" \t\r\n"), (STOP, b".,;:'\"?-()")):
    BYTE_CLASS[np.frombuffer(_bytes, np.uint8)] = _kind


def shape(text: str | None) -> list[float]:
    """Features of one whole text, each bounded or logarithmic; all are defined for an empty one."""
    text = text or ""
    share = np.bincount(BYTE_CLASS[np.frombuffer(text.encode(errors="replace"), np.uint8)], minlength=7) / max(len(text), 1)
    words = text.split()
    lines = text.split("\n")
    count = Counter(words)
    n = max(len(words), 1)
    most = count.most_common(1)[0][1] if count else 0
    variety = math.log(len(count) + 1) / math.log(n + 1)
    return [*np.log(share[[UPPER, DIGIT, SPACE, STOP, MARK]] + 0.002), share[UPPER], share[MARK], variety,
            variety ** 4, math.log(most / n + 0.002) if n > 20 else math.log(0.05), len(set(lines)) / len(lines),
            math.log(len(text) / n + 1), math.log(len(text) + 1)]


@dataclass(frozen=True)
class Ranking:
    """Weights on standardised features, and the raw score at which documents are accepted."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    cut: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1, with the cut at ``ACCEPTED_SCORE``."""
        raw = np.clip((features - self.centre) / self.spread, -8, 8) @ self.weights - self.cut
        return 1 / (1 + np.exp(-np.clip(raw + math.log(ACCEPTED_SCORE / (1 - ACCEPTED_SCORE)), -30, 30)))


def with_shape(rows: DataFrame, text: str = "text") -> DataFrame:
    """Add the column ``shape``; the text itself is left out."""
    others = [c for c in rows.columns if c != text]
    schema = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in others)

    def measure(batches):
        for batch in slices(batches):
            found = pa.array([shape(x) for x in batch.column(len(others)).to_pylist()], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], found], [*others, "shape"])

    return rows.select(*others, text).mapInArrow(measure, ", ".join(filter(None, [schema, "shape array<double>"])))


def summed(shapes: DataFrame, measure: Callable[[np.ndarray, np.ndarray], np.ndarray], size: tuple[int, ...]) -> np.ndarray:
    """The sum of ``measure`` (an array of ``size``, from features and marks) over all rows; only the sum reaches the driver."""

    def run(batches):
        total = np.zeros(size)
        for batch in batches:
            if batch.num_rows:
                features = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1)
                total += measure(features, batch.column(0).to_numpy(zero_copy_only=False).astype(int)).reshape(size)
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total.ravel()[cells])], ["cell", "value"])

    rows = shapes.select("good", "shape").mapInArrow(run, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
    total = np.zeros(size)
    total.flat[rows["cell"].to_numpy(int)] = rows["value"]
    return total


def fit_weights(shapes: DataFrame, standard: Callable[[np.ndarray], np.ndarray], width: int, penalty: float) -> np.ndarray:
    """Weights with the least logistic loss over all pairs of a good and a bad row, by Newton steps.

    The loss of a pair depends on its two scores alone.  Rows are therefore
    summed by narrow steps of score, and every step of good rows meets every
    step of bad ones, at the mean scores of their rows.
    """
    weights = np.zeros(width)
    for _ in range(25):
        reach = 8 * np.abs(weights).sum() + 1e-9

        def level(x: np.ndarray) -> np.ndarray:
            return np.clip((x @ weights / reach + 1) * SCORE_STEPS / 2, 0, SCORE_STEPS - 1).astype(int)

        def by_level(features: np.ndarray, good: np.ndarray) -> np.ndarray:
            x = standard(features)
            at = level(x) + SCORE_STEPS * good
            return np.array([np.bincount(at, column, 2 * SCORE_STEPS) for column in (np.ones(len(x)), *x.T)])

        count, *sums = summed(shapes, by_level, (width + 1, 2, SCORE_STEPS))
        bad, good = (np.flatnonzero(n) for n in count)
        n_bad, n_good = count[0, bad], count[1, good]
        x_bad, x_good = np.array(sums)[:, 0, bad], np.array(sums)[:, 1, good]
        doubt = 1 / (1 + np.exp(np.clip((weights @ x_good / n_good)[:, None] - weights @ x_bad / n_bad, -30, 30)))
        bend = doubt * (1 - doubt)
        share = np.zeros((2, SCORE_STEPS))
        share[0, bad], share[1, good] = n_good @ bend, bend @ n_bad

        def squares(features: np.ndarray, good: np.ndarray) -> np.ndarray:
            x = standard(features)
            return (x * share[good, level(x)][:, None]).T @ x

        pairs, mixed = n_good.sum() * n_bad.sum(), x_good @ bend @ x_bad.T
        slope = (x_good @ (doubt @ n_bad) - x_bad @ (n_good @ doubt)) / pairs - penalty * weights
        curve = (summed(shapes, squares, (width, width)) - mixed - mixed.T) / pairs + penalty * np.eye(width)
        step = np.linalg.solve(curve, slope)
        weights = weights + step * min(1, 4 / np.abs(step).max())
        if np.abs(step).max() < 1e-3:
            break
    return weights


def value_at(scores: DataFrame, rank: int) -> float:
    """The ``raw`` score that ``rank`` rows come before in sorted order, found in ever narrower ranges."""
    low, high = scores.agg(F.min("raw"), F.max("raw")).first()
    while low < high:
        part = F.floor((F.col("raw") - low) / (high - low) * 1000).alias("part")
        parts = scores.where(F.col("raw").between(low, high)).groupBy(part).agg(
            F.count("*").alias("n"), F.min("raw").alias("low"), F.max("raw").alias("high")).orderBy("part").collect()
        for row in parts:
            if rank < row["n"]:
                break
            rank -= row["n"]
        low, high = row["low"], row["high"]
    return low


def quantile(scores: DataFrame, share: float, total: int) -> float:
    """The exact quantile of ``total`` scores, between its two neighbours in proportion."""
    rank, part = divmod(share * (total - 1), 1)
    low = value_at(scores, int(rank))
    return low + part * (value_at(scores, min(int(rank) + 1, total - 1)) - low)


def learn_ranking(labelled: DataFrame, text: str = "text", good: str = "quality") -> Ranking:
    """Fit a ranking on all texts marked 1 (good) or 0 (bad); rows without a mark are left out."""
    return fit_ranking(with_shape(labelled.select(F.col(good).alias("quality"), F.col(text).alias("text")).where("quality is not null")))


def fit_ranking(labelled: DataFrame, penalty: float = 1e-3, rejected: float | None = None) -> Ranking:
    """Fit a ranking on all rows of ``shape`` and ``quality``.

    ``rejected`` is the quantile of these rows' scores below which documents are
    rejected; by default the share of bad ones.  Without both good and bad
    documents there is no preference, and every score passes.
    """
    width = len(shape(""))
    shapes = labelled.select((F.col("quality") == 1).alias("good"), "shape").persist()
    n, n_good, *sums = summed(shapes, lambda x, good: np.array([len(x), good.sum(), *x.sum(axis=0)]), (width + 2,))
    if not 0 < n_good < n:
        shapes.unpersist()
        return Ranking(np.zeros(width), np.ones(width), np.zeros(width), 0.0)
    centre = np.array(sums) / n
    spread = np.sqrt(summed(shapes, lambda x, good: ((x - centre) ** 2).sum(axis=0), (width,)) / n) + 1e-9

    def standard(features: np.ndarray) -> np.ndarray:
        return np.clip((features - centre) / spread, -8, 8)

    def measure(batches):
        for batch in batches:
            features = batch.column(0).flatten().to_numpy().reshape(batch.num_rows, width)
            yield pa.RecordBatch.from_arrays([pa.array(standard(features) @ weights)], ["raw"])

    weights = fit_weights(shapes, standard, width, penalty)
    scores = shapes.select("shape").mapInArrow(measure, "raw double").persist()
    cut = quantile(scores, 1 - n_good / n if rejected is None else rejected, int(n))
    scores.unpersist()
    shapes.unpersist()
    return Ranking(centre, spread, weights, cut)


def score(documents: DataFrame, ranking: Ranking, text: str = "text") -> DataFrame:
    """Every row of ``documents`` without its text, with ``quality_score`` (0 to 1); null texts count as empty."""
    others = [c for c in documents.columns if c != text]
    schema = ", ".join(f"`{c}` {documents.schema[c].dataType.simpleString()}" for c in others)

    def measure(batches):
        for batch in slices(batches):
            features = np.array([shape(x) for x in batch.column(len(others)).to_pylist()], float)
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(ranking.scores(features))],
                                                 [*others, "quality_score"])

    return documents.select(*others, text).mapInArrow(measure, ", ".join(filter(None, [schema, "quality_score double"])))


def labelled_documents(spark: SparkSession, documents: DataFrame, sf_dir: str) -> DataFrame:
    """Shapes and marks of documents that carry a quality mark, except the fifth that is held out to measure accuracy.

    Texts are measured where they are read, as they are much larger than their shapes.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "quality").dropna()
    return with_shape(documents.select("doc_id", "text").where(~held_out())).join(labels, "doc_id")


def held_out():
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document and whether it is good enough to keep."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    ranking = fit_ranking(labelled_documents(spark, documents, sf_dir))
    scored = score(documents, ranking)
    return scored.select("doc_id", held_out().alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= ACCEPTED_SCORE).cast("int").alias("predicted"))
