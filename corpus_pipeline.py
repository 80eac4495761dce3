"""From raw documents to token sequences for training, in five stages.

Each stage takes the documents that the one before kept, is written as Parquet
and read again.  All but the last return documents in their original columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from monthwise.llm import decontamination, mixing, overlap, quality, sequences
from monthwise.session import new_work_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of sufficient quality; the score is learned from the marked ones among them."""
    ranking = quality.fit_ranking(quality.labelled_documents(spark, docs, sf_dir))
    scored = quality.score(docs.select(F.struct("*").alias("document"), "text"), ranking)
    return scored.where(F.col("quality_score") >= quality.ACCEPTED_SCORE).select("document.*")


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    classes = overlap.overlapping_documents(docs)
    copies = classes.where("doc_id != class_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = decontamination.leaked_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document at least once, and those of small languages more often."""
    more = mixing.mixing_rates(docs, docs).where("copies > 1").select("doc_id", "copies")
    times = F.sequence(F.lit(1), F.coalesce("copies", F.lit(1)))
    return docs.select("doc_id", F.struct("*").alias("document")).join(more, "doc_id", "left").select("document", F.explode(times)).select("document.*")


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token sequences and list the documents that the files hold."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], sequences.VOCABULARY)
    return sequences.read_documents(sequences.write_sequences(docs, new_work_dir(spark, "corpus"), tokenizer))


STAGES = [
    ("quality", keep_good),
    ("near copies", keep_first_copies),
    ("benchmark leaks", drop_leaks),
    ("mixing", mix_languages),
    ("token sequences", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the list of packed documents."""
    folder = new_work_dir(spark, "corpus-stages")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
