"""How often to use each document so that a corpus meets target weights of its domains.

A document may belong to several domains in part.  A word model learned from
labelled documents gives its share of each, and a rate per document is fitted by
projected gradient steps, so that the expected tokens of every domain come as
close as possible to their targets.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from monthwise.llm.text import even_sample
from monthwise.session import ensure_checkpoint_dir

# Labelled documents that the word model is learned from, about, and the words it keeps: over all domains, and of each.
TRAINING_DOCUMENTS = 20_000
VOCABULARY = 2000
DOMAIN_VOCABULARY = 500
# Words end at spaces, and after each character of scripts that are written without them (kana, Han, Thai to Myanmar, Khmer).
WORD_END = r" |(?<=[\u3040-\u30ff\u3400-\u9fff\u0e00-\u109f\u1780-\u17ff])"
# Words of a text are not independent: all together count as evidence of this many.
EVIDENCE_WORDS = 20
# Targets lie between the domains' own shares (1) and equal shares (0).
EVENNESS = 0.7
STEPS = 60
# Steps end when domain tokens move by less than this share of all tokens.
TOLERANCE = 1e-3


def most_frequent(counts: DataFrame, number: int, by: str) -> DataFrame:
    """The ``number`` words of highest ``n`` for each value of ``by``, ties in order of ``word``.

    The numbers of words per power of two tell which words can be among them, so
    only about that many are sorted, however many there are.
    """
    level = F.floor(F.log2("n"))
    higher = Window.partitionBy(by).orderBy(F.desc("level"))
    levels = counts.groupBy(by, level.alias("level")).agg(F.count("*").alias("words"))
    needed = levels.withColumn("above", F.sum("words").over(higher) - F.col("words")).where(F.col("above") < number)
    near = counts.join(needed.groupBy(by).agg(F.min("level").alias("least")), by).where(level >= F.col("least"))
    return near.withColumn("rank", F.row_number().over(Window.partitionBy(by).orderBy(F.desc("n"), "word"))).where(F.col("rank") <= number)


def learn_words(labelled: DataFrame, text: str = "text", domain: str = "lang", max_documents: int = TRAINING_DOCUMENTS,
                vocabulary: int = VOCABULARY, domain_vocabulary: int = DOMAIN_VOCABULARY) -> tuple[list[str], DataFrame]:
    """Domain names, and a table of frequent words with their log likelihood in each domain.

    Uses all labelled rows up to ``max_documents``, else an even sample of about
    that many, drawn by text hash.  The table holds the ``vocabulary`` most
    frequent words of all domains and the ``domain_vocabulary`` most frequent of
    each, so that small domains have words of their own.
    """
    rows = labelled.select(F.col(domain).cast("string").alias("domain"), F.col(text).alias("text")).dropna()
    rows = even_sample(rows, max_documents)
    counts = rows.select("domain", F.explode(F.split("text", WORD_END)).alias("word")).groupBy("domain", "word").agg(F.count("*").alias("n")).checkpoint()
    sizes = {row["domain"]: row["n"] for row in counts.groupBy("domain").agg(F.sum("n").alias("n")).collect()}
    names = sorted(sizes)
    likely = [F.log((F.coalesce(F.sum(F.when(F.col("domain") == name, F.col("n"))), F.lit(0)) + 0.5) / (sizes[name] + 0.5 * vocabulary))
              for name in names]
    words = counts.groupBy("word").agg(F.sum("n").alias("n"), F.array(*(likely or [F.lit(0.0)])).alias("likely")).checkpoint()
    kept = most_frequent(words.withColumn("all", F.lit(True)), vocabulary, "all").select("word").union(
        most_frequent(counts, domain_vocabulary, "domain").select("word")).distinct()
    return names, words.join(kept, "word").select("word", "likely").checkpoint()


def domain_shares(documents: DataFrame, names: list[str], words: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``tokens`` (words) and ``shares`` (an array in the order of ``names``) of every document.

    Rows with equal keys are one document.  A text without known words, also a
    null or empty one, has equal shares.
    """
    rows = documents.select(F.col(key).alias("key"), F.explode_outer(F.split(text, WORD_END)).alias("word"))
    known = rows.join(F.broadcast(words), "word", "left")
    sums = [F.coalesce(F.sum(F.col("likely")[k]), F.lit(0.0)).alias(f"sum_{k}") for k in range(len(names))]
    scored = known.groupBy("key").agg(F.count(F.when(F.col("word") != "", 1)).alias("tokens"), F.count("likely").alias("n"), *sums)
    evidence = F.array(*[F.col(f"sum_{k}") * F.least(F.lit(1.0), EVIDENCE_WORDS / F.greatest("n", F.lit(1))) for k in range(len(names))])
    scored = scored.select(F.col("key").alias(key), "tokens", evidence.alias("evidence"))
    odds = scored.withColumn("odds", F.transform("evidence", lambda x: F.exp(x - F.array_max("evidence"))))
    total = F.aggregate("odds", F.lit(0.0), lambda a, x: a + x)
    return odds.withColumn("total", total).select(key, "tokens", F.transform("odds", lambda x: x / F.col("total")).alias("shares"))


def fit_rates(shares: DataFrame, names: list[str], weights: dict[str, float] | None = None, least: float = 0.0) -> DataFrame:
    """Add ``rate``, how often to use each document, at least ``least`` times, and ``off_target``.

    Minimises the squared distance between expected domain tokens and their
    targets, relative to each domain's size.  ``weights`` gives the targets; by
    default they lie between the domains' own shares and equal ones.  The targets
    add up to what lets every domain keep its tokens ``least`` times, or to the
    present total if that is more.  A domain without tokens is left out.
    ``off_target``, equal in all rows, is the share of all tokens by which the
    domain furthest from its target still misses it.

    Each step needs one number per domain from all documents, and a document's
    rate follows from those numbers alone, so nothing but them is stored between steps.
    """
    held = [F.sum(F.col("tokens") * F.col("shares")[k]) for k in range(len(names))]
    own = [x or 0.0 for x in shares.agg(*held).first()] if names else []
    total = sum(own)
    if not total:
        return shares.withColumns({"rate": F.lit(max(1.0, least)), "off_target": F.lit(0.0)})
    weights = weights or {name: (x / total) ** EVENNESS for name, x in zip(names, own)}
    wanted = [weights.get(name, 0.0) if x else 0.0 for name, x in zip(names, own)]
    wanted = [x / sum(wanted) for x in wanted]
    scale = max([total, *(least * x / w for x, w in zip(own, wanted) if w)])
    pulls: list[list[float]] = []
    before = None

    def rate():
        steps = F.array(*[F.array(*map(F.lit, pull)) for pull in pulls]) if pulls else F.array().cast("array<array<double>>")
        return F.aggregate(steps, F.lit(max(1.0, least)), lambda r, pull: F.greatest(
            F.lit(float(least)), r - sum(pull[k] * F.col("shares")[k] for k in range(len(names)))))

    for step in range(STEPS + 1):
        rated = shares.withColumn("rate", rate())
        now = rated.agg(*[F.sum(F.col("tokens") * F.col("rate") * F.col("shares")[k]) for k in range(len(names))]).first()
        if step == STEPS or before and math.dist(now, before) < TOLERANCE * scale:
            break
        before = now
        pulls.append([(x - scale * w) / o if o else 0.0 for x, w, o in zip(now, wanted, own)])
    missed = max(abs(x / scale - w) for x, w in zip(now, wanted))
    return shares.withColumns({"rate": rate(), "off_target": F.lit(missed)})


def mixing_rates(documents: DataFrame, labelled: DataFrame, weights: dict[str, float] | None = None, least: float = 1.0) -> DataFrame:
    """``doc_id``, ``tokens``, ``domains`` (name to share), ``rate``, ``copies`` and ``off_target`` of every document.

    ``copies`` is the rate, rounded up or down by a hash of the id such that its
    expected value is the rate.  With the default ``least`` no document is lost.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    names, words = learn_words(labelled)
    rated = fit_rates(domain_shares(documents, names, words).checkpoint(), names, weights, least)
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
    domains = F.map_from_arrays(F.array(*map(F.lit, names)).cast("array<string>"), F.slice("shares", 1, len(names)))
    return rated.select("doc_id", "tokens", domains.alias("domains"), "rate", F.floor(F.col("rate") + chance).cast("int").alias("copies"), "off_target")


def document_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rates that bring the languages of all documents closer to each other."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    return mixing_rates(documents, documents)
