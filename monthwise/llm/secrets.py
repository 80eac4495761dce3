"""Credentials in texts, told apart by how many owners share them.

Known patterns find credentials as such.  Other long tokens of letters and digits
are told apart by who has them: an example that is copied everywhere is harmless,
while a token of one or few owners may be live.  A mirrored text does not make a
token common, so owners are counted over different texts for that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from monthwise.session import ensure_checkpoint_dir

# Kind, pattern, group that holds the secret, and its least length; in the order of reports.
KINDS = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"(?<![0-9a-f])[0-9a-f]{24,}", 0, 24),
    # Upper and lower case, and three changes between letters and digits: names of files, slugs and UUIDs have fewer.
    ("owned", r"(?<![A-Za-z0-9_-])(?=[a-z0-9_-]*[A-Z])(?=[A-Z0-9_-]*[a-z])"
              r"(?=(?:[A-Za-z0-9_-]*?(?:[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z]))){3})[A-Za-z0-9_-]{20,}", 0, 20),
)
KNOWN = len(KINDS) - 1
# A token that more owners have, in different texts, is taken for a widely copied example.
FEW_OWNERS = 5


def _matches(text, pattern: str, group: int):
    """Lengths of the text between matches, and each match with its secret; null without a match."""
    between = F.transform(F.split(text, pattern, -1), F.char_length)
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    secret = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    zipped = F.arrays_zip(F.slice(between, 1, F.size(whole)).alias("gap"), F.transform(whole, F.char_length).alias("size"),
                          secret.alias("secret"))
    return F.when(text.rlike(pattern), zipped)


def secret_spans(documents: DataFrame, key: str = "doc_id", text: str = "text", owner: str = "source") -> DataFrame:
    """One row per document: ``key``, and its spans in order, in ``found`` and ``examples``.

    A span has ``start`` and ``end`` (code points, end exclusive), ``kind`` (its
    place in ``KINDS``), and in how many documents (``copies``) and with how many
    ``owners`` its secret occurs.  Spans of the kind ``owned`` overlap no other
    kind.  Those that are widely copied are in ``examples``, all other spans in
    ``found``.  Null and empty texts have no spans; unknown owners count as one
    together.  Repeated rows are reported each on its own.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    body = F.coalesce(F.col(text), F.lit(""))
    matches = F.array(*[F.coalesce(_matches(body, pattern, group), F.array().cast("array<struct<gap:int,size:int,secret:string>>"))
                        for _, pattern, group, _ in KINDS])
    rows = documents.select(F.col(key).alias("key"), F.col(owner).alias("owner"), F.xxhash64(body).alias("content"),
                            matches.alias("matches")).checkpoint()
    rows = rows.withColumn("row", F.monotonically_increasing_id())

    by_kind = rows.select("row", "owner", "content", F.posexplode("matches").alias("kind", "of_kind"))
    each = by_kind.select("row", "owner", "content", "kind", F.posexplode("of_kind").alias("place", "match"))
    so_far = Window.partitionBy("row", "kind").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.col("match.gap") + F.col("match.size")).over(so_far)
    least = F.element_at(F.array(*[F.lit(size) for *_, size in KINDS]), F.col("kind") + 1)
    spans = each.select("row", "owner", "content", "kind", end.alias("end"), (end - F.col("match.size")).alias("start"),
                        F.sha2("match.secret", 256).alias("secret"), (F.char_length("match.secret") >= least).alias("long_enough"))
    around = Window.partitionBy("row").orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    covered = F.max(F.when((F.col("kind") < KNOWN) & F.col("long_enough"), F.col("end"))).over(around)
    spans = spans.withColumn("covered", F.coalesce(covered > F.col("start"), F.lit(False))).where("long_enough")
    spans = spans.where((F.col("kind") < KNOWN) | ~F.col("covered"))

    by_owner = spans.groupBy("secret", "row", "owner").agg(F.lit(1).alias("one")).groupBy("secret", "owner").agg(F.count("*").alias("n"))
    shared = by_owner.groupBy("secret").agg(F.sum("n").alias("copies"), F.count("*").alias("owners"))
    # All copies of a text count for one of its owners.
    by_text = spans.where(F.col("kind") == KNOWN).groupBy("secret", "content").agg(F.min("owner").alias("owner"))
    common = by_text.groupBy("secret", "owner").agg(F.lit(1).alias("one")).groupBy("secret").agg(F.count("*").alias("n")).where(F.col("n") > FEW_OWNERS)
    told = spans.join(shared, "secret").join(common.select("secret", F.lit(True).alias("common")), "secret", "left")
    span, copied = F.struct("start", "kind", "end", "copies", "owners"), (F.col("kind") == KNOWN) & F.col("common").isNotNull()
    found = told.groupBy("row").agg(F.sort_array(F.collect_list(F.when(~copied, span))).alias("found"),
                                    F.sort_array(F.collect_list(F.when(copied, span))).alias("examples"))
    none = F.array().cast("array<struct<start:bigint,kind:int,end:bigint,copies:bigint,owners:bigint>>")
    return rows.select("key", "row").join(found, "row", "left").select(
        F.col("key").alias(key), F.coalesce("found", none).alias("found"), F.coalesce("examples", none).alias("examples"))


def _count(kind: int):
    return F.size(F.filter("found", lambda x: x.kind == kind)).cast("long").alias(f"n_{KINDS[kind][0]}")


def _listed(spans):
    names = F.array(*[F.lit(kind) for kind, *_ in KINDS])
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.element_at(names, x.kind + 1), x.start, x.end)), ",")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials in every document: counts by kind, all spans, how many belong to a single owner, and widely copied examples.

    ``frequencies`` lists every token that no known pattern explains, examples
    too, as start, end, and the documents and owners that have it.
    """
    found = secret_spans(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    counts = [_count(kind) for kind in range(len(KINDS))]
    single = F.size(F.filter("found", lambda x: x.owners == 1)).cast("long").alias("n_single_owner")
    base = F.filter("found", lambda x: x.kind < KNOWN)
    tokens = F.array_sort(F.concat(F.filter("found", lambda x: x.kind == KNOWN), F.col("examples")))
    frequencies = F.array_join(F.transform(tokens, lambda x: F.concat_ws(":", x.start, x.end, x.copies, x.owners)), ",")
    return found.select("doc_id", *counts[:KNOWN], F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"),
                        counts[KNOWN], single, F.size("examples").cast("long").alias("n_examples"), frequencies.alias("frequencies"))
