"""Documents whose word shingles overlap: a Jaccard similarity join.

Signatures of minimum hashes form a forest: in each tree, documents with equal
leading hashes share a branch.  Matched prefixes start long and are shortened
until pairs at the threshold meet in some tree with the target recall.  Branches
only propose groups; the shingle sets of each group are then compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from monthwise.llm.components import connected_components
from monthwise.llm.text import GOLDEN, mix, shingle_hashes, signed, slices, word_hashes
from monthwise.session import ensure_checkpoint_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TREES = 24
DEEPEST_PREFIX = 16
RECALL = 0.999
# Members of a group that are compared in one task; larger groups are compared piece by piece.
PIECE = 1000


def prefix_length(similarity: float, trees: int = TREES, recall: float = RECALL) -> int:
    """The longest prefix at which pairs of this similarity share a branch of some tree with the target recall."""
    length = DEEPEST_PREFIX
    while length > 1 and 1 - (1 - similarity ** length) ** trees < recall:
        length -= 1
    return length


def branches(shingles: np.ndarray, starts: np.ndarray, trees: int, length: int) -> np.ndarray:
    """For each text with shingles, one hash per tree of its first ``length`` minimum hashes."""
    seeds = mix(np.arange(1, trees * length + 1, dtype=np.uint64) * GOLDEN)
    found = np.zeros((trees, len(starts)), np.uint64)
    for k, seed in enumerate(seeds):
        least = np.minimum.reduceat((shingles ^ seed) * (seed | np.uint64(1)), starts)
        found[k // length] = mix(found[k // length] * GOLDEN + least)
    return found.T


def signatures(documents: DataFrame, trees: int, length: int) -> DataFrame:
    """Per document its id, two hashes of its set of shingles, and its branch in each tree (none without words)."""

    def sign(batches):
        for batch in slices(batches):
            shingles, starts = shingle_hashes(*word_hashes(batch.column(1)), SHINGLE_WORDS)
            full = np.diff(starts) > 0
            keys = branches(shingles, starts[:-1][full], trees, length) if full.any() else np.zeros(0, np.uint64)
            sets = [np.unique(shingles[a:b]) for a, b in zip(starts, starts[1:])]
            sums = np.array([[mix(x).sum(), mix(x ^ GOLDEN).sum()] for x in sets], np.uint64).reshape(-1, 2)
            ends = np.concatenate([[0], np.cumsum(full * trees)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), signed(keys.ravel()))
            none = pa.array(~full)
            set_a, set_b = (pc.if_else(none, None, signed(sums[:, k].copy())) for k in (0, 1))
            yield pa.RecordBatch.from_arrays([batch.column(0), set_a, set_b, lists], ["id", "set_a", "set_b", "keys"])

    return documents.mapInArrow(sign, "id long, set_a long, set_b long, keys array<long>")


def linked(sets: list[np.ndarray], sides: np.ndarray, similarity: float) -> np.ndarray:
    """Which texts are at least this similar, as a square of booleans.

    ``sides`` gives each text's piece: with two pieces only pairs across them count.
    """
    sizes = np.array([len(x) for x in sets], float)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes.astype(int))
    shared = count[column] > 1
    row, column = row[shared], (np.cumsum(count > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for left in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        low, high = np.searchsorted(column, [left, left + width])
        held = np.zeros((len(sets), width), np.float32)
        held[row[low:high], column[low:high] - left] = 1
        common += held @ held.T
    union = sizes[:, None] + sizes[None, :] - common
    close = common >= similarity * union - 1e-6
    np.fill_diagonal(close, False)
    if sides.min() != sides.max():
        close &= sides[:, None] != sides[None, :]
    return close


def roots(close: np.ndarray) -> np.ndarray:
    """For each node of a symmetric square of links, the first node that links lead to."""
    label = np.arange(len(close))
    left = np.ones(len(close), bool)
    for k in range(len(close)):
        if left[k]:
            new = np.zeros(len(close), bool)
            new[k] = True
            while new.any():
                label[new] = k
                left &= ~new
                new = close[new].any(axis=0) & left
    return label


def in_pieces(groups: DataFrame, size: str, node: str, piece: int = PIECE) -> DataFrame:
    """Deal the members of large groups to pairs of pieces, so that any two members meet in one task.

    Adds ``side`` (the member's own piece), ``low`` and ``high`` (the pair of pieces).
    """
    pieces = F.ceil(F.col(size) / piece).cast("int")
    dealt = groups.withColumn("side", F.pmod(F.xxhash64(node), pieces).cast("int"))
    other = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), pieces - 1)))
    return other.withColumns({"low": F.least("side", "other"), "high": F.greatest("side", "other")}).drop("other")


def overlapping_documents(documents: DataFrame, key: str = "doc_id", text: str = "text",
                          similarity: float = SIMILARITY, trees: int = TREES, recall: float = RECALL) -> DataFrame:
    """One row per document: ``key``, ``class_id`` and ``n_links``.

    Documents are linked when the Jaccard similarity of their sets of five-word
    shingles reaches ``similarity``; a text of fewer words is one shingle.
    ``n_links`` counts the other documents linked directly, and ``class_id`` is
    the smallest id that links reach, itself included.  Texts that are null or
    without words link with nothing.  A repeated row counts as one more copy,
    and rows without an id keep a null class.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    length = prefix_length(similarity, trees, recall)
    texts = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    signed_rows = signatures(texts, trees, length).checkpoint()
    same = signed_rows.where("id is not null and set_a is not null").groupBy("set_a", "set_b").agg(F.min(F.struct("id", "keys")).alias("first"), F.count("*").alias("copies"))
    same = same.select("set_a", "set_b", F.col("first.id").alias("node"), "copies", "first.keys").checkpoint()

    keyed = same.select("node", F.posexplode("keys").alias("tree", "branch"))
    meeting = keyed.groupBy("tree", "branch").agg(F.min("node").alias("least"), F.count("*").alias("n")).where("n > 1")
    near = connected_components(keyed.join(meeting, ["tree", "branch"]).select("node", "least"))
    sizes = near.groupBy("component").agg(F.count("*").alias("size"))
    groups = near.join(sizes, "component").join(same.select("node", "copies"), "node")

    def shingle_sets(batches):
        for batch in slices(batches):
            shingles, starts = shingle_hashes(*word_hashes(batch.column(batch.num_columns - 1)), SHINGLE_WORDS)
            sets = [np.unique(shingles[a:b]) for a, b in zip(starts, starts[1:])]
            flat = np.concatenate([*sets, np.zeros(0, np.uint64)])
            ends = np.concatenate([[0], np.cumsum([len(x) for x in sets])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.ListArray.from_arrays(pa.array(ends), signed(flat))],
                                             [*batch.schema.names[:-1], "shingles"])

    members = (texts.withColumnRenamed("id", "node").join(groups, "node").dropDuplicates(["node"])
               .select("node", "component", "copies", "size", "text"))
    members = members.mapInArrow(shingle_sets, "node long, component long, copies long, size long, shingles array<long>")

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        node, copies, side = (group[c].to_numpy() for c in ("node", "copies", "side"))
        lists = group["shingles"].combine_chunks()
        flat, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
        alone = group["low"][0].as_py() != group["high"][0].as_py()
        order = np.argsort(node)
        close = linked([flat[ends[i]:ends[i + 1]] for i in order], side[order] if alone else np.zeros(len(node), int), similarity)
        return pa.table({"node": node[order], "n_links": close @ copies[order], "root": node[order][roots(close)]})

    compared = (in_pieces(members, "size", "node").groupBy("component", "low", "high")
                .applyInArrow(compare, "node long, n_links long, root long").checkpoint())
    classes = connected_components(compared.select("node", "root"))
    links = compared.groupBy("node").agg(F.sum("n_links").alias("links"))
    of_class = (same.select("set_a", "set_b", "node", "copies").join(links, "node", "left").join(classes, "node", "left")
                .select("set_a", "set_b", F.coalesce("component", "node").alias("class_id"),
                        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    found = signed_rows.select("id", "set_a", "set_b").join(of_class, ["set_a", "set_b"], "left")
    return found.select(F.col("id").alias(key), F.when(F.col("id").isNotNull(), F.coalesce("class_id", "id")).alias("class_id"),
                        F.coalesce("n_links", F.lit(0)).alias("n_links"))


def document_overlaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The class of near copies of every document and how many others it is linked with."""
    return overlapping_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
