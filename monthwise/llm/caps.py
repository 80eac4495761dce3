"""Near copies among embeddings, found through spherical caps.

A filter is a direction; vectors that point close enough to it are in its cap.
Directions are products of a few small random codebooks, each for a part of the
dimensions, so all caps that hold a vector are listed without trying every
direction.  Vectors that share a cap are compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from monthwise.llm.components import connected_components
from monthwise.llm.overlap import in_pieces, roots
from monthwise.session import ensure_checkpoint_dir

SIMILARITY = 0.98
PARTS = 2
WORDS_PER_PART = 256
# A cap holds the vectors that reach at least this far along its direction, as a share of their best direction.
REACH = 0.85
ROWS_PER_TASK = 20_000
CHUNK = 256


def codebooks(width: int, parts: int = PARTS, words: int = WORDS_PER_PART) -> list[np.ndarray]:
    """One random codebook per part of the dimensions, its words of such length that whole directions have length one."""
    draw = np.random.default_rng(11)
    books = [draw.standard_normal((words, len(x))) for x in np.array_split(np.arange(width), parts)]
    return [b / np.maximum(np.linalg.norm(b, axis=1, keepdims=True), 1e-12) * np.sqrt(b.shape[1] / width) for b in books]


def list_caps(vectors: np.ndarray, books: list[np.ndarray], reach: float = REACH) -> tuple[np.ndarray, np.ndarray]:
    """All caps that hold the given vectors, as pairs of a vector's number and a cap's.

    A vector's height in a cap counts relative to its best direction, so every
    vector is in at least one cap and near copies are in much the same.  Partial directions are dropped once even the best remaining parts cannot reach the height.
    """
    cuts = np.cumsum([b.shape[1] for b in books])[:-1]
    along = [part @ book.T for part, book in zip(np.split(vectors, cuts, axis=1), books)]
    ahead = np.cumsum([np.zeros(len(vectors)), *[a.max(axis=1) for a in along[:0:-1]]], axis=0)[::-1]
    height = reach * sum(a.max(axis=1) for a in along)
    vector, cap, reached = np.arange(len(vectors)), np.zeros(len(vectors), np.int64), np.zeros(len(vectors))
    for values, rest in zip(along, ahead):
        total = reached[:, None] + values[vector]
        row, word = np.nonzero(total + rest[vector][:, None] >= height[vector][:, None])
        vector, cap, reached = vector[row], cap[row] * values.shape[1] + word, total[row, word]
    return vector, cap


def compare_cap(unit: np.ndarray, cap: int, others: list[np.ndarray], sides: np.ndarray, similarity: float) -> np.ndarray:
    """Linked pairs among the vectors of a cap that share no cap of a lower number, as a square of booleans."""
    close = unit @ unit.T >= similarity
    np.fill_diagonal(close, False)
    if sides.min() != sides.max():
        close &= sides[:, None] != sides[None, :]
    if close.any():
        row = np.repeat(np.arange(len(others)), [len(x) for x in others])
        lower = np.concatenate(others)
        row, lower = row[lower < cap], lower[lower < cap]
        names, column = np.unique(lower, return_inverse=True)
        held = np.zeros((len(others), len(names)), np.float32)
        held[row, column] = 1
        close &= held @ held.T == 0
    return close


def near_vectors(embeddings: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                 similarity: float = SIMILARITY) -> DataFrame:
    """One row per vector: ``key``, ``n_links`` (other vectors linked directly) and ``component_id`` (smallest id that links reach).

    Vectors of equal label are linked when their cosine reaches ``similarity``.
    Vectors that are null, zero, or hold a null or a non-finite value link with
    nothing, as do those without a label; vectors of different length never do.
    A repeated row counts as one more vector.
    """
    ensure_checkpoint_dir(embeddings.sparkSession)
    rows = embeddings.select(F.col(key).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    same = rows.where(usable).groupBy("label", "vector").agg(F.min("id").alias("node"), F.count("*").alias("copies")).checkpoint()

    def decode(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, CHUNK):
                part = batch.slice(start, CHUNK)
                lists = part.column(2)
                sizes = np.diff(lists.offsets.to_numpy())
                for width in np.unique(sizes):
                    at = np.flatnonzero(sizes == width)
                    vectors = np.stack([lists[int(i)].values.to_numpy() for i in at])
                    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
                    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
                    own, caps = list_caps(unit, codebooks(width))
                    ends = np.concatenate([[0], np.cumsum(np.bincount(own, minlength=len(at)))]).astype(np.int32)
                    order = np.argsort(own, kind="stable")
                    caps = caps[order] + (int(width) << 32)
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0).take(pa.array(at)), part.column(1).take(pa.array(at)), pa.FixedSizeListArray.from_arrays(
                            pa.array(unit.ravel()), int(width)).cast(pa.list_(pa.float64())), part.column(3).take(pa.array(at)),
                         pa.ListArray.from_arrays(pa.array(ends), pa.array(caps))], ["label", "node", "unit", "copies", "caps"])

    kind = rows.schema["label"].dataType.simpleString()
    listed = same.select("label", "node", "vector", "copies").mapInArrow(
        decode, f"label {kind}, node long, unit array<double>, copies long, caps array<long>").checkpoint()
    held = listed.select("label", "node", F.explode("caps").alias("cap"))
    sizes = held.groupBy("label", "cap").agg(F.count("*").alias("size")).where("size > 1")
    members = in_pieces(held.join(sizes, ["label", "cap"]), "size", "node").checkpoint()
    tasks = members.count() // ROWS_PER_TASK + 1
    dealt = members.withColumn("task", F.pmod(F.xxhash64("label", "cap", "low", "high"), F.lit(tasks)))

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        labels = group["label"].combine_chunks().dictionary_encode().indices.to_numpy()
        cap, low, high, side, node, copies = (group[c].to_numpy() for c in ("cap", "low", "high", "side", "node", "copies"))
        units, caps = group["unit"].combine_chunks(), group["caps"].combine_chunks()
        order = np.lexsort((node, high, low, cap, labels))
        keys = np.stack([labels, cap, low, high])[:, order]
        cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        flat, begin = units.values.to_numpy(), units.offsets.to_numpy()
        cap_flat, cap_begin = caps.values.to_numpy(), caps.offsets.to_numpy()
        nodes, links, firsts = [], [], []
        for at in np.split(order, cuts):
            if len(at) > 1:
                unit = np.stack([flat[begin[i]:begin[i + 1]] for i in at])
                sides = side[at] if low[at[0]] != high[at[0]] else np.zeros(len(at), int)
                close = compare_cap(unit, cap[at[0]], [cap_flat[cap_begin[i]:cap_begin[i + 1]] for i in at], sides, similarity)
                some = close.any(axis=1)
                if some.any():
                    nodes.append(node[at][some])
                    links.append((close @ copies[at])[some])
                    firsts.append(node[at][roots(close)][some])
        empty = [np.zeros(0, np.int64)]
        return pa.table({"node": np.concatenate(nodes or empty), "n_links": np.concatenate(links or empty), "root": np.concatenate(firsts or empty)})

    compared = (dealt.join(listed.drop("label"), "node").groupBy("task")
                .applyInArrow(compare, "node long, n_links long, root long").checkpoint())
    links = compared.groupBy("node").agg(F.sum("n_links").alias("links"))
    classes = connected_components(compared.select("node", "root"))
    of_vector = (same.join(links, "node", "left").join(classes, "node", "left")
                 .select("label", "vector", F.coalesce("component", "node").alias("component_id"),
                         (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    found = rows.where(usable).join(of_vector, ["label", "vector"]).select("id", "n_links", "component_id")
    alone = rows.where(~F.coalesce(usable, F.lit(False))).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return found.union(alone).withColumnRenamed("id", key)


def embedding_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near copies among all embeddings, and which vector of each group to keep."""
    found = near_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
