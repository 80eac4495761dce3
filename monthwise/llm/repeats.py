"""Removal of long byte strings that occur earlier in the corpus.

Any string of 100 bytes is cut out of a segment that its own content determines,
so equal strings meet wherever they are.  Equal segments are told by their
content.  Segments that share their anchor but differ elsewhere may still share
strings; suffix arrays over their text find those.  Where very many segments
share an anchor, as at the ends of a passage that many documents hold, their
strings are told by content one by one, so no group grows with the documents.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from monthwise.llm.suffixes import suffix_array
from monthwise.llm.text import BYTE_HASH, GOLDEN, mix, powers, signed, slices
from monthwise.session import ensure_checkpoint_dir

LENGTH = 100
ANCHOR = 16
# Bits of the filter of repeated anchors: 16 MB at any corpus size.  Once it fills up, more segments are compared.
FILTER_BITS = 1 << 27
BITMAP_BITS = 32768
SEGMENTS_PER_TASK = 20_000
# Segments with the same anchor that are compared in one task; if there are more, they are cut into single strings.
SEGMENTS_PER_ANCHOR = 1000
# Segments that are cut into single strings at once, which bounds the memory for it.
SEGMENTS_AT_ONCE = 2000
# Bytes of text handled at once, and starts of strings among them whose anchors are found at once.
SLICE_BYTES = 4 << 20
STARTS_AT_ONCE = 1 << 18
LOW_BITS = np.uint64((1 << 32) - 1)


def least_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each value and the ``width - 1`` after it, for all places that have so many."""
    padded = np.concatenate([values, np.full(-len(values) % width + width, ~np.uint64(0))]).reshape(-1, width)
    forward = np.minimum.accumulate(padded, axis=1).ravel()
    backward = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(backward[:count], forward[width - 1:width - 1 + count])


def range_hashes(total: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of byte ranges, from the running sum over a whole batch."""
    size = len(total) - 1
    back = np.uint64(pow(int(GOLDEN), -size, 1 << 64))
    return mix((total[end] - total[begin]) * powers(size + 1)[size - begin] * back)


def anchors(total: np.ndarray) -> np.ndarray:
    """For each start of a 100-byte string, the place of the least hash of 16 bytes inside it; found part by part to bound memory."""
    count, window = len(total) - LENGTH, LENGTH - ANCHOR + 1
    found = np.empty(count, np.int32)
    for low in range(0, count, STARTS_AT_ONCE):
        high = min(low + STARTS_AT_ONCE, count)
        place = np.arange(low, high + window - 1)
        hashes = range_hashes(total, place, place + ANCHOR)
        found[low:high] = least_ahead(hashes & ~LOW_BITS | place.astype(np.uint64), window) & LOW_BITS
    return found


def segments(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """All bytes of a batch, where texts start, and its segments.

    A segment is a run of starts of 100-byte strings with the same anchor, the
    least hash of 16 bytes inside them: its text, first byte, number of starts,
    anchor hash and content hash.  Last comes the running sum for further hashes.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
    ends = ends - ends[0]
    none = np.zeros(0, np.int64)
    if len(raw) < LENGTH:
        return raw, ends, none, none, none, none.view(np.uint64), none.view(np.uint64), none.view(np.uint64)
    total = np.zeros(len(raw) + 1, np.uint64)
    np.take(BYTE_HASH, raw, out=total[1:], mode="clip")
    total[1:] *= powers(len(raw) + 1)[:-1]
    np.cumsum(total, out=total)
    anchor = anchors(total)
    inside = np.zeros(len(anchor) + 1, bool)
    for begin, end in zip(ends[:-1], ends[1:] - LENGTH + 1):
        inside[begin:max(begin, end)] = True
    # Between two texts lie starts whose strings would reach beyond the first, so no run of starts crosses them.
    new = inside[:-1].copy()
    new[1:] &= ~inside[:-2] | (anchor[1:] != anchor[:-1])
    last = inside[:-1] & np.append(new[1:] | ~inside[1:-1], True)
    first = np.flatnonzero(new)
    count = np.flatnonzero(last) + 1 - first
    at = anchor[first].astype(np.int64)
    text = np.searchsorted(ends, first, "right") - 1
    return raw, ends, text, first, count, range_hashes(total, at, at + ANCHOR), range_hashes(total, first, first + count + LENGTH - 1), total


def repeated_anchors(documents: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray, int]:
    """A bitmap of the anchors that more than one segment has, the bits of those that more than ``most`` have, and how many segments the first are."""

    def read(batches):
        for batch in slices(batches, SLICE_BYTES):
            yield pa.RecordBatch.from_arrays([signed(segments(batch.column(1))[5])], ["anchor"])

    counted = documents.mapInArrow(read, "anchor long").groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    bits = counted.select((F.col("anchor").bitwiseAND(F.lit(FILTER_BITS - 1)) + 1).alias("bit"), "n")
    position = F.bitmap_bit_position("bit")
    rows = bits.groupBy(F.bitmap_bucket_number("bit").alias("bucket")).agg(
        F.bitmap_construct_agg(position).alias("map"), F.bitmap_construct_agg(F.when(F.col("n") > most, position)).alias("crowded"),
        F.sum("n").alias("n"))
    found, crowded, total = np.zeros(FILTER_BITS // 8, np.uint8), [np.zeros(0, np.int64)], 0
    for row in rows.toLocalIterator():
        start = (row["bucket"] - 1) * BITMAP_BITS // 8
        found[start:start + BITMAP_BITS // 8] = np.frombuffer(row["map"], np.uint8)
        crowded.append(np.flatnonzero(np.unpackbits(np.frombuffer(row["crowded"], np.uint8), bitorder="little")) + 8 * start)
        total += row["n"]
    return found, np.concatenate(crowded), total


def later(groups: np.ndarray, document: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which members of each group lie behind its first one in (document, start) order."""
    order = np.lexsort((start, document, groups))
    new = np.concatenate([[True], np.diff(groups[order]) != 0]) if len(order) else np.zeros(0, bool)
    first = order[np.flatnonzero(new)][np.cumsum(new) - 1]
    behind = np.empty(len(order), bool)
    behind[order] = (document[order] != document[first]) | (start[order] != start[first])
    return behind


def shared_strings(contents: list[bytes], document: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All 100-byte strings in some segments that occur in an earlier one: the segment's number and the string's place in it."""
    text = np.frombuffer(b"".join(contents), np.uint8)
    size = np.fromiter(map(len, contents), np.int64, len(contents))
    begin = np.cumsum(size) - size
    order = suffix_array(text.astype(np.int64), LENGTH)
    segment = np.repeat(np.arange(len(contents)), size)
    place = np.arange(len(text)) - begin[segment]
    order = order[place[order] + LENGTH <= size[segment[order]]]
    total = np.concatenate([[np.uint64(0)], np.cumsum(BYTE_HASH[text] * powers(len(text)))])
    same = np.diff(range_hashes(total, order, order + LENGTH)) == 0  # the common prefix with the suffix before is long enough
    string = np.concatenate([[0], np.cumsum(~same)])
    behind = order[later(string, document[segment[order]], start[segment[order]] + place[order])]
    behind.sort()
    return segment[behind], place[behind]


def single_strings(total: np.ndarray, first: np.ndarray, count: np.ndarray, document: np.ndarray, own: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """The 100-byte strings of some segments, compared with each other.

    Two parts of the same columns (segment, place in it, number of starts, content
    hash): runs of strings that occur earlier in these segments, and all others one by one.
    """
    segment = np.repeat(np.arange(len(first)), count)
    place = np.arange(len(segment)) - np.repeat(np.cumsum(count) - count, count)
    content = range_hashes(total, first[segment] + place, first[segment] + place + LENGTH)
    known = later(content, document[segment], own[segment] + place)
    new = known & np.concatenate([[True], ~known[:-1] | (np.diff(segment) != 0)])[:len(known)]
    run = np.flatnonzero(new)
    length = np.bincount(np.cumsum(new)[known] - 1, minlength=len(run))
    rest = np.flatnonzero(~known)
    return [(segment[run], place[run], length, content[run]), (segment[rest], place[rest], np.ones(len(rest), np.int64), content[rest])]


def dealt_segments(documents: DataFrame, most: int = SEGMENTS_PER_ANCHOR) -> DataFrame:
    """Segments that may share strings with others, with the ``task`` in which those meet.

    Columns: ``task``, ``anchor``, ``doc_id``, ``start``, ``n`` (strings in the
    segment) and ``body``: its bytes, or null if all its strings are known to occur
    earlier; such segments in a row are one, without an anchor.  Segments of an anchor that more than ``most`` have come as single
    strings with a digest as their body and their content hash as their anchor.
    """
    bitmap, crowded, n_segments = repeated_anchors(documents, most)
    tasks = n_segments // SEGMENTS_PER_TASK + 1

    def cut(batches):
        for batch in slices(batches, SLICE_BYTES):
            raw, ends, text, first, count, anchor, content, total = segments(batch.column(1))
            bit = anchor & np.uint64(FILTER_BITS - 1)
            kept = np.flatnonzero(bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1)
            document = batch.column(0).to_numpy()[text[kept]] if len(kept) else np.zeros(0, np.int64)
            first, count, own, anchor, content = first[kept], count[kept], first[kept] - ends[text[kept]], anchor[kept], content[kept]
            # Copies within the batch need no comparison elsewhere, so a common segment leaves each batch once.
            known = later(content, document, own)
            split = ~known & np.isin(bit[kept].astype(np.int64), crowded)
            whole, cuts = np.flatnonzero(~split & ~known), np.flatnonzero(split)
            body = [raw[first[k]:first[k] + count[k] + LENGTH - 1].tobytes() for k in whole]
            yield dealt(anchor[whole], content[whole], document[whole], own[whole], count[whole], known[whole], body)
            # Known segments that follow each other in a text leave as one.
            copies = np.flatnonzero(known)
            at, size = first[copies], count[copies]
            run = np.flatnonzero(np.append(True, (at[1:] != at[:-1] + size[:-1]) | (np.diff(text[kept[copies]]) != 0))[:len(copies)])
            copies, size = copies[run], np.add.reduceat(size, run) if len(run) else size
            # Nothing is compared with them, so they need no anchor.
            yield dealt(np.zeros(len(copies), np.uint64), content[copies], document[copies], own[copies], size, known[copies], [None] * len(copies))
            # Equal strings have equal anchors, so nearly all of them meet in one of these parts.
            cuts = cuts[np.argsort(anchor[cuts], kind="stable")]
            for low in range(0, len(cuts), SEGMENTS_AT_ONCE):
                part = cuts[low:low + SEGMENTS_AT_ONCE]
                earlier, others = single_strings(total, first[part], count[part], document[part], own[part])
                for (segment, place, length, string), done in ((earlier, True), (others, False)):
                    of = part[segment]
                    digests = [None if done else hashlib.blake2b(raw[p:p + LENGTH], digest_size=16).digest() for p in first[of] + place]
                    yield dealt(string, string, document[of], own[of] + place, length, np.full(len(of), done), digests)

    def dealt(anchor, content, document, start, count, known, body):
        task = np.where(known, mix(content + start.astype(np.uint64)), mix(anchor)) % np.uint64(tasks)
        return pa.RecordBatch.from_arrays([pa.array(task.astype(np.int64)), signed(anchor), pa.array(document), pa.array(start), pa.array(count),
                                           pa.array(body, pa.binary())], ["task", "anchor", "doc_id", "start", "n", "body"])

    return documents.mapInArrow(cut, "task long, anchor long, doc_id long, start long, n long, body binary")


def repeated_ranges(documents: DataFrame) -> DataFrame:
    """Byte ranges (``doc_id``, ``begin``, ``end``) of ``documents`` (id and text) covered by strings that occur earlier."""

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        anchor, document, start, count = (group[c].to_numpy() for c in ("anchor", "doc_id", "start", "n"))
        body = group["body"].combine_chunks()
        known = body.is_null().to_numpy(zero_copy_only=False)
        open_ = np.flatnonzero(~known)
        coded = body.take(pa.array(open_)).dictionary_encode().indices.to_numpy()
        known[open_] = later(coded, document[open_], start[open_])
        _, one = np.unique(coded, return_index=True)
        left = open_[~known[open_]]
        kinds, of_kind, times = np.unique(anchor[open_[one]], return_inverse=True, return_counts=True)
        left = left[times[np.searchsorted(kinds, anchor[left])] > 1]
        begin, end = [start[known]], [start[known] + count[known] + LENGTH - 1]
        owner = [document[known]]
        if len(left):
            segment, place = shared_strings(body.take(pa.array(left)).to_pylist(), document[left], start[left])
            new = np.concatenate([[True], (np.diff(segment) != 0) | (np.diff(place) != 1)]) if len(segment) else np.zeros(0, bool)
            run, last = np.flatnonzero(new), np.append(np.flatnonzero(new)[1:], len(segment)) - 1
            run, last = run[:len(last)], last[:len(run)]
            owner.append(document[left[segment[run]]])
            begin.append(start[left[segment[run]]] + place[run])
            end.append(start[left[segment[last]]] + place[last] + LENGTH)
        return pa.table({"doc_id": np.concatenate(owner), "begin": np.concatenate(begin), "end": np.concatenate(end)})

    return dealt_segments(documents).groupBy("task").applyInArrow(compare, "doc_id long, begin long, end long")


def without_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (the remaining bytes) of every document.

    Removes each byte covered by a 100-byte string that also starts earlier in
    the corpus: in a document of smaller id, or before in the same one.  Strings
    are judged on the input, not on what is left.  A null text counts as empty.
    Repeated rows of one id are one document; rows without an id lose nothing.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    rows = documents.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    ranges = repeated_ranges(rows.where("doc_id is not null")).groupBy("doc_id").agg(
        F.sort_array(F.collect_set(F.struct("begin", "end"))).alias("spans"))
    joined = rows.join(ranges, "doc_id", "left").select("doc_id", "text", F.col("spans.begin").alias("begin"), F.col("spans.end").alias("end"))

    def remove(batches):
        for batch in slices(batches):
            out = []
            for text, begin, end in zip(*(c.to_pylist() for c in batch.columns[1:])):
                raw, parts, at, removed, spans = (text or "").encode(), [], 0, 0, 0
                reached = -1
                for a, b in zip(begin or (), end or ()):
                    if a > reached:
                        parts.append(raw[at:a])
                        spans += 1
                        removed += b - a
                        reached = b
                    elif b > reached:
                        removed += b - reached
                        reached = b
                    at = reached
                out.append((len(raw), removed, spans, b"".join([*parts, raw[at:]])))
            sizes = [pa.array([x[k] for x in out], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *sizes], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return joined.mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a checksum of the rest."""
    found = without_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
