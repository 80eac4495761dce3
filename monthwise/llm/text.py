"""Arrow and numpy helpers that the text operators share inside their tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

# Odd multipliers that spread 64-bit hashes (the golden ratio and the finaliser of a common mixer).
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
MIX_A = np.uint64(0xBF58476D1CE4E5B9)
MIX_B = np.uint64(0x94D049BB133111EB)

SLICE_BYTES = 8 << 20

# Random 64-bit values that stand for the 256 bytes, and which bytes belong to words.
BYTE_HASH = np.random.default_rng(1).integers(0, 1 << 64, 256, np.uint64)
IN_WORD = np.zeros(256, bool)
IN_WORD[np.frombuffer(b"abcdefghijklmnopqrstuvwxyz0123456789", np.uint8)] = True
IN_WORD[128:] = True
_POWERS = [np.ones(1, np.uint64)]


def slices(batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut incoming batches into parts of about ``max_bytes``, so memory stays bounded whatever the text length."""
    for batch in batches:
        rows = max(1, batch.num_rows * max_bytes // max(batch.nbytes, 1))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def hash_bound(wanted: int, total: int) -> int:
    """The 64-bit hash below which about ``wanted`` of ``total`` rows lie, however many there are."""
    return wanted * (1 << 64) // total - (1 << 63)


def even_sample(rows: DataFrame, wanted: int) -> DataFrame:
    """All ``rows`` up to ``wanted``, else about that many, drawn by the hash of their ``text``; never none of many."""
    total = rows.count()
    if total <= wanted:
        return rows
    drawn = rows.where(F.xxhash64("text") < hash_bound(wanted, total))
    if drawn.isEmpty():
        raise ValueError(f"no text was drawn from {total} rows; they hold too few different texts")
    return drawn


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    values = (values ^ (values >> np.uint64(30))) * MIX_A
    values = (values ^ (values >> np.uint64(27))) * MIX_B
    return values ^ (values >> np.uint64(31))


def powers(count: int) -> np.ndarray:
    """The first ``count`` powers of the hash base, modulo 2^64."""
    if len(_POWERS[0]) < count:
        factors = np.full(max(count, 2 * SLICE_BYTES // 8), GOLDEN)
        factors[0] = 1
        _POWERS[0] = np.multiply.accumulate(factors)
    return _POWERS[0][:count]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a batch of texts, and where each text's words start (one entry more than texts).

    Words are runs of ASCII letters, ASCII digits and any other non-ASCII
    characters, in lower case; a null text has none.  Hashes of words are
    differences of a running sum over bytes times powers of a base.
    """
    lowered = pc.utf8_lower(pc.fill_null(texts, "").cast(pa.string()))
    ends = np.frombuffer(lowered.buffers()[1], np.int32, len(lowered) + 1, lowered.offset * 4).astype(np.int64)
    size = int(ends[-1] - ends[0])
    if not size:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    raw = np.frombuffer(lowered.buffers()[2], np.uint8, size, int(ends[0]))
    ends -= ends[0]
    inside = IN_WORD[raw]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = ends[(ends > 0) & (ends < size)]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    begin, end = np.flatnonzero(first), np.flatnonzero(last)
    base = powers(size + 1)
    total = np.cumsum(BYTE_HASH[raw] * base[:size])
    before = np.where(begin > 0, total[begin - 1], np.uint64(0))
    back = np.uint64(pow(int(GOLDEN), -size, 1 << 64))
    return mix((total[end] - before) * base[size - begin] * back), np.searchsorted(begin, ends)


def shingle_hashes(words: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and where each text's runs start.

    A text with fewer words has one run of all its words; a text without words has none.
    """
    counts = np.diff(starts)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    run_starts = np.concatenate([[0], np.cumsum(runs)])
    first = np.repeat(starts[:-1] - run_starts[:-1], runs) + np.arange(run_starts[-1])
    end = np.repeat(starts[1:], runs)
    hashes = np.zeros(len(first), np.uint64)
    for k in range(size):
        there = first + k < end
        word = words[np.minimum(first + k, max(len(words) - 1, 0))] if len(words) else hashes
        hashes = np.where(there, mix(hashes * GOLDEN + word + np.uint64(1)), hashes)
    return hashes, run_starts


def signed(values: np.ndarray) -> pa.Array:
    """64-bit hashes as the signed integers that Spark stores."""
    return pa.array(values.view(np.int64))
