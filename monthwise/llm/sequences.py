"""Token sequences in files of the Arrow stream format.

Each file holds record batches of two fixed-size-list columns, ``ids`` and
``mask``: sequences of equal length, so a reader that maps the file finds any
sequence by its number without copying.  Documents follow each other without
gaps; only the last sequence of a file is padded, which its mask shows.  A
second file beside it lists the documents and where they start.
"""

from __future__ import annotations

import os
import uuid
import zlib
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from tokenizers import Tokenizer

from monthwise.llm.text import slices
from monthwise.session import ensure_checkpoint_dir, new_work_dir

SEQUENCE_LENGTH = 2048
SEQUENCES_PER_BATCH = 512
# Tokens after which a new file begins (at the next document), so that one file fits a task's memory.
FILE_TOKENS = 1 << 24
END_ID = 2
VOCABULARY = "byte_bpe_50k.json"

# White space next to white space, or at either end of a text, may join into one token; elsewhere words are independent.
BLANK = r"[\s\p{Z}\x0b\x1c-\x1f\x{85}]"
JOINED = rf"^{BLANK}|{BLANK}$|{BLANK}{BLANK}|\x01"
# Words whose ids are remembered; when there are more, the first ones stay, which are the most frequent.
CACHED_WORDS = 500_000
FREQUENT_WORDS = 150_000
WORDS_PER_CALL = 256


class WordEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct word once.

    Such a tokenizer splits a text before every single space and around every
    single line break, so a word with the space before it always gets the same
    ids.  Texts in which white space meets white space are encoded whole.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.line_break = self.whole(["\n"])[0][0]
        self.known: dict[str, bytes] = {}

    def whole(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, self.kind) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, words: list[str]) -> None:
        """Encode words in long lines, between line breaks."""
        for start in range(0, len(words), WORDS_PER_CALL):
            some = words[start:start + WORDS_PER_CALL]
            ids = self.whole(["\n".join(some)])[0]
            cuts = np.flatnonzero(ids == self.line_break)
            for word, a, b in zip(some, [0, *(cuts + 1)], [*cuts, len(ids)], strict=True):
                self.known[word] = ids[a:b].tobytes()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a batch of texts, and where each text's ids start (one entry more than texts)."""
        texts = pc.fill_null(texts, "")
        odd = pc.match_substring_regex(texts, JOINED)
        marked = pc.replace_substring(pc.replace_substring(texts, " ", "\x01 "), "\n", "\x01\n\x01")
        lists = pc.split_pattern(pc.if_else(odd, "", marked), "\x01")
        coded = lists.flatten().dictionary_encode()
        words = coded.dictionary.to_pylist()
        if len(self.known) + len(words) > CACHED_WORDS:
            self.known = dict(islice(self.known.items(), FREQUENT_WORDS))
        self.known |= {"": b"", "\n": np.array([self.line_break], self.kind).tobytes()}
        self.learn([word for word in words if word not in self.known])
        found = [self.known[word] for word in words]
        size = np.fromiter(map(len, found), np.int64, len(found)) // self.kind.itemsize
        flat, begin = np.frombuffer(b"".join(found), self.kind), np.cumsum(size) - size
        codes = coded.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(size[codes])])
        ids = flat[np.repeat(begin[codes] - ends[:-1], size[codes]) + np.arange(ends[-1])]
        starts = ends[lists.offsets.to_numpy()]
        if pc.any(odd).as_py():
            parts = [ids[a:b] for a, b in zip(starts, starts[1:])]
            at = np.flatnonzero(odd.to_numpy(zero_copy_only=False))
            for k, own in zip(at, self.whole(texts.take(pa.array(at)).to_pylist())):
                parts[k] = own
            ids, starts = np.concatenate(parts), np.concatenate([[0], np.cumsum([len(x) for x in parts])])
        return ids, starts


_ENCODERS: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """One encoder per Python worker, so its words serve all tasks."""
    if path not in _ENCODERS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]


def write_stream(path: str, columns: dict[str, pa.Array], rows_per_batch: int) -> None:
    store, name = fs.FileSystem.from_uri(path)
    table = pa.table(columns)
    with store.open_output_stream(name) as sink, pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table, max_chunksize=rows_per_batch)


def read_stream(path: str) -> pa.Table:
    store, name = fs.FileSystem.from_uri(path)
    with store.open_input_file(name) as source, pa.ipc.open_stream(source) as reader:
        return reader.read_all()


def write_file(stem: str, documents: pa.Array, sizes: np.ndarray, ids: np.ndarray, length: int) -> None:
    """One file of sequences and the list of its documents."""
    rows = -(-len(ids) // length)
    padded = np.zeros(rows * length, ids.dtype)
    padded[:len(ids)] = ids
    mask = pa.array(np.arange(rows * length) < len(ids))
    write_stream(f"{stem}.arrow", {"ids": pa.FixedSizeListArray.from_arrays(pa.array(padded), length),
                                   "mask": pa.FixedSizeListArray.from_arrays(mask, length)}, SEQUENCES_PER_BATCH)
    write_stream(f"{stem}.documents.arrow", {"doc_id": documents, "start": pa.array(np.cumsum(sizes) - sizes),
                                             "n_tokens": pa.array(sizes)}, 1 << 16)


def write_sequences(documents: DataFrame, folder: str, tokenizer: str, key: str = "doc_id", text: str = "text",
                    length: int = SEQUENCE_LENGTH, end_id: int = END_ID) -> DataFrame:
    """Write all documents in ascending order of ``key`` and return the list of files.

    Each document's ids are followed by ``end_id``; a null or empty text is that
    id alone.  Rows with equal keys are all written, ordered by text; a null key
    comes first.  The list has one row per file: ``file`` (its place in the
    order), ``path`` without ending, ``n_documents``, ``n_tokens`` and ``start``
    (tokens in all files before it).  A task that is run again writes under a
    new name, and the list holds only the files of tasks that ended well.
    """
    ensure_checkpoint_dir(documents.sparkSession)

    def write(batches):
        part, encode = TaskContext.get().partitionId(), encoder(tokenizer)
        held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []
        files = 0

        def flush():
            keys, sizes, ids = zip(*held)
            stem = f"{folder}/part-{part:06d}-{files:04d}-{uuid.uuid4().hex[:8]}"
            write_file(stem, pa.concat_arrays(keys), np.concatenate(sizes), np.concatenate(ids), length)
            row = [part << 32 | files, stem, sum(map(len, keys)), sum(map(len, ids))]
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array([x]) for x in row], ["file", "path", "n_documents", "n_tokens"])

        for batch in slices(batches):
            ids, starts = encode.encode(batch.column(1))
            sizes = np.diff(starts) + 1
            held.append((batch.column(0), sizes, np.insert(ids, starts[1:], end_id)))
            if sum(len(x[2]) for x in held) >= FILE_TOKENS:
                yield flush()
                files += 1
        if held:
            yield flush()

    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange("key").sortWithinPartitions("key", "text")
    files = ordered.mapInArrow(write, "file long, path string, n_documents long, n_tokens long").checkpoint()
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_documents(files: DataFrame, key_type: str = "long") -> DataFrame:
    """Each document of the listed files: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    The checksum covers the ids under the mask as little-endian unsigned 32-bit integers.
    """

    def read(batches):
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sequences, listed = read_stream(f"{path}.arrow"), read_stream(f"{path}.documents.arrow")
                ids = np.concatenate([c.flatten().to_numpy()[m.flatten().to_numpy(zero_copy_only=False)]
                                      for c, m in zip(sequences["ids"].chunks, sequences["mask"].chunks)])
                listed = listed.combine_chunks()
                begin, size = listed["start"].to_numpy(), listed["n_tokens"].to_numpy()
                sums = [zlib.crc32(ids[a:a + n].astype("<u4")) for a, n in zip(begin, size)]
                yield pa.RecordBatch.from_arrays([listed["doc_id"].combine_chunks(), pa.array(begin + start), pa.array(size),
                                                  pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = files.select("path", "start").repartition(max(1, files.count()))
    return spread.mapInArrow(read, f"doc_id {key_type}, start long, n_tokens long, ids_crc32 long")


def document_sequences(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize all documents into sequence files below the shared folder, and list what the files hold."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return read_documents(write_sequences(documents, new_work_dir(spark, "sequences"), tokenizer))
