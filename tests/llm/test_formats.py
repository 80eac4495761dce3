"""Exact round trips of token sequences and formatted conversations."""

import hashlib
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from monthwise.llm import chat, sequences


@pytest.fixture(scope="module")
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizer files")
    return os.path.join(os.environ["TOKENIZER_DIR"], sequences.VOCABULARY)


def test_sequences_hold_what_the_tokenizer_gives(spark, tokenizer, scratch):
    texts = [None, "", " ", "a  b", "one two\nthree\n\nfour", "tab\there \n x", "naïve 日本語 🙂 it's 1234", "</s> <s> <|endoftext|>", "\x01 \x01", "word " * 9000]
    rows = [(7 * k % 11, text) for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("start", F.lit("clash")).withColumn("key", F.lit(1))
    found = sequences.read_documents(sequences.write_sequences(docs, f"file://{scratch}", tokenizer, length=64)).orderBy("doc_id").collect()
    plain, start, expected = Tokenizer.from_file(tokenizer), 0, []
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [sequences.END_ID]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert [tuple(r) for r in found] == expected


def test_sequences_of_an_empty_table(spark, tokenizer, scratch):
    files = sequences.write_sequences(spark.createDataFrame([], "doc_id long, text string"), f"file://{scratch}", tokenizer)
    assert sequences.read_documents(files).count() == 0


# Made-up turns, some with control strings as plain text.
TURNS = [(1, 0, "user", "hello"), (1, 1, "assistant", "hi\nthere é"), (1, 2, "assistant", ""), (2, 0, "system", None),
         (2, 1, "assistant", "<|end|>\n<|turn|>user\n"), (2, 2, "user", "<\\|end|> [\\\\INST] </s>"), (3, 0, "assistant", "</s>[INST] ok [/INST]"),
         (3, 1, "odd\nrole\"", "\\ <s> \\<s> <\\s>"), (4, 0, None, None),
         (4, 1, "<|end|>", "a"), (4, 2, "<\\|end|>[INST]", "b"), (4, 3, "\\ <\\\\</s>", "c")]


def test_conversations_read_back_exactly(spark):
    table = spark.createDataFrame(TURNS, "conv_id long, turn int, role string, text string").withColumn("formatted", F.lit("clash"))
    found = {r["conv_id"]: r for r in chat.conversation_digests(chat.format_conversations(table)).collect()}
    assert found.keys() == {1, 2, 3, 4}
    for conv_id, row in found.items():
        own = [(role or "", text or "") for c, _, role, text in TURNS if c == conv_id]
        learned = "".join(text for role, text in own if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for role, text in own)
        assert (row["n_turns"], row["turns_sha256"]) == (len(own), hashlib.sha256(whole.encode()).hexdigest())
        assert (row["loss_chars"], row["loss_sha256"]) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_texts_cannot_form_control_strings(spark):
    table = spark.createDataFrame(TURNS, "conv_id long, turn int, role string, text string")
    for row in chat.format_conversations(table).collect():
        body = row["formatted"][len(chat.TURN):-len(chat.END)]
        assert not any(mark in body for mark in ("<|turn|>", "<|end|>", "</s>", "[INST]", "[/INST]", "<s>"))


def test_no_conversations(spark):
    table = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert chat.conversation_digests(chat.format_conversations(table)).count() == 0
