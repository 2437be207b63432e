import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer as Reference

from duebook.llm import jobs
from duebook.llm.bpe import Tokenizer
from duebook.llm.packing import tokenizer_file


@pytest.fixture(scope="module")
def both():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(tokenizer_file(), encoding="utf-8") as file:
        return Tokenizer(file.read()), Reference.from_file(tokenizer_file())


def agree(both, text):
    mine, reference = both
    ids = reference.encode(text, add_special_tokens=False).ids
    tokens = mine.encode(text)
    assert np.frombuffer(tokens, "<u4").tolist() == ids
    assert mine.decode(tokens) == reference.decode(ids, skip_special_tokens=False) == text


def expected(reference, text):
    ids = reference.encode(text or "", add_special_tokens=False).ids
    text = reference.decode(ids, skip_special_tokens=False)
    return len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(text.encode()).hexdigest()


def test_whole_table(spark, tables_root, both):
    folder = f"{tables_root}/sf0.01"
    texts = dict(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect())
    found = {key: tuple(rest) for key, *rest in jobs.document_tokens(spark, folder).collect()}
    assert found == {key: expected(both[1], text) for key, text in texts.items()}


def test_random_characters(both):
    rng = random.Random(5)
    kinds = [lambda: rng.choice(" \n\ta0'"), lambda: chr(rng.randrange(32, 127)), lambda: chr(rng.randrange(0x20, 0x3000)), lambda: chr(rng.randrange(0xE000, 0x110000))]
    for _ in range(4000):
        agree(both, "".join(rng.choice(kinds)() for _ in range(rng.choice([3, 20, 60]))))


def test_every_token_encodes_to_itself(both):
    mine, reference = both
    for token in range(reference.get_vocab_size()):
        raw = mine.all_bytes[mine.offsets[token] : mine.offsets[token + 1]].tobytes()
        if raw.isascii() and raw.decode() not in mine.special:
            assert mine.encode_word(raw.decode()) == [token]


def test_long_words_and_blanks(both):
    for text in ("ab" * 200_000, "é" * 200_000, "\n" * 200_000 + "x", "0" * 200_000, "<|endoftext|>a <|endoftext|>"):
        agree(both, text)
    assert both[0].decode(both[0].encode(" " * 1_500_000 + "x")) == " " * 1_500_000 + "x"


def test_odd_rows(odd_documents, both):
    rows = jobs.token_digests(odd_documents.withColumn("tokens", F.lit("x")), tokenizer_file()).collect()
    order = lambda row: str(row)
    texts = odd_documents.select("doc_id", "text").collect()
    assert sorted(map(tuple, rows), key=order) == sorted(((key, *expected(both[1], text)) for key, text in texts), key=order)
    assert jobs.token_digests(odd_documents.limit(0), tokenizer_file()).count() == 0
