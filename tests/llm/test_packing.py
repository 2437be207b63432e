import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from duebook.llm.packing import first_fit, packed_documents, tokenizer_file


@pytest.fixture(scope="module")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return tokenizer_file()


def checked(docs, vocabulary):
    """Every token lies in one piece, and every sequence is full from its start without a gap."""
    tokenizer = Tokenizer.from_file(vocabulary)
    rows = packed_documents(docs, vocabulary).collect()
    of_doc, of_sequence = defaultdict(list), defaultdict(list)
    for row in rows:
        of_doc[row["doc_id"]].append(row)
        of_sequence[row["sequence_id"]].append((row["offset"], row["length"]))
    texts = docs.select("doc_id", "text").collect()
    assert {key for key, _ in texts} == set(of_doc)
    for key, text in texts:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for row in sorted(of_doc[key], key=lambda row: row["start"]):
            assert (row["start"], row["doc_tokens"]) == (at, len(ids))
            at += row["length"]
            assert row["ids_crc32"] == zlib.crc32(ids[row["start"] : at].tobytes())
        assert at == len(ids)
    for parts in of_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 1024
    return sum(row["length"] for row in rows) / (1024 * len(of_sequence))


def test_whole_table(spark, tables_root, vocabulary):
    assert checked(spark.read.parquet(f"{tables_root}/sf0.01/documents.parquet"), vocabulary) > 0.99


def test_special_texts(spark, vocabulary):
    special = [token.content for token in Tokenizer.from_file(vocabulary).get_added_tokens_decoder().values()]
    texts = [None, "", " ", "\n\n  \n x", "a" * 5000, "it's  we'LL", "𝄞é   x", "0123 ½ ²", "\x00\x01", " " * 1_500_000 + "x", "\n" * 1_500_000 + "x", *(f"a {token}{token} b" for token in special)]
    checked(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), vocabulary)


def test_first_fit_takes_the_first_bin_with_room():
    sizes = np.array(sorted(np.random.default_rng(3).integers(1, 101, 700).tolist(), reverse=True))
    room: list[int] = []
    for size, found, offset in zip(sizes.tolist(), *first_fit(sizes, 100), strict=True):
        first = next((k for k, left in enumerate(room) if left >= size), len(room))
        if first == len(room):
            room.append(100)
        assert (found, offset) == (first, 100 - room[first])
        room[first] -= size


def test_odd_rows(odd_documents, vocabulary):
    rows = packed_documents(odd_documents, vocabulary).collect()
    assert sum(row["start"] == 0 for row in rows) == odd_documents.count()
    assert packed_documents(odd_documents.limit(0), vocabulary).count() == 0
