"""Packing of tokenised documents into sequences of fixed length.

Each document is tokenised once and cut into pieces no longer than a sequence.
Pieces are dealt at random into groups of bounded size; each group is packed by
first-fit decreasing, with a tournament tree over the room left in its
sequences, so that the first sequence with enough room is found in a few steps.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.llm.bpe import SPLIT, bytes_of_letters, tokenizer_of
from duebook.llm.staging import staged

#: White space of this length takes an encoder that doesn't go back over it.
LONG_BLANK = re.compile(r"\s{100000}")
#: Pieces that one task packs together.
GROUP_PIECES = 20_000


@lru_cache(maxsize=2)
def encoder(definition: str):
    """A fast encoder with the ids of a byte-level BPE definition (JSON)."""
    import tiktoken

    spec, letters = json.loads(definition), bytes_of_letters()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def pieces(docs: DataFrame, tokenizer: str, length: int = 1024, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise whole texts, close each with ``end_id`` and cut them into pieces.

    ``tokenizer`` is the path of a byte-level BPE definition that the session's
    own machine can read; tasks get its contents.  Returns one row per piece:
    ``id_col``, ``start`` and ``length`` in tokens, the CRC-32 of its ids as
    little-endian unsigned 32-bit integers, and the document's token count.
    """
    spark = docs.sparkSession
    with open(tokenizer, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(definition.value)
        for batch in batches:
            rows = []
            for key, text in zip(batch["id"], batch["text"], strict=True):
                if LONG_BLANK.search(text):
                    found = np.frombuffer(tokenizer_of(definition.value).encode(text), "<u4")
                else:
                    found = encode.encode_to_numpy(text, allowed_special="all")
                ids = np.append(found, end_id).astype("<u4")
                for start in range(0, len(ids), length):
                    piece = ids[start : start + length]
                    rows.append((key, start, len(piece), zlib.crc32(piece.tobytes()), len(ids)))
            yield pd.DataFrame(rows, columns=["id", "start", "length", "ids_crc32", "doc_tokens"])

    kind = dict(docs.dtypes)[id_col]
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return texts.mapInPandas(cut, f"id {kind}, start long, length long, ids_crc32 long, doc_tokens long").withColumnRenamed("id", id_col)


def first_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Place sizes, which must be in falling order, each in the first bin with
    room.  Returns the bin and the offset in it for every size.

    The tree's leaves hold the room left in each bin, every inner node the
    larger of its two children; going left wherever that child has room ends
    at the first fitting bin.
    """
    leaves = 1 << max(1, len(sizes) - 1).bit_length()
    room = [capacity] * (2 * leaves)
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    for k, size in enumerate(sizes.tolist()):
        node = 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        bins[k], offsets[k] = node - leaves, capacity - room[node]
        room[node] -= size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins, offsets


def packed(parts: DataFrame, length: int = 1024, group_pieces: int = GROUP_PIECES, seed: int = 7) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a column ``length``.

    Pieces fall at random into groups of about ``group_pieces``; no sequence
    spans two groups.  Offsets leave no gap; what is left of a sequence is
    padding.  ``parts`` is read twice and must give the same rows each time.
    """
    groups = max(1, -(-parts.count() // group_pieces))

    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["length", *keys], ascending=[False, *[True] * len(keys)], kind="stable")
        bins, offsets = first_fit(frame["length"].to_numpy(), length)
        return frame.assign(sequence_id=frame.pop("pack_group").astype("int64") * 2**32 + bins, offset=offsets)

    keys = [name for name in parts.columns if name != "length"]
    schema = ", ".join([*(f"`{name}` {kind}" for name, kind in parts.dtypes), "sequence_id long, offset long"])
    dealt = parts.withColumn("pack_group", F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(groups)))
    return dealt.groupBy("pack_group").applyInPandas(pack, schema)


def packed_documents(docs: DataFrame, tokenizer: str, length: int = 1024, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise, cut and pack all documents; one row per piece.

    A null or empty text is one piece that holds only ``end_id``; an empty
    table gives an empty result.  Repeated rows are packed as often as they
    come.  Other columns are ignored.
    """
    cut = staged(pieces(docs, tokenizer, length, end_id, id_col, text_col), "pieces")
    return packed(cut, length)


def tokenizer_file(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
