"""Byte-pair encoding and decoding of whole texts, in linear time.

A text is first split into words.  For each word an Aho-Corasick automaton over
the vocabulary gives the longest token that starts at every byte.  The encoder
takes them from left to right and goes back to shorter ones where a token can't
follow the one before.  Two tokens can stand side by side only if merging their
bytes anew leaves both as they are; since that holds for exactly one sequence of
tokens, the result is what applying all merges in order would give.
"""

from __future__ import annotations

import json
import sys
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the byte-level vocabulary splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words in each half of a task's memory of their tokens, and the longest word there.
WORDS, WORD_CHARS = 120_000, 64


def bytes_of_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary file:
    printable Latin-1 stands for itself, the rest follow from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


def unassigned_characters() -> np.ndarray:
    """Which code points have no meaning in the Unicode version of Python."""
    return np.fromiter((unicodedata.category(chr(code)) == "Cn" for code in range(sys.maxunicode + 1)), bool)


class Words(dict):
    """Tokens of words as little-endian 32-bit ids, worked out when first asked for.

    When it is full, what was asked for since the last time stays in the older
    half, and the rest is forgotten."""

    def __init__(self, encode):
        super().__init__()
        self.encode, self.older = encode, {}

    def __missing__(self, word: str) -> bytes:
        tokens = self.older.get(word)
        if tokens is None:
            tokens = np.array(self.encode(word), "<u4").tobytes()
        if len(word) <= WORD_CHARS:
            if len(self) >= WORDS:
                self.older = dict(self)
                self.clear()
            self[word] = tokens
        return tokens


class Tokenizer:
    """Encodes and decodes by a byte-level BPE definition (the JSON text of a tokenizer file).

    Inside, a token is a string with one character for each of its bytes."""

    def __init__(self, definition: str):
        import ahocorasick
        import regex
        from tokenizers import pre_tokenizers

        spec = json.loads(definition)
        as_bytes = str.maketrans({letter: chr(byte) for letter, byte in bytes_of_letters().items()})
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        ids = {token.translate(as_bytes): i for token, i in spec["model"]["vocab"].items() if token not in self.special}

        self.sizes = {i: len(token) for token, i in ids.items()}
        self.made_at, self.halves, self.joined_at = dict.fromkeys(ids.values(), -1), {}, {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = (half.translate(as_bytes) for half in (pair.split(" ") if isinstance(pair, str) else pair))
            token, halves = ids[left + right], (ids[left], ids[right])
            self.joined_at[halves] = rank
            if token not in self.halves:
                self.made_at[token], self.halves[token] = rank, halves

        self.automaton = ahocorasick.Automaton()
        self.shorter = {}
        for token, i in ids.items():
            self.automaton.add_word(token, i)
            self.shorter[i] = next((ids[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in ids), None)
        self.automaton.make_automaton()

        texts = {i: token.encode("latin-1") for token, i in ids.items()} | {i: text.encode() for text, i in self.special.items()}
        in_order = [texts.get(i, b"") for i in range(max(texts) + 1)]
        self.all_bytes = np.frombuffer(b"".join(in_order), np.uint8)
        self.offsets = np.cumsum([0, *map(len, in_order)])

        self.words = Words(self.encode_word)
        self.split = regex.compile(SPLIT).findall
        # The tokenizers library knows another version of Unicode than the module
        # regex, and only its own splitter treats new characters as it does.
        self.unassigned = unassigned_characters()
        self.splitter = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
        longest_first = sorted(self.special, key=len, reverse=True)
        self.special_parts = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")").split if longest_first else lambda text: [text]
        self.stay_apart = lru_cache(maxsize=1 << 17)(self._stay_apart)

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens as one word gives both again.

        Undoes the latest merge again and again.  What then touches from both
        sides must not have been joined before that merge; of equal merges the
        one further left comes first."""
        until = len(self.joined_at)
        while self.joined_at.get((left, right), until) >= until:
            made_left, made_right = self.made_at[left], self.made_at[right]
            if made_left < 0 and made_right < 0:
                return True
            if made_left > made_right:
                until, left = made_left, self.halves[left][1]
            else:
                until, right = made_right + 1, self.halves[right][0]
        return False

    def encode_word(self, word: str) -> list[int]:
        text = word.encode().decode("latin-1")
        sizes, shorter, stay_apart, length = self.sizes, self.shorter, self.stay_apart, len(text)
        longest = [None] * (length + 1)
        for end, token in self.automaton.iter(text):
            longest[end + 1 - sizes[token]] = token
        found, at, dead, last = [], 0, set(), None
        token = longest[0]
        while at < length:
            while token is not None and (at + sizes[token] in dead or (last is not None and not stay_apart(last, token))):
                token = shorter[token]
            if token is None:
                dead.add(at)
                token = found.pop()
                at -= sizes[token]
                token = shorter[token]
                last = found[-1] if found else None
            else:
                found.append(token)
                at += sizes[token]
                last, token = token, longest[at]
        return found

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        encoded = []
        for k, part in enumerate(self.special_parts(text)):
            if k % 2:
                encoded.append(np.array([self.special[part]], "<u4").tobytes())
                continue
            if not part.isascii() and self.unassigned[np.frombuffer(part.encode("utf-32-le"), "<u4")].any():
                words = [part[start:end] for _, (start, end) in self.splitter.pre_tokenize_str(part)]
            else:
                words = self.split(part)
            encoded.extend(map(self.words.__getitem__, words))
        return b"".join(encoded)

    def decode(self, tokens: bytes) -> str:
        """The text of ids that `encode` gave: each id names a stretch of one table of bytes."""
        ids = np.frombuffer(tokens, "<u4")
        starts = self.offsets[ids]
        sizes = self.offsets[ids + 1] - starts
        ends = np.cumsum(sizes)
        places = np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)
        return self.all_bytes[places].tobytes().decode("utf-8", "replace")


@lru_cache(maxsize=2)
def tokenizer_of(definition: str) -> Tokenizer:
    return Tokenizer(definition)


def _with_tokenizer(rows: DataFrame, tokenizer: str, convert: Callable, made: str, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and ``made`` (name and type), which ``convert(tokenizer, value)``
    makes of the last column of ``rows``."""
    with open(tokenizer, encoding="utf-8") as file:
        definition = rows.sparkSession.sparkContext.broadcast(file.read())
    name, kind = made.split()
    arrow = {"binary": pa.binary(), "string": pa.string()}[kind]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = tokenizer_of(definition.value)
        for batch in batches:
            values = pa.array([convert(known, value.as_py()) for value in batch.columns[-1]], arrow)
            yield pa.RecordBatch.from_arrays([*(batch.column(column) for column in keep), values], [*keep, name])

    schema = ", ".join(f"`{column}` {rows.schema[column].dataType.simpleString()}" for column in keep)
    return rows.mapInArrow(run, f"{schema}, {made}")


def encoded(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens of whole texts: ``id_col`` and ``tokens``, the ids as little-endian
    unsigned 32-bit integers.

    ``tokenizer`` is the path of a byte-level BPE definition that the session's
    own machine can read; tasks get its contents.  The strings of special tokens
    in a text become those tokens.  A null text counts as empty and has no
    tokens; repeated rows stay, and other columns are ignored.
    """
    texts = docs.select(id_col, F.coalesce(text_col, F.lit("")).alias("given text"))
    return _with_tokenizer(texts, tokenizer, Tokenizer.encode, "tokens binary", [id_col])


def decoded(tokens: DataFrame, tokenizer: str, id_col: str = "doc_id") -> DataFrame:
    """Add the ``text`` to what `encoded` returned.  Bytes that aren't UTF-8 become U+FFFD."""
    return _with_tokenizer(tokens.select(id_col, "tokens"), tokenizer, Tokenizer.decode, "text string", [id_col, "tokens"])
