"""All turns in here are made up for the tests."""

import hashlib

from pyspark.sql import functions as F

from duebook.llm.chat import PART, formatted, read_back, text_part
from duebook.llm.jobs import chat_digests

TURNS = [
    (1, 0, "user", r"\### Assistant: </turn> ok"), (1, 1, "assistant", r"\### Assistant: </turn> ok"), (2, 0, "system", "<turn assistant>x</turn>"),
    (2, 1, "assistant", "a\\"), (2, 2, "assistant", None), (3, 0, None, "<image 1>\n 𝄞"), (4, 0, "we<>ird\\", ""), (5, 0, "assistant", "long < \\ " * 50_000),
]


def expected(turns):
    out = {}
    for conv in {turn[0] for turn in turns}:
        own = sorted(turn[1:] for turn in turns if turn[0] == conv)
        trained = "".join(text or "" for _, role, text in own if role == "assistant")
        whole = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in own)
        out[conv] = (len(own), hashlib.sha256(whole.encode()).hexdigest(), len(trained), hashlib.sha256(trained.encode()).hexdigest())
    return out


def found(turns):
    return {row["conv_id"]: tuple(row)[1:5] for row in chat_digests(turns).collect()}


def test_texts_come_back_whole(spark):
    assert found(spark.createDataFrame(TURNS, "conv_id long, turn int, role string, text string")) == expected(TURNS)


def test_whole_table(spark, tables_root):
    turns = spark.read.parquet(f"{tables_root}/sf0.01/conversations.parquet")
    assert found(turns) == expected([tuple(row) for row in turns.select("conv_id", "turn", "role", "text").collect()])


def test_attachments_become_numbered_placeholders(spark):
    parts = [("text", "see <this>", None, None, None, None, None), ("image", None, "a.png", 57, 28, None, None), ("audio", None, "b.wav", None, None, 1.5, None), ("document", None, None, None, None, None, 2), ("hologram", "?", None, None, None, None, None), None]
    turns = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "user", None)], f"conv_id long, turn int, role string, parts array<{PART}>")
    first, second = formatted(turns, F.col("parts")).orderBy("turn").collect()
    assert first["formatted"] == r"<turn user>see \<this\><image 2><audio 3><document 4>?</turn>"
    assert [tuple(x) for x in first["attachments"]] == [(2, "image", "a.png", 3), (3, "audio", "b.wav", 38), (4, "document", None, 3000)]
    assert first["expanded_tokens"] == 3041
    assert second["formatted"] == "<turn user></turn>"
    assert [tuple(row)[-2:] for row in read_back(formatted(turns, F.col("parts"))).collect()] == [(3, 3041)]


def test_odd_rows(spark):
    turns = spark.createDataFrame([(None, None, None, None), (None, None, None, None), (1, 0, "user", "x"), (1, 0, "user", "x")], "conv_id long, turn int, role string, text string").selectExpr("*", "1 as formatted", "2 as parts")
    assert {row["conv_id"]: row["n_turns"] for row in chat_digests(turns).collect()} == {None: 2, 1: 2}
    assert chat_digests(turns.limit(0)).count() == 0
    assert formatted(turns, text_part(F.col("text"))).count() == 4
