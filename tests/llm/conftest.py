import pytest

LONG = " ".join(f"word{k % 977} and{k % 31}" for k in range(60_000))


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up rows: nulls in every column, empty and very long texts, ties,
    repeated rows, and columns whose names operators may use themselves."""
    rows = [
        (1, "One two three four five six.", "en", "a"), (1, "One two three four five six.", "en", "a"),
        (2, "One two three four five six.", "en", None), (3, None, "en", "a"), (4, "", None, "a"), (5, " \n\t ", "en", "b"),
        (None, "A text without an id.", "en", "b"), (None, None, None, None), (6, LONG, "en", "a"), (7, LONG, "en", "a"), (8, "!?", "en", "b"),
    ]
    kept = "doc_id long, text string, lang string, source string"
    docs = spark.createDataFrame(rows, kept)
    clashing = ("id", "digest", "n", "rank", "place", "path", "host", "group", "length", "file", "spans", "item", "window", "part", "kept", "score", "offset")
    return docs.selectExpr("*", *(f"cast(null as string) `{name}`" for name in clashing))
