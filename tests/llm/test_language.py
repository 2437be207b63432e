from duebook.llm.jobs import document_languages
from duebook.llm.language import UNDECIDED, identify, learn


def test_held_out_documents(spark, tables_root):
    folder = f"{tables_root}/sf0.01"
    lang = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, folder).join(lang, "doc_id").filter("held_out and lang is not null").collect()
    assert len(rows) > 150
    assert sum(row["lang_pred"] == row["lang"] for row in rows) >= 0.97 * len(rows)
    assert all(0 <= row["score"] <= 1 for row in rows)


def test_odd_rows(odd_documents):
    model = learn(odd_documents)
    found = {row["doc_id"]: (row["lang_pred"], row["score"]) for row in identify(odd_documents, model).collect()}
    assert found[2][0] == found[6][0] == "en"
    assert found[3] == found[4] == found[5] == found[8] == (UNDECIDED, 0.0)
    assert identify(odd_documents, model).count() == odd_documents.count()
    assert identify(odd_documents.limit(0), model).count() == 0
    assert {row["lang_pred"] for row in identify(odd_documents, learn(odd_documents.limit(0))).collect()} == {UNDECIDED}


def test_letters_that_stand_alone(spark, odd_documents):
    docs = spark.createDataFrame([(1, "A."), (2, "x - y"), (3, "7 + 7")], "doc_id long, text string")
    assert {row["doc_id"]: row["lang_pred"] for row in identify(docs, learn(odd_documents)).collect()} == {1: "en", 2: "en", 3: UNDECIDED}


def test_more_than_64_languages(spark):
    """Each made-up language has an alphabet of three letters."""
    letters = [chr(0x4E00 + k) for k in range(3 * 70)]
    rows = [(k, "".join(letters[3 * k : 3 * k + 3]) * 5, f"l{k:02}") for k in range(70)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert all(row["lang_pred"] == f"l{row['doc_id']:02}" for row in identify(docs, learn(docs)).collect())


def test_languages_with_many_letters(spark):
    """A made-up text of 40,000 letters, none of them twice."""
    text = "".join(chr(0x20000 + k) for k in range(40_000))
    model = learn(spark.createDataFrame([(1, text, "zz"), (2, "some words", "en")], "doc_id long, text string, lang string"))
    assert {model.predict(text[k : k + 5])[0] for k in range(0, 40_000, 100)} == {"zz"}
