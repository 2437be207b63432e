from pyspark.sql import functions as F

from duebook.llm.decontamination import NAME, _windows, contaminated

ITEM = "A train leaves Oxford at 9 and travels 120 km in 2 hours before it stops; how fast did the train go on its way to Oxford?"
AGAIN = "A train leaves Leeds at 7 and travels 300 km in 5 hours before it stops; how fast did the train go on its way to Leeds?"
MIXED = "A train leaves Leeds at 7 and travels 300 km in 5 hours before it stops; how fast did the train go on its way to Derby?"
PLAIN = "Which of the following words best describes the colour of a clear sky during an ordinary summer afternoon"


def found(spark, docs, items):
    rows = contaminated(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id string, text string"))
    return {(row["doc_id"], row["item_id"]): row["changed_slots"] for row in rows.collect()}


def test_questions_asked_anew_are_caught(spark):
    docs = [
        (1, f"Some words first. {ITEM} And more after."), (2, f"We were told: {AGAIN}"), (3, MIXED), (4, f"so {PLAIN.lower()} then"),
        (5, "A train leaves the station and nobody knows how fast it went on its way."), (6, None), (7, ""), (8, PLAIN[:40]),
    ]
    got = found(spark, docs, [("train", ITEM), ("sky", PLAIN), ("short", "What now?"), ("none", None)])
    assert set(got) == {(1, "train"), (2, "train"), (4, "sky")}
    assert got[1, "train"] == got[4, "sky"] == 0 < got[2, "train"]


def test_added_dropped_and_replaced_words(spark):
    """Eighteen words, and thirty made-up ones, with a change near the middle."""
    words, long = PLAIN.split(), [f"{a}{b}" for a in "bcdfgh" for b in ("amo", "elu", "iro", "oty", "uke")]
    docs = [
        (1, " ".join([*words[:9], "really", *words[9:]])), (2, " ".join([*words[:8], *words[9:]])),
        (3, " ".join("other" if k in (9, 19) else word for k, word in enumerate(long))), (4, " ".join([*words[:9], *(["far"] * 40), *words[9:]])),
    ]
    rows = contaminated(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([("sky", PLAIN), ("long", " ".join(long))], "item_id string, text string")).collect()
    assert {(row["doc_id"], row["item_id"]): round(row["share"] * len(long if row["item_id"] == "long" else words)) for row in rows} == {(1, "sky"): len(words), (2, "sky"): len(words) - 1, (3, "long"): 28}


def test_equal_numbers_may_change_apart(spark):
    item = "Tom buys {} apples at the old market and then he buys {} pears from a farmer; how much fruit does he carry home?"
    docs = [(1, item.format(5, 7)), (2, item.format(2, 5)), (3, item.format(4, 4))]
    assert set(found(spark, docs, [("same", item.format(2, 2)), ("other", item.format(2, 3))])) == {(key, name) for key in (1, 2, 3) for name in ("same", "other")}


def test_short_items_and_changed_case(spark):
    short = "What is the capital of France?"
    german = "Der alte Mann kauft im Laden am Markt ein Brot und trägt es durch den Regen zu seiner Frau nach Hause"
    docs = [(1, f"He asked: {short.lower()} Nobody knew."), (2, german.upper()), (3, german.lower()), (4, "What is the capital? Of course, France has one.")]
    assert found(spark, docs, [("short", short), ("german", german)]) == {(1, "short"): 0, (2, "german"): 0, (3, "german"): 0}


def test_every_item_that_a_document_holds_word_for_word(spark, tables_root):
    """A plain search for whole items finds no document that is missed."""
    folder = f"{tables_root}/sf0.01"
    docs, items = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    got = {row["doc_id"] for row in contaminated(docs, items).collect()}
    texts = [text for _, text in items.select("item_id", "text").collect() if text and len(text.split()) >= 8]
    assert {key for key, text in docs.select("doc_id", "text").collect() if any(item in (text or "") for item in texts)} <= got
    assert len(got) < 0.2 * docs.count()


def test_windows_of_several_widths(spark):
    rows = [(1, ["ask", "for", NAME], ["ask", "for", "tom"]), (2, ["ask", "for"], ["ask", "for"]), (3, [], [])]
    texts = spark.createDataFrame(rows, "id long, template array<string>, plain array<string>")
    got = _windows(texts, F.array(F.lit(0), F.lit(2), F.lit(3)), "id").collect()
    assert sorted((row["id"], row["at"], row["verbatim"]) for row in got) == [
        (1, 0, False), (1, 0, False), (1, 0, True), (1, 1, False), (1, 1, True), (2, 0, False)]
    assert len({row["window"] for row in got}) == 5


def test_odd_rows(spark, odd_documents):
    items = spark.createDataFrame([("a", "A text without an id and some more words."), ("b", None), (None, "")], "item_id string, text string").selectExpr("*", "1 as template", "2 as words")
    whole = spark.createDataFrame([(None, None), (None, PLAIN), (None, PLAIN), (1, ITEM), (1, ITEM)], "doc_id long, text string")
    assert contaminated(odd_documents, items).count() == 0
    assert {tuple(row)[:2] for row in contaminated(whole, spark.createDataFrame([("sky", PLAIN), ("train", ITEM)], "item_id string, text string")).collect()} == {(None, "sky"), (1, "train")}
    assert contaminated(odd_documents.limit(0), items).count() == contaminated(odd_documents, items.limit(0)).count() == 0
