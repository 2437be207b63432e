import random
import re

from duebook.llm.jaccard import near_duplicates


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    width = min(5, len(words))
    return {tuple(words[k : k + width]) for k in range(len(words) - width + 1)} if words else set()


def expected(rows):
    sets = {key: shingles(text) for key, text in rows}
    root = {key: key for key in sets}

    def top(key):
        while root[key] != key:
            key = root[key]
        return key

    keys = sorted(sets)
    for a in keys:
        for b in keys:
            if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
                x, y = sorted((top(a), top(b)))
                root[y] = x
    return {key: (len(sets[key]), top(key)) for key in keys}


def found(docs):
    return {row["doc_id"]: (row["n_shingles"], row["component_id"]) for row in near_duplicates(docs).collect()}


def variants(seed):
    """Texts of many lengths with a few words changed, so that many pairs lie close to the threshold."""
    pick = random.Random(seed)
    rows = []
    for _ in range(40):
        words = [f"w{pick.randrange(60)}" for _ in range(pick.choice([1, 3, 5, 6, 9, 14, 30, 90]))]
        for _ in range(pick.randrange(1, 9)):
            rows.append((len(rows) * 7 % 1009, " ".join(words)))
            if pick.random() < 0.7:
                words = list(words)
                words[pick.randrange(len(words))] = f"w{pick.randrange(60)}"
            if pick.random() < 0.3:
                words = [*words, "End"]
    return rows


def test_every_link_is_found(spark):
    for seed in (1, 2):
        rows = variants(seed)
        assert found(spark.createDataFrame(rows, "doc_id long, text string")) == expected(rows)


def test_whole_table(spark, tables_root):
    docs = spark.read.parquet(f"{tables_root}/sf0.01/documents.parquet")
    assert found(docs) == expected(docs.select("doc_id", "text").collect())


def test_odd_rows(odd_documents):
    rows = near_duplicates(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    assert sorted((row["doc_id"], row["component_id"]) for row in rows if row["doc_id"]) == [(1, 1), (1, 1), (2, 1), (3, 3), (4, 4), (5, 5), (6, 6), (7, 6), (8, 8)]
    assert near_duplicates(odd_documents.limit(0)).count() == 0
