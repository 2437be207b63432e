import hashlib
import re
from collections import defaultdict

from pyspark.sql import functions as F

from duebook.llm.exact_dedup import exact_duplicates


def expected(rows):
    groups = defaultdict(list)
    for key, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), key))
    return {
        (key, hashlib.sha256(same.encode()).hexdigest(), min(group)[1], len(group), key == min(group)[1])
        for same, group in groups.items() for _, key in group
    }


def found(docs, **more):
    return {tuple(row) for row in exact_duplicates(docs, **more).select("doc_id", "digest", "keep_id", "group_size", "kept").collect()}


ROWS = [(1, "a b"), (2, "ab"), (3, "a  b"), (4, "ab\n\n"), (5, None), (6, ""), (7, " \t"), (8, "a b"), (9, "É x"), (10, "Éx"), (11, "alone")]


def test_equal_texts_form_groups_and_the_longest_stays(spark):
    assert found(spark.createDataFrame(ROWS, "doc_id long, text string")) == expected(ROWS)


def test_whole_table(spark, tables_root):
    docs = spark.read.parquet(f"{tables_root}/sf0.01/documents.parquet")
    assert found(docs) == expected(docs.select("doc_id", "text").collect())


def test_texts_that_share_a_digest_are_told_apart(spark):
    got = found(spark.createDataFrame(ROWS, "doc_id long, text string"), digest=lambda text: F.lit("same"))
    assert {(key, keep, n, kept) for key, _, keep, n, kept in got} == {(key, keep, n, kept) for key, _, keep, n, kept in expected(ROWS)}


def test_odd_rows(odd_documents):
    rows = exact_duplicates(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    kept = [row["doc_id"] for row in rows if row["kept"]]
    assert sorted(kept, key=str) == [1, 1, 5, 6, 8, None]
    assert exact_duplicates(odd_documents.limit(0)).count() == 0
