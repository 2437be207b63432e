from pyspark.sql import functions as F

from duebook.llm.jobs import quality_of
from duebook.llm.quality import with_sites


def test_held_out_labels(spark, tables_root):
    folder = f"{tables_root}/sf0.1"
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    held = F.xxhash64("doc_id") % 4 == 0
    found = quality_of(docs, labels.filter(~held)).join(labels.filter(held), "doc_id").selectExpr("kept", "quality = 0 or toxic = 1 as bad").collect()
    assert len(found) > 500
    assert sum(not row["kept"] for row in found if row["bad"]) >= 0.9 * sum(row["bad"] for row in found)
    assert sum(row["kept"] for row in found if not row["bad"]) >= 0.99 * sum(not row["bad"] for row in found)


def test_small_sites_are_drawn_to_the_level_above(spark):
    """Half of the texts on large site a are bad, few elsewhere; sites b and c have one text each."""
    rows = [(k, "a", "x", 0.9 if k % 2 else 0.1) for k in range(400)] + [(1000 + k, f"s{k % 20}", "x", 0.1) for k in range(400)] + [(2000, "b", "x", 0.5), (2001, "a", "y", 0.5)]
    found = {row["id"]: row for row in with_sites(spark.createDataFrame(rows, "id long, host string, path string, evidence double")).collect()}
    assert found[1]["site_share"] > 0.45 and found[1000]["site_share"] < 0.15
    assert found[1000]["site_share"] < found[2000]["site_share"] < found[2001]["site_share"]
    assert found[2000]["bad_share"] < found[2001]["bad_share"]


def test_odd_rows(spark, odd_documents):
    labels = spark.createDataFrame([(1, 1, 0), (8, 0, 0), (3, None, None), (None, 0, 1), (1, 1, 0), (99, 0, 0)], "doc_id long, quality int, toxic int").selectExpr("*", "'x' as text", "1 as id")
    assert quality_of(odd_documents, labels).count() == odd_documents.count()
    assert {row["kept"] for row in quality_of(odd_documents, labels.limit(0)).collect()} == {True}
    assert quality_of(odd_documents.limit(0), labels).count() == 0


def test_bad_folder_on_a_clean_host(spark):
    """Made-up files with the same plain text: what differs is the folder around them."""
    rows = [(k, "toxic junk" if k % 40 < 20 and k % 3 else "plain words here", "host", "bad" if k % 40 < 20 else "good") for k in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, folder string")
    labels = docs.selectExpr("doc_id", "int(text != 'toxic junk') as quality", "0 as toxic").filter("doc_id < 1000")
    shares = quality_of(docs, labels, "folder").join(docs, "doc_id").filter("text = 'plain words here'").groupBy("folder").avg("site_share").collect()
    by_folder = {row["folder"]: row[1] for row in shares}
    assert by_folder["bad"] > 0.5 and by_folder["good"] < 0.1
