import pytest

import corpus_pipeline
from duebook.llm.exact_dedup import exact_duplicates
from duebook.llm.jaccard import near_duplicates


def test_every_stage_takes_effect(spark, tables_root):
    folder = f"{tables_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.staged(stage(spark, docs, folder), "stage")
        assert docs.columns == columns
        left.append(docs.count())
    assert left[0] > left[1] > left[2] >= left[3] >= left[4] > left[0] / 3
    assert exact_duplicates(docs).filter("not kept").count() == near_duplicates(docs).filter("doc_id != component_id").count() == 0
    packed = corpus_pipeline.sequences(spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == left[-1]


@pytest.mark.parametrize("rows", [100, 0])
def test_odd_rows(spark, odd_documents, tables_root, rows):
    docs = odd_documents.limit(rows)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.staged(stage(spark, docs, f"{tables_root}/sf0.001"), "stage")
        assert docs.columns == odd_documents.columns
    ids = [row["doc_id"] for row in docs.select("doc_id").collect()]
    assert len([key for key in ids if key]) == len({key for key in ids if key})
    assert corpus_pipeline.sequences(spark, docs, "").select("doc_id").distinct().count() == len(set(ids))
