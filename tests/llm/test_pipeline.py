import re

import corpus_pipeline
from tests.llm.conftest import prose


def test_pipeline_keeps_clean_documents_and_one_of_each_copy(spark, documents, tmp_path):
    clean = [prose(i, 120 + i) for i in range(60)]
    junk = [re.sub(" ", "!! ", prose(500 + i, 100)).upper() for i in range(40)]
    texts = clean + junk + [clean[3]] * 5 + [clean[4].replace(clean[4].split()[50], "changed", 1)] + [None, ""]
    folder = str(tmp_path)
    documents(texts).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 60), 0) for i in range(100)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    rows = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in rows} == set(range(60))
    assert all(r.batch for r in rows)


def test_stages_keep_the_columns_and_survive_odd_rows(spark, odd, nothing, tmp_path):
    labels = [(1, 1, 0), (3, 0, 1)]
    folder = str(tmp_path)
    odd.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    for docs in (odd, nothing):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, docs, folder).columns == docs.columns
        assert corpus_pipeline.STAGES[-1][1](spark, docs, folder).count() >= docs.count()
