"""The corpus pipeline drops what each stage is for and keeps the clean documents."""

from __future__ import annotations

import corpus_pipeline
from tests.conftest import data_dir
from tests.llm.rows import documents, prose


def test_pipeline_on_planted_documents(spark, scratch):
    """All texts, labels and the insult are made up for the test."""
    texts = {i: prose(i, 60) for i in range(300)}
    junk = {i for i in texts if i % 10 == 3}
    toxic = {i for i in texts if i % 10 == 7}
    texts |= {i: " ".join(w + "%%%" for w in texts[i].split()) for i in junk}
    texts |= {i: texts[i] + " you rotten scoundrel " + prose(i + 5000, 5) for i in toxic}
    texts |= {1000: texts[0], 1001: texts[0].upper(), 1002: texts[1] + " " + prose(9999, 12), 1003: None}
    docs = documents(spark, list(texts.items()))
    docs.write.parquet(scratch + "/documents.parquet")
    spark.createDataFrame([(i, int(i not in junk), int(i in toxic)) for i in range(200)],
                          "doc_id long, quality int, toxic int").write.parquet(scratch + "/labels.parquet")
    spark.createDataFrame([(1, prose(9999, 12))], "item_id long, text string").write.parquet(scratch + "/benchmark.parquet")
    kept = {d for row in corpus_pipeline.run(spark, scratch).collect() for d in row.doc_ids}
    assert kept == set(texts) - junk - toxic - {1000, 1001, 1002}


def test_every_stage_takes_odd_rows(spark):
    docs = spark.read.parquet(data_dir("odd") + "/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, data_dir("odd"))
        assert out.columns == docs.columns and 500 < out.count() < docs.count()
        assert stage(spark, docs.limit(0), data_dir("odd")).count() == 0
