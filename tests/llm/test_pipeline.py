"""Pipeline stages on tables whose files are cut differently from one read to the next."""

import random

import pytest

import corpus_pipeline
from tests.llm.rows import invented

CUT = {"spark.sql.files.openCostInBytes": "0", "spark.sql.files.minPartitionNum": "1"}


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_near_duplicates, corpus_pipeline.drop_benchmark_leaks])
def test_rows_keep_their_numbers(spark, tmp_path, stage):
    rng = random.Random(8)
    texts = [invented(rng, 80, 4000) for _ in range(40)]
    copied = [*texts, *texts[:20]] if stage is corpus_pipeline.drop_near_duplicates else texts
    docs = spark.createDataFrame(list(enumerate(copied)), "doc_id int, text string").repartition(6)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(list(enumerate(texts[30:])), "item_id int, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    kept = stage(spark, spark.read.parquet(f"{tmp_path}/documents.parquet"), str(tmp_path))
    before = {k: spark.conf.get(k, None) for k in CUT}
    try:
        for k, v in CUT.items():
            spark.conf.set(k, v)
        found = sorted(r.text for r in kept.collect())
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert found == sorted(texts if stage is corpus_pipeline.drop_near_duplicates else texts[:30])
