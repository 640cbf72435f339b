"""Stages of the corpus pipeline on small invented documents."""

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from casebook.llm.tables import BATCH_ROWS, TEXT_ROWS, stored

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_benchmark_texts_go_with_and_without_an_id(spark, tmp_path):
    passage = " ".join(f"word{i}" for i in range(30))
    spark.createDataFrame([("q1", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, passage, "en", "a", 1), (None, passage, "en", "a", 2), (None, "clean text", "en", "a", 3), (1, "clean too", None, None, None), (2, None, "en", "a", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = corpus_pipeline.drop_benchmark_texts(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(rows[2:], key=str)


def test_whole_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.record_batch([pa.array([len(batch)])], names=["rows"])

    usual = spark.conf.get(BATCH_ROWS)
    rows = spark.range(3 * TEXT_ROWS, numPartitions=1).select(F.lit("some text").alias("text"))
    found = [r.rows for r in stored(rows.mapInArrow(sizes, "rows long"), "batch-sizes", texts=True).collect()]
    assert sum(found) == 3 * TEXT_ROWS
    assert max(found) <= TEXT_ROWS
    assert spark.conf.get(BATCH_ROWS) == usual
