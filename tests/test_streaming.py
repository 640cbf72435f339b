"""Streaming and incremental jobs end where the batch jobs are.

Deliveries here are made up for the tests: invented records split into a
few delivery files written one by one into a landing folder.
"""

import datetime as dt
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from casebook.operators import audits
from casebook.operators.cohort import CohortRequest, cohort_summary
from casebook.operators.enrich import enriched_sentences
from casebook.plans.etl import normalise
from casebook.streaming import deliveries
from tests.fixture_records import RECORDS

SCHEMA = (
    "source_file string, line_no long, delivered_at timestamp_ntz, jdc string, parish string, "
    "age string, charge string, conviction_date string"
)


def _records(spark):
    rows = []
    for i, r in enumerate(RECORDS * 2):
        f = f"d{i % 3}.csv" if i < len(RECORDS) else "d0_resend.csv"
        at = dt.datetime(2020, 1, 1 + (i % 3)) if i < len(RECORDS) else dt.datetime(2021, 1, 1)
        rows.append((f, i + 2, at, *r))
    rows.append(rows[0])  # a line loaded twice
    return spark.createDataFrame(rows, SCHEMA)


def _land(df, landing, slices, start=0):
    """Write each slice as its own file, oldest first."""
    for i, cond in enumerate(slices, start):
        df.where(cond).coalesce(1).write.mode("overwrite").parquet(f"{landing}/slice={i}")
        time.sleep(0.05)
        for root, _, files in os.walk(f"{landing}/slice={i}"):
            for name in files:
                os.utime(os.path.join(root, name), (1_000_000 + i, 1_000_000 + i))


def _people(df):
    return sorted(tuple(r) for r in df.select("jdc", "parish", "age", "charge", "charge_clean_full").collect())


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="casebook-stream-")


def test_streaming_etl_ends_at_batch_result(spark, scratch):
    raw = _records(spark)
    files = [r.source_file for r in raw.select("source_file").distinct().orderBy("source_file").collect()]
    _land(raw, f"{scratch}/landing", [F.col("source_file") == f for f in files])
    stream = deliveries.read_deliveries(spark, f"{scratch}/landing", raw.schema, 1)
    deliveries.start_conviction_etl(stream, f"{scratch}/state").awaitTermination()
    got = spark.read.parquet(f"{scratch}/state/tables/people")
    want = normalise(raw).people
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())


def test_tables_are_built_once_from_what_has_landed(spark, scratch, monkeypatch):
    raw = _records(spark)
    lines = [r.line_no for r in raw.select("line_no").distinct().orderBy("line_no").collect()]
    _land(raw, f"{scratch}/landing", [F.col("line_no") == n for n in lines[:7]])
    seen = []
    monkeypatch.setattr(deliveries, "run_etl", lambda spark, rows, *_, **__: seen.append(rows.count()))

    def run():
        stream = deliveries.read_deliveries(spark, f"{scratch}/landing", raw.schema, 1)
        deliveries.start_conviction_etl(stream, f"{scratch}/state").awaitTermination()

    run()
    stored = raw.where(F.col("line_no").isin(lines[:7])).count()
    assert seen == [stored]
    run()
    assert seen == [stored]  # nothing new
    _land(raw, f"{scratch}/landing", [F.col("line_no") == lines[7]], start=7)
    run()
    assert seen == [stored, raw.where(F.col("line_no").isin(lines[:8])).count()]


def test_a_standing_question_is_answered_once_over_what_has_landed(spark, scratch, monkeypatch):
    raw = _records(spark)
    files = [r.source_file for r in raw.select("source_file").distinct().collect()]
    _land(raw, f"{scratch}/landing", [F.col("source_file") == f for f in files])
    population = spark.createDataFrame([("1", "Caddo Parish", 5)], "geoid string, parish string, estimate long")
    request = CohortRequest(as_of=dt.date(2025, 1, 1))
    asked, summary = [], deliveries.cohort.cohort_summary
    monkeypatch.setattr(deliveries.cohort, "cohort_summary", lambda *given: asked.append(given) or summary(*given))
    stream = deliveries.read_deliveries(spark, f"{scratch}/landing", raw.schema, 1)
    deliveries.start_cohort_summary(stream, f"{scratch}/state", population, request)
    enriched = enriched_sentences(normalise(raw).sentences, population, request.as_of)
    assert len(asked) == 1
    assert spark.read.parquet(f"{scratch}/state/summary").collect() == summary(enriched, request).collect()


def test_a_long_backlog_takes_few_batches():
    assert deliveries.files_per_batch(24) == 4
    assert all(-(-n // deliveries.files_per_batch(n)) <= 24 for n in (97, 158, 1500, 90_000))


def test_updates_of_a_batch_are_one_file(spark, scratch):
    raw = _records(spark)
    _land(raw, f"{scratch}/landing", [F.lit(True)])
    stream = deliveries.read_deliveries(spark, f"{scratch}/landing", raw.schema, 1)
    deliveries.start_parish_counts(stream, f"{scratch}/state").awaitTermination()
    assert len(spark.read.parquet(f"{scratch}/state/updates").inputFiles()) == 1


def test_streaming_quality_counts_late_rows(spark, scratch):
    raw = _records(spark)
    # d1.csv arrives in two parts, the second after other files
    slices = [
        (F.col("source_file") == "d1.csv") & (F.col("line_no") < 6),
        F.col("source_file") == "d0.csv",
        (F.col("source_file") == "d1.csv") & (F.col("line_no") >= 6),
        F.col("source_file").isin("d2.csv", "d0_resend.csv"),
    ]
    _land(raw, f"{scratch}/landing", slices)
    stream = deliveries.read_deliveries(spark, f"{scratch}/landing", raw.schema, 1)
    deliveries.start_delivery_quality(stream, f"{scratch}/state").awaitTermination()
    got = sorted(tuple(r) for r in deliveries.delivery_quality_result(spark, f"{scratch}/state").collect())
    want = sorted(tuple(r) for r in audits.delivery_quality(raw).collect())
    assert got == want
