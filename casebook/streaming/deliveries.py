"""Structured Streaming jobs over delivery files landing in a folder.

Deliveries arrive as Parquet files in a landing folder; the file source
picks them up oldest first, ``files_per_batch`` at a time, and the stream's
checkpoint records which files were consumed, so a restarted job resumes
where it stopped.

Two kinds of state are used:

* Spark's own state store for running aggregates (counts per parish, quality
  counts per file).  Only the rows a micro-batch changed are emitted (update
  mode) and appended to an update log; the current answer is the latest row
  per key.
* For results that depend on the whole table (record ids follow file order,
  labels are filled across people), every micro-batch is appended to a raw
  store keyed by batch id and the tables are rebuilt from it.  Writing a
  batch's folder again on replay makes the append idempotent.  A run that works
  off what has landed builds the tables once, when all of it is stored; a run
  without an end does so after each micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from casebook.functions.text import blank_to_null, normalize_parish
from casebook.operators import audits, cohort
from casebook.operators.enrich import enriched_sentences, population_lookup
from casebook.plans.etl import CONVICTIONS, Layout
from casebook.plans.publish import run_etl, write_table
from casebook.sources import intake


def read_deliveries(
    spark: SparkSession, landing: str, schema: StructType, files_per_batch: int = 1
) -> DataFrame:
    """Streaming DataFrame over the Parquet delivery files in ``landing``."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


def files_per_batch(files: int, least: int = 4, most_batches: int = 24) -> int:
    """How many of ``files`` waiting deliveries one micro-batch takes.

    A micro-batch has a fixed cost, however small its files are.  A long backlog
    is therefore worked off in at most ``most_batches``.
    """
    return max(least, -(-files // most_batches))


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id:012d}"


def _start(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    state_dir: str,
    output_mode: str = "append",
    available_now: bool = True,
) -> StreamingQuery:
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handler)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _append_raw(batch: DataFrame, state_dir: str, batch_id: int) -> None:
    """Store a micro-batch under its batch id."""
    batch.write.mode("overwrite").parquet(_batch_path(f"{state_dir}/raw", batch_id))


def _start_rebuilding(
    stream: DataFrame, state_dir: str, rebuild: Callable[[DataFrame], object], available_now: bool
) -> StreamingQuery:
    """Store every micro-batch and call ``rebuild`` with all rows received so far.

    With ``available_now`` that is done once, after the last micro-batch: the
    query has ended, and ``rebuild`` has seen every row, when this returns.
    A run without an end rebuilds after each micro-batch.
    ``covered`` keeps how many rows the last rebuild saw: a run stopped before
    its last rebuild makes up for it when it is started again.
    """

    def covered(spark: SparkSession) -> int:
        seen = _read_if_present(spark, f"{state_dir}/covered")
        return (seen.agg(F.max("rows")).first()[0] or 0) if seen is not None else 0

    def refresh(spark: SparkSession) -> None:
        stored = _read_if_present(spark, f"{state_dir}/raw")
        if stored is None:
            return
        raw = stored.drop("batch")
        rows = raw.count()
        seen = covered(spark)
        if not seen or rows > seen:
            rebuild(raw)
            write_table(spark.range(1).select(F.lit(rows).cast("long").alias("rows")), f"{state_dir}/covered")

    def handle(batch: DataFrame, batch_id: int) -> None:
        _append_raw(batch, state_dir, batch_id)
        if not available_now:
            refresh(batch.sparkSession)

    query = _start(stream, handle, state_dir, available_now=available_now)
    if available_now:
        query.awaitTermination()
        refresh(stream.sparkSession)
    return query


def start_conviction_etl(
    stream: DataFrame,
    state_dir: str,
    population: DataFrame | None = None,
    layout: Layout = CONVICTIONS,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep sentences and people tables under ``state_dir/tables`` current.

    Each rebuild makes the tables equal the batch ETL over every record
    received so far, so ids that shift and labels filled from later records
    are corrected.  With ``available_now`` this returns when all has been read.
    """
    if population is not None:
        write_table(population, f"{state_dir}/tables/population")

    def rebuild(raw: DataFrame) -> None:
        run_etl(raw.sparkSession, raw, f"{state_dir}/tables", layout=layout)

    return _start_rebuilding(stream, state_dir, rebuild, available_now)


def start_cohort_summary(
    stream: DataFrame,
    state_dir: str,
    population: DataFrame,
    request: cohort.CohortRequest,
    available_now: bool = True,
) -> StreamingQuery:
    """Answer one standing cohort question over everything received so far.

    The answer is renewed after each micro-batch.  With ``available_now`` it is
    given once, over all that has landed, and this returns then.
    """
    pop_path = write_table(population, f"{state_dir}/population")

    def rebuild(raw: DataFrame) -> None:
        spark = raw.sparkSession
        written = run_etl(spark, raw, f"{state_dir}/tables")
        enriched = enriched_sentences(spark.read.parquet(written.sentences), spark.read.parquet(pop_path), request.as_of)
        write_table(cohort.cohort_summary(enriched, request), f"{state_dir}/summary")

    return _start_rebuilding(stream, state_dir, rebuild, available_now)


def _update_log_handler(state_dir: str) -> Callable[[DataFrame, int], None]:
    def handle(updates: DataFrame, batch_id: int) -> None:
        # a few changed keys: one file, not one for each partition of the state
        updates.repartition(1).write.mode("overwrite").parquet(_batch_path(f"{state_dir}/updates", batch_id))

    return handle


def latest_updates(spark: SparkSession, state_dir: str, key: str) -> DataFrame:
    """Current value per key: the row from the latest batch of the update log."""
    log = spark.read.parquet(f"{state_dir}/updates")
    values = [c for c in log.columns if c not in (key, "batch")]
    latest = log.groupBy(key).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_v"))
    return latest.select(key, *[F.col("_v")[c].alias(c) for c in values])


def start_parish_counts(stream: DataFrame, state_dir: str, available_now: bool = True) -> StreamingQuery:
    """Running record counts per normalised parish (state: one row per parish)."""
    counts = (
        stream.select(normalize_parish(blank_to_null("parish")).alias("parish"))
        .groupBy("parish")
        .agg(F.count(F.lit(1)).alias("records"))
    )
    return _start(counts, _update_log_handler(state_dir), state_dir, "update", available_now)


def parish_counts_result(spark: SparkSession, state_dir: str, population: DataFrame) -> DataFrame:
    """Current parish counts with whether the population table knows the name."""
    counts = latest_updates(spark, state_dir, "parish")
    joined = counts.join(population_lookup(population).select("parish", "geoid"), "parish", "left")
    return joined.select("parish", "records", F.col("geoid").isNotNull().alias("matched"))


def start_delivery_quality(stream: DataFrame, state_dir: str, available_now: bool = True) -> StreamingQuery:
    """Per-file quality counts; late rows of a file keep updating its counts."""
    quality = audits.delivery_quality(stream)
    return _start(quality, _update_log_handler(state_dir), state_dir, "update", available_now)


def delivery_quality_result(spark: SparkSession, state_dir: str) -> DataFrame:
    return latest_updates(spark, state_dir, "source_file").select(
        "source_file", "delivered_at", "rows", "blank_charge", "blank_parish", "bad_age", "bad_date"
    )


def start_intake_scan(stream: DataFrame, state_dir: str, available_now: bool = True) -> StreamingQuery:
    """Parse CSV lines as they arrive; lines wait until their file's header has arrived.

    Per micro-batch: header lines are added to the header store; the batch's
    data lines plus the lines still waiting are parsed against every known
    header; parsed and quarantined lines are appended to their outputs and
    the lines whose header is still missing become the new waiting set.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.where(F.col("line_no") == 1).write.mode("overwrite").parquet(
            _batch_path(f"{state_dir}/headers", batch_id)
        )
        headers = spark.read.parquet(f"{state_dir}/headers").drop("batch")
        lines = batch.where(F.col("line_no") > 1)
        previous = _read_if_present(spark, _batch_path(f"{state_dir}/waiting", batch_id - 1))
        if previous is not None:
            lines = lines.unionByName(previous)
        lines = lines.persist()
        known = headers.select("file_name").distinct()
        ready = lines.join(known, "file_name", "left_semi")
        waiting = lines.join(known, "file_name", "left_anti")
        both = ready.unionByName(headers)
        parsed = intake.parsed_lines(both).persist()
        intake.records(parsed).write.mode("overwrite").parquet(_batch_path(f"{state_dir}/parsed", batch_id))
        intake.quarantine(parsed).write.mode("overwrite").parquet(_batch_path(f"{state_dir}/rejects", batch_id))
        parsed.unpersist()
        waiting.write.mode("overwrite").parquet(_batch_path(f"{state_dir}/waiting", batch_id))
        lines.unpersist()

    return _start(stream, handle, state_dir, available_now=available_now)


def _read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def intake_scan_result(spark: SparkSession, state_dir: str) -> DataFrame:
    return spark.read.parquet(f"{state_dir}/parsed").drop("batch")


def intake_rejects_result(spark: SparkSession, state_dir: str) -> DataFrame:
    """Broken lines so far, and those still waiting for the header of their file."""
    broken = spark.read.parquet(f"{state_dir}/rejects").drop("batch")
    waiting = spark.read.parquet(f"{state_dir}/waiting")
    latest = waiting.where(F.col("batch") == waiting.agg(F.max("batch")).scalar()).drop("batch")
    # a later batch leaves no rows here once every line's header has come
    headers = spark.read.parquet(f"{state_dir}/headers").select("file_name").distinct()
    return broken.unionByName(intake.csv_rejects(latest.join(headers, "file_name", "left_anti")))
