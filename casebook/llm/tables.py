"""Reading the input tables and storing intermediate ones."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession

from casebook.session import shared_dir

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXT_ROWS = 2_000


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of the folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


@contextmanager
def text_batches(spark: SparkSession) -> Iterator[None]:
    """Hand at most ``TEXT_ROWS`` rows at once to Python while a job over whole texts runs.

    A batch is held several times, by the executor and by its Python worker, and
    the usual number of rows is meant for rows of a few numbers.
    """
    before = spark.conf.get(BATCH_ROWS)
    usual = int(before)
    spark.conf.set(BATCH_ROWS, str(min(usual, TEXT_ROWS) if usual > 0 else TEXT_ROWS))
    try:
        yield
    finally:
        spark.conf.set(BATCH_ROWS, before)


def stored(df: DataFrame, name: str, texts: bool = False) -> DataFrame:
    """Write ``df`` to the cluster's shared folder once and read it from there.

    Later steps then start from files that outlive any executor, and the rows
    are computed a single time.  ``texts`` says that Python works on whole texts
    for it, so they go there in smaller batches.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/casebook-llm/{name}-{uuid.uuid4().hex}"
    with text_batches(spark) if texts else nullcontext():
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
