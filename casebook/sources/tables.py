"""Reading the input tables.

Every input is a Parquet table named after its content, stored as
``<folder>/<name>.parquet``.  Reads are lazy; Spark prunes columns and pushes
filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CONVICTION_RECORDS = "conviction_records"
VICTIM_RECORDS = "victim_records"
INTAKE_LINES = "intake_lines"
CENSUS_EXTRACT = "census_extract"
COHORT_REQUESTS = "cohort_requests"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazy DataFrame over the Parquet table ``name`` in ``folder``."""
    return spark.read.parquet(table_path(folder, name))
