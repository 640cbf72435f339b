"""Reading delivery files straight from storage.

``delivery_lines`` turns raw CSV files into the ``(file_name, line_no, line)``
layout that :mod:`casebook.sources.intake` parses per file header.  Line
numbers are counted across the whole file even when Spark splits a large
file over several tasks: rows are ordered by (file, split start, position in
split) and numbered without a global sort task.

``read_csv_deliveries`` reads files that share one header layout with
Spark's CSV reader and cleans the column names the same way as the intake
header map.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.operators.numbering import number_rows


def delivery_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """One row per text line of the files at ``paths``: file_name, line_no, line."""
    raw = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"),
    )
    numbered = number_rows(raw, ["file_name", "_split", "_pos"], name="_n")
    first = numbered.groupBy("file_name").agg(F.min("_n").alias("_first"))
    return numbered.join(first, "file_name").select(
        "file_name", (F.col("_n") - F.col("_first") + 1).alias("line_no"), "line"
    )


def clean_name(name: str) -> str:
    """Snake-case one header name, as the intake header map does."""
    n = name.replace("%", "percent").replace("#", "number")
    n = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", n)
    n = re.sub(r"[^A-Za-z0-9]+", "_", n).strip("_")
    return n.lower()


def clean_column_names(df: DataFrame) -> DataFrame:
    """Unique snake_case column names; repeats get ``_2``, ``_3`` ..."""
    seen: dict[str, int] = {}
    names = []
    for col in df.columns:
        base = clean_name(col)
        seen[base] = seen.get(base, 0) + 1
        names.append(base if seen[base] == 1 else f"{base}_{seen[base]}")
    return df.toDF(*names)


def read_csv_deliveries(spark: SparkSession, paths: str | list[str], drop_prefix: str = "time_spent") -> DataFrame:
    """Headed CSV files of one layout as raw records (all columns text).

    Unquoted ``NA`` is null and unquoted fields lose edge spaces; ``""``
    inside a quoted field is one quote.  Columns whose clean name starts with
    ``drop_prefix`` are dropped; ``source_file`` names each row's file.
    """
    df = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("nullValue", "NA")
        .option("ignoreLeadingWhiteSpace", True)
        .option("ignoreTrailingWhiteSpace", True)
        .option("inferSchema", False)
        .csv(paths)
    )
    df = clean_column_names(df)
    keep = [c for c in df.columns if not c.startswith(drop_prefix)]
    return df.select(*keep, F.col("_metadata.file_path").alias("source_file"))
