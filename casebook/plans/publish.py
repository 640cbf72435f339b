"""Jobs that publish tables: the ETL, the reports and the CSV export.

Every output replaces its previous contents whole (overwrite), so a rerun on
the same input writes the same rows.  Later steps read the written tables
back instead of recomputing them, which also cuts the lineage: a lost
executor costs a re-read, not a rerun of the ETL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.operators import reports
from casebook.plans.etl import CONVICTIONS, Layout, normalise


@dataclass
class Published:
    """Paths of the tables one ETL run wrote."""

    sentences: str
    people: str
    population: str | None = None


def write_table(df: DataFrame, path: str) -> str:
    """Overwrite ``path`` with ``df`` as Parquet."""
    df.write.mode("overwrite").parquet(path)
    return path


def run_etl(
    spark: SparkSession,
    raw: DataFrame,
    out_dir: str,
    population: DataFrame | None = None,
    layout: Layout = CONVICTIONS,
) -> Published:
    """Normalise ``raw`` and write sentences, people (and population) under ``out_dir``.

    People are rolled up from the written sentences, so the charge pipeline
    runs once.
    """
    tables = normalise(raw, layout)
    sentences = write_table(tables.sentences, f"{out_dir}/sentences")
    from casebook.operators.rollups import people_rollup

    people_df = people_rollup(spark.read.parquet(sentences), layout.person_fields)
    people = write_table(people_df, f"{out_dir}/people")
    pop = write_table(population, f"{out_dir}/population") if population is not None else None
    return Published(sentences, people, pop)


def write_report(
    spark: SparkSession,
    people: DataFrame,
    population: DataFrame,
    out_dir: str,
    as_of=None,
    k: int = 8,
    time_served: bool = True,
) -> dict[str, str]:
    """Write the report's distributions over ``people``; returns their paths."""
    outputs = {
        "charge_frequency": reports.charge_frequency(people),
        "parish_counts": reports.parish_counts(people, population),
        "age_histogram": reports.age_histogram(people),
        "top_parish_age_histogram": reports.top_parish_age_histogram(people, population, k=k),
    }
    if time_served:
        outputs["time_served_histogram"] = reports.time_served_histogram(people, as_of=as_of)
    return {name: write_table(df, f"{out_dir}/{name}") for name, df in outputs.items()}


def _csv_text(df: DataFrame) -> DataFrame:
    """Columns as CSV text: dates ISO, whole doubles without ``.0``."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        kind = field.dataType.simpleString()
        if kind in ("double", "float"):
            whole = F.when(c == F.floor(c), F.floor(c).cast("long").cast("string"))
            c = F.coalesce(whole, c.cast("string"))
        elif kind == "date":
            c = F.date_format(c, "yyyy-MM-dd")
        else:
            c = c.cast("string")
        cols.append(c.alias(field.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str) -> str:
    """Overwrite ``path`` with a headed CSV folder; null is an empty field."""
    (
        _csv_text(df)
        .write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("quote", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", '""')
        .csv(path)
    )
    return path


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed CSV folder back as text columns; empty fields are null."""
    return (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
