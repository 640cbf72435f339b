"""Sentences enriched with official parish names, population and time served."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.functions.bands import population_band
from casebook.functions.text import blank_to_null, merge_attempt_labels, normalize_parish

DAYS_PER_YEAR = 365.25


def as_of_column(as_of: dt.date | str | Column | None) -> Column:
    """The day "today" means; ``None`` is the current date."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of
    return F.lit(as_of).cast("date")


def days_served(conviction_date: Column | str, as_of) -> Column:
    """Days from conviction to ``as_of``; null without a date."""
    return F.datediff(as_of_column(as_of), F.col(conviction_date) if isinstance(conviction_date, str) else conviction_date).cast("long")


def years_served(conviction_date: Column | str, as_of) -> Column:
    """Days served / 365.25, rounded half to even to whole years."""
    return F.bround(days_served(conviction_date, as_of) / F.lit(DAYS_PER_YEAR)).cast("long")


def population_lookup(population: DataFrame) -> DataFrame:
    """Population rows keyed by parish name for the enrichment join."""
    return population.select(
        F.col("parish"), F.col("geoid"), F.col("estimate").alias("pop_estimate")
    )


def with_population(df: DataFrame, population: DataFrame) -> DataFrame:
    """Left join on the exact ``parish`` text, adding geoid, estimate and band."""
    joined = df.join(population_lookup(population), "parish", "left")
    label, order = population_band("pop_estimate")
    return joined.withColumns({"pop_estimate_cat": label, "pop_estimate_order": order})


def enriched_sentences(sentences: DataFrame, population: DataFrame, as_of=None) -> DataFrame:
    """Sentences with clean parish names, population band and time served.

    ``parish`` is title-cased, suffixed with `` Parish`` and repaired;
    ``charge_clean_full`` reads ``Attempted X`` for ``Attempt; X``; the
    population of the parish comes from a left join on that exact name.
    """
    base = sentences.withColumns(
        {
            "parish": normalize_parish("parish"),
            "charge_clean_full": merge_attempt_labels("charge_clean_full"),
        }
    )
    out = with_population(base, population).withColumns(
        {
            "time_inc_days": days_served("conviction_date", as_of),
            "time_inc_years": years_served("conviction_date", as_of),
        }
    )
    return out.select(
        "id",
        "sentence_id",
        "jdc",
        "parish",
        "age",
        "conviction_date",
        "charge",
        "state_crime_id",
        "charge_clean_full",
        "geoid",
        "pop_estimate",
        "pop_estimate_cat",
        "pop_estimate_order",
        "time_inc_days",
        "time_inc_years",
    )


def parish_name_map(raw: DataFrame, population: DataFrame, parish_col: str = "parish") -> DataFrame:
    """Every raw parish spelling, its normalised name and whether it joins."""
    counts = raw.select(blank_to_null(parish_col).alias("raw_parish")).groupBy("raw_parish").agg(
        F.count(F.lit(1)).alias("records")
    )
    named = counts.withColumn("parish", normalize_parish("raw_parish"))
    joined = named.join(population_lookup(population), "parish", "left")
    return joined.select(
        "raw_parish",
        "parish",
        "geoid",
        "pop_estimate",
        F.col("geoid").isNotNull().alias("matched"),
        "records",
    )
