"""Fact sheets, conviction rates and name repairs by parish."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casebook.functions.text import MISSING_TEXT, merge_attempt_labels, normalize_parish, trim_unicode
from casebook.operators.enrich import parish_name_map, years_served


def parish_profiles(people: DataFrame, charges: DataFrame, as_of=None) -> DataFrame:
    """Per normalised parish: people, median age and years served, and the most common label.

    A label counts once for each person who has it; of equally common ones the
    smallest is shown.  Exact medians keep a count for each different value, so
    no parish's people are gathered in one task.
    """
    facts = people.select(normalize_parish("parish").alias("parish"), "age", years_served("conviction_date", as_of).alias("years"))
    facts = facts.groupBy("parish").agg(
        F.count(F.lit(1)).alias("people"), F.median("age").alias("median_age"), F.median("years").alias("median_years")
    )
    labelled = charges.where(F.col("charge_clean_full") != MISSING_TEXT)
    # a person has one parish, so repeats of a label fall away before it is normalised
    having = labelled.select("id", "parish", "charge_clean_full").distinct().groupBy("parish", "charge_clean_full")
    counts = having.agg(F.count(F.lit(1)).alias("_n")).groupBy(normalize_parish("parish").alias("parish"), "charge_clean_full")
    counts = counts.agg(F.sum("_n").alias("_n"))
    top = counts.groupBy("parish").agg(F.min(F.struct(-F.col("_n"), F.col("charge_clean_full").alias("label"))).alias("_top"))
    return facts.join(top, "parish", "left").select(
        "parish",
        "people",
        "median_age",
        "median_years",
        F.col("_top.label").alias("top_charge"),
        (-F.col("_top")["col1"]).alias("top_charge_people"),
    )


def parish_conviction_rates(people: DataFrame, yearly_population: DataFrame) -> DataFrame:
    """People convicted per 100,000 inhabitants, for every parish and year with an estimate.

    ``yearly_population`` has ``geoid, parish, estimate, year``.  Parishes without
    convictions in a year keep their row.
    """
    counts = people.groupBy("parish", F.year("conviction_date").alias("year")).agg(F.count(F.lit(1)).alias("_n"))
    named = counts.groupBy(normalize_parish("parish").alias("parish"), "year").agg(F.sum("_n").alias("_people"))
    joined = yearly_population.join(named, ["parish", "year"], "left")
    convicted = F.coalesce("_people", F.lit(0)).cast("long")
    return joined.select(
        "geoid",
        "year",
        "parish",
        convicted.alias("people"),
        F.col("estimate").alias("population"),
        F.try_divide(F.lit(100_000.0) * convicted, F.col("estimate")).alias("rate"),
    )


def parish_spelling_suggestions(raw: DataFrame, population: DataFrame) -> DataFrame:
    """The nearest official name for each raw parish spelling that finds no population row.

    Names are compared by edit distance, without letter case, outer white space
    and the final `` Parish``.  There is no cut-off; ties go to the smallest name.
    Only different spellings are compared, each with the names of one state's
    parishes, which ride along as one array.
    """
    bare = lambda c: F.lower(F.regexp_replace(c, r" Parish\z", ""))
    official = population.agg(F.collect_set(F.struct(bare("parish").alias("bare"), F.col("parish").alias("name")))).scalar()
    unmatched = parish_name_map(raw, population).where("not matched and raw_parish is not null")
    spelling = unmatched.select("raw_parish", "records", F.lower(trim_unicode("raw_parish")).alias("_bare"), official.alias("_official"))
    nearest = F.array_min(
        F.transform("_official", lambda o: F.struct(F.levenshtein(F.col("_bare"), o["bare"]).alias("distance"), o["name"].alias("name")))
    )
    best = spelling.select("raw_parish", "records", nearest.alias("_best"))
    return best.select("raw_parish", "records", F.col("_best.name").alias("suggestion"), F.col("_best.distance").alias("distance"))


def time_served_gaps(people: DataFrame, as_of=None) -> DataFrame:
    """Per normalised parish: mean years served, and what its people's charges would lead to expect.

    The expected years of a person are the mean years of everyone with the same
    combination of labels, in any parish.  People without a conviction date are
    left out.  People are added up per parish and combination first, so a common
    combination has no more rows than there are parishes.
    """
    served = people.select(
        normalize_parish("parish").alias("parish"),
        merge_attempt_labels("charge_clean_full").alias("_charge"),
        years_served("conviction_date", as_of).alias("_years"),
    ).where("_years is not null")
    counts = served.groupBy("parish", "_charge").agg(F.count(F.lit(1)).alias("people"), F.sum("_years").alias("_years"))
    everywhere = Window.partitionBy("_charge")
    average = F.sum("_years").over(everywhere) / F.sum("people").over(everywhere)
    sums = counts.withColumn("_expected", F.col("people") * average).groupBy("parish")
    sums = sums.agg(*[F.sum(c).alias(c) for c in ("people", "_years", "_expected")])
    means = sums.select("parish", "people", (F.col("_years") / F.col("people")).alias("mean_years"), (F.col("_expected") / F.col("people")).alias("expected_years"))
    return means.withColumn("ratio", F.try_divide("mean_years", "expected_years"))
