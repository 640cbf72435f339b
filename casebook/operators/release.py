"""Publishing who was convicted of what, where and when without singling anyone out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casebook.functions.text import normalize_parish
from casebook.operators.enrich import with_population
from casebook.operators.reports import FAMILY_FLAGS

MIN_PEOPLE = 10


def public_release(people: DataFrame, population: DataFrame, min_people: int = MIN_PEOPLE) -> DataFrame:
    """Groups of at least ``min_people`` alike people, each person in one group at most.

    Level 1 groups by parish, population band, decades of age and conviction and
    the charge families.  Whoever is left over is grouped again without the parish
    (level 2), then without the band too (level 3), and otherwise appears nowhere.
    A missing value is a value like any other.  People are counted once; the
    later levels only add up those counts.
    """
    decade = lambda c: F.floor(c / 10) * 10
    flags = [f"{name}_flag" for name, _ in FAMILY_FLAGS]
    alike = people.select(
        normalize_parish("parish").alias("parish"),
        decade(F.col("age")).cast("long").alias("age_decade"),
        decade(F.year("conviction_date")).cast("int").alias("conviction_decade"),
        *[F.col("charge_clean_full").contains(word).cast("int").alias(f) for f, (_, word) in zip(flags, FAMILY_FLAGS, strict=True)],
    )
    facts = ["age_decade", "conviction_decade", *flags]
    counts = alike.groupBy("parish", *facts).agg(F.count(F.lit(1)).alias("people"))
    counts = with_population(counts, population)

    def left_over(size: str, before: str) -> F.Column:
        """People of groups that are too small at one level and at those before it."""
        return F.when(F.col(size) < min_people, F.col(before)).otherwise(0)

    counts = counts.withColumn("_left1", left_over("people", "people"))
    counts = counts.withColumn("_size2", F.sum("_left1").over(Window.partitionBy("pop_estimate_cat", *facts)))
    counts = counts.withColumn("_left2", left_over("_size2", "_left1"))
    counts = counts.withColumn("_size3", F.sum("_left2").over(Window.partitionBy(*facts)))
    enough = lambda size: F.col(size) >= min_people
    level = F.when(enough("people"), 1).when(enough("_size2"), 2).when(enough("_size3"), 3)
    kept = counts.withColumn("level", level).where("level is not null")
    shown = kept.withColumns(
        {"parish": F.when(F.col("level") == 1, F.col("parish")), "pop_estimate_cat": F.when(F.col("level") < 3, F.col("pop_estimate_cat"))}
    )
    return shown.groupBy("level", "parish", "pop_estimate_cat", *facts).agg(F.sum("people").alias("people"))
