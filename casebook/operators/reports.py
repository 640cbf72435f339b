"""Frequency tables and distributions over the people table.

Each report aggregates first (partial aggregation before the shuffle) and
only then joins, ranks or orders the small aggregated table.  Display order
is returned as a ``position`` column instead of relying on row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.functions.bands import population_band
from casebook.functions.text import merge_attempt_labels, normalize_parish, parish_title, repair_parish
from casebook.operators.enrich import population_lookup, years_served, with_population
from casebook.operators.histograms import histogram
from casebook.operators.numbering import dense_rank_desc, number_rows
from casebook.operators.storage import materialise

# Families flagged per person, as (column suffix, text searched in the labels).
FAMILY_FLAGS = (
    ("burglary", "Burglary"),
    ("rape", "Rape"),
    ("robbery", "Robbery"),
    ("second_degree_murder", "Second Degree Murder"),
)

ALL_CHARGES = "All Charges"
SECOND_DEGREE_MURDER = "Second Degree Murder"


def charge_frequency(people: DataFrame) -> DataFrame:
    """People per whole combination of labels, most common first."""
    counts = (
        people.select(merge_attempt_labels("charge_clean_full").alias("charge_description"))
        .groupBy("charge_description")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return number_rows(counts, [F.col("count").desc(), F.col("charge_description")]).select(
        "charge_description", "count", "position"
    )


def parish_counts(people: DataFrame, population: DataFrame) -> DataFrame:
    """People per title-cased parish, then repaired names, population and band.

    Counting happens before the spelling repairs, so two spellings that repair
    to one name give two rows with that name; they share a ``position``,
    ranked by the mean count per name, descending, ties by name.
    """
    counts = people.groupBy(parish_title("parish").alias("_step1")).agg(
        F.count(F.lit(1)).alias("count")
    )
    named = counts.withColumn("parish", repair_parish("_step1"))
    enriched = with_population(named, population)
    enriched = enriched.withColumn("parish", F.replace("parish", F.lit(" Parish"), F.lit("")))
    # Rows of one repaired name are gathered with their mean, so positions are
    # numbered on the grouped table and the rows unfold from it: no second
    # pass over the counts.
    per_name = enriched.groupBy("parish").agg(
        F.avg("count").alias("_mean"),
        F.collect_list(F.struct("count", "geoid", "pop_estimate", "pop_estimate_cat")).alias("_rows"),
    )
    positions = number_rows(per_name, [F.col("_mean").desc(), F.col("parish")])
    return positions.select("parish", "position", F.inline("_rows")).select(
        "parish", "count", "geoid", "pop_estimate", "pop_estimate_cat", "position"
    )


def age_histogram(people: DataFrame, bins: int = 30) -> DataFrame:
    """Known ages of people in equal-width bins."""
    return histogram(people, "age", bins=bins)


def top_parish_age_histogram(people: DataFrame, population: DataFrame, k: int = 8, bins: int = 30) -> DataFrame:
    """Age distribution in each of the ``k`` largest raw parishes, shared edges.

    Groups are the raw parish text (null is a group) ranked densely by people,
    null ages included; ties may keep more than ``k`` groups.  Kept people
    then get the normalised parish name and null ages are dropped.  People are
    counted per parish and age first; everything else reads those counts.
    """
    counts = materialise(people.groupBy("parish", "age").agg(F.count(F.lit(1)).alias("people")))
    sizes = counts.groupBy(F.col("parish").alias("_parish")).agg(F.sum("people").alias("_n"))
    threshold = (
        sizes.select("_n").distinct().orderBy(F.col("_n").desc()).limit(k).agg(F.min("_n")).scalar()
    )
    kept = sizes.where(F.col("_n") >= threshold)
    top = counts.join(kept, F.col("parish").eqNullSafe(F.col("_parish")), "left_semi")
    named = top.select(normalize_parish("parish").alias("parish"), "age", "people")
    return histogram(named, "age", groups=["parish"], bins=bins, weight="people")


def time_served_histogram(people: DataFrame, as_of=None, bins: int = 30) -> DataFrame:
    """Years served for all people and those with second degree murder (overlapping)."""
    # People are counted per number of years first.  Both series are columns of
    # that table, so one without any people still has all its bins.
    counts = people.groupBy(years_served("conviction_date", as_of).alias("years")).agg(
        F.count(F.lit(1)).alias(ALL_CHARGES),
        F.count_if(F.col("charge_clean_full").contains(SECOND_DEGREE_MURDER)).alias(SECOND_DEGREE_MURDER),
    )
    series = counts.unpivot("years", [ALL_CHARGES, SECOND_DEGREE_MURDER], "count_type", "people")
    return histogram(series, "years", groups=["count_type"], bins=bins, weight="people")


def time_served_counts(people: DataFrame, as_of=None) -> DataFrame:
    """People per whole year served (null kept), total and flagged, long form."""
    counts = people.groupBy(years_served("conviction_date", as_of).alias("time_inc_years")).agg(
        F.count(F.lit(1)).alias("all_charges_count"),
        F.count_if(F.coalesce(F.col("charge_clean_full").contains(SECOND_DEGREE_MURDER), F.lit(False))).alias(
            "second_degree_murder_count"
        ),
    )
    long = counts.unpivot(
        "time_inc_years", ["all_charges_count", "second_degree_murder_count"], "count_type", "count"
    )
    label = F.when(F.col("count_type") == "all_charges_count", F.lit(ALL_CHARGES)).otherwise(
        F.lit(SECOND_DEGREE_MURDER)
    )
    return long.select(label.alias("count_type"), "time_inc_years", F.col("count").cast("long"))


def parish_size_rank(people: DataFrame) -> DataFrame:
    """People per raw parish spelling with a dense rank by size."""
    sizes = people.groupBy("parish").agg(F.count(F.lit(1)).alias("people"))
    return dense_rank_desc(sizes, "people", name="rank").select("parish", "people", "rank")


def charge_family_flags(people: DataFrame) -> DataFrame:
    """0/1 flags per person for the four charge families (null label gives null)."""
    label = F.col("charge_clean_full")
    return people.select(
        "id", *[label.contains(word).cast("int").alias(f"{name}_flag") for name, word in FAMILY_FLAGS]
    )


def charge_family_by_parish(people: DataFrame) -> DataFrame:
    """Per normalised parish: people and people in each family."""
    label = F.col("charge_clean_full")
    return people.groupBy(normalize_parish("parish").alias("parish")).agg(
        F.count(F.lit(1)).alias("people"),
        *[F.count_if(F.coalesce(label.contains(word), F.lit(False))).alias(name) for name, word in FAMILY_FLAGS],
    )


def population_band_counts(people: DataFrame, population: DataFrame) -> DataFrame:
    """People and distinct parishes per population band (null band: unmatched)."""
    named = people.select(normalize_parish("parish").alias("parish"))
    per_parish = named.groupBy("parish").agg(F.count(F.lit(1)).alias("_people"))
    banded = with_population(per_parish, population)
    return banded.groupBy("pop_estimate_cat", "pop_estimate_order").agg(
        F.sum("_people").cast("long").alias("people"), F.count(F.lit(1)).alias("parishes")
    )


def sentences_per_person(sentences: DataFrame) -> DataFrame:
    """How many people have 1, 2, ... sentences."""
    per = sentences.groupBy("id").agg(F.count(F.lit(1)).alias("sentences"))
    return per.groupBy("sentences").agg(F.count(F.lit(1)).alias("people"))


def conviction_year_counts(people: DataFrame) -> DataFrame:
    """People per calendar year of conviction (null dates: null year)."""
    return people.groupBy(F.year("conviction_date").alias("year")).agg(F.count(F.lit(1)).alias("people"))


def district_counts(people: DataFrame) -> DataFrame:
    """People per judicial district and the distinct normalised parishes it covers."""
    return people.groupBy("jdc").agg(
        F.count(F.lit(1)).alias("people"),
        F.count_distinct(normalize_parish("parish")).alias("parishes"),
    )


def time_served_by_band(people: DataFrame, population: DataFrame, as_of=None, bins: int = 30) -> DataFrame:
    """Years served per population band (null band for unmatched), shared edges."""
    named = people.select(
        normalize_parish("parish").alias("parish"), years_served("conviction_date", as_of).alias("years")
    )
    banded = named.join(population_lookup(population), "parish", "left")
    label, _ = population_band("pop_estimate")
    return histogram(banded.select(label.alias("pop_estimate_cat"), "years"), "years", groups=["pop_estimate_cat"], bins=bins)


def age_by_family_histogram(people: DataFrame, bins: int = 30) -> DataFrame:
    """Age distribution of everyone (``All``) and of each charge family."""
    label = F.col("charge_clean_full")
    families = [F.lit("All")] + [
        F.when(F.coalesce(label.contains(word), F.lit(False)), F.lit(word)) for _, word in FAMILY_FLAGS
    ]
    series = people.select("age", F.explode(F.array_compact(F.array(*families))).alias("family"))
    return histogram(series, "age", groups=["family"], bins=bins)


def victim_share_by_parish(people: DataFrame) -> DataFrame:
    """Per normalised parish: people by victim flag and the share flagged yes."""
    v = F.col("victim_crime")
    agg = people.groupBy(normalize_parish("parish").alias("parish")).agg(
        F.count(F.lit(1)).alias("people"),
        F.count_if(v == 1).alias("yes"),
        F.count_if(v == 0).alias("no"),
        F.count_if(v.isNull()).alias("unknown"),
    )
    return agg.withColumn(
        "yes_pct", F.bround(F.try_divide(F.lit(100.0) * F.col("yes"), F.col("yes") + F.col("no")), 1)
    )
