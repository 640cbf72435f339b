"""Data-quality and lineage audits over deliveries, charges and statute codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.functions.text import blank_to_null, parse_age, parse_date

RAW_FIELDS = ("jdc", "parish", "age", "charge", "conviction_date")


def delivery_quality(raw: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Per delivery file: rows, blank key fields and unparsable age or date."""

    def blank(c: str):
        return F.count_if(F.coalesce(F.col(c) == "", F.lit(True)))

    def bad(c: str, parsed):
        return F.count_if(blank_to_null(c).isNotNull() & parsed.isNull())

    return raw.groupBy(file_col).agg(
        F.any_value("delivered_at").alias("delivered_at"),
        F.count(F.lit(1)).alias("rows"),
        blank("charge").alias("blank_charge"),
        blank("parish").alias("blank_parish"),
        bad("age", parse_age(blank_to_null("age"))).alias("bad_age"),
        bad("conviction_date", parse_date(blank_to_null("conviction_date"))).alias("bad_date"),
    )


def repeated_records(raw: DataFrame) -> DataFrame:
    """Groups of records equal in every raw field (nulls equal), seen at least twice."""
    fields = [blank_to_null(c).alias(c) for c in RAW_FIELDS]
    return (
        raw.select("source_file", *fields)
        .groupBy(*RAW_FIELDS)
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("source_file").alias("files"))
        .where(F.col("copies") >= 2)
    )


def label_fill_audit(charges_with_own_label: DataFrame) -> DataFrame:
    """Per charge: whether its label is its own, filled from its code, or missing."""
    own = F.col("charge_clean")
    source = (
        F.when(own.isNotNull(), F.lit("own"))
        .when(F.col("charge_clean_full") != "NA", F.lit("filled"))
        .otherwise(F.lit("none"))
    )
    return charges_with_own_label.select(
        "id", "rs_flag", "state_crime_id", "charge_clean", "charge_clean_full", source.alias("source")
    )


def statute_catalog(charges: DataFrame) -> DataFrame:
    """Per statute code: charges, people, distinct labels and the most frequent label.

    Label counts are aggregated per (code, label) first, so a code with many
    charges is reduced before its labels are compared.
    """
    per_label = charges.groupBy("state_crime_id", "charge_clean_full").agg(
        F.count(F.lit(1)).alias("_n")
    )
    top = per_label.groupBy("state_crime_id").agg(
        F.count(F.lit(1)).alias("labels"),
        # most charges first; among equals the smallest label in byte order
        F.min(F.struct(-F.col("_n"), F.col("charge_clean_full"))).alias("_top"),
    )
    people = charges.groupBy("state_crime_id").agg(
        F.count(F.lit(1)).alias("charges"), F.count_distinct("id").alias("people")
    )
    joined = people.join(top, people["state_crime_id"].eqNullSafe(top["state_crime_id"]))
    return joined.select(
        people["state_crime_id"],
        "charges",
        "people",
        "labels",
        F.col("_top")["charge_clean_full"].alias("top_label"),
    )


def uncoded_charges(codes: DataFrame) -> DataFrame:
    """Charge texts with no statute code: how many charges and people."""
    return (
        codes.where(F.col("state_crime_id").isNull())
        .groupBy("charge")
        .agg(F.count(F.lit(1)).alias("charges"), F.count_distinct("id").alias("people"))
    )


def statute_code_map(codes: DataFrame) -> DataFrame:
    """Every spelling of a statute code with its standard form, its charges, and how many share the form.

    The standard form is ``RS``, a space and the section in upper case, without
    white space and without colons and full stops at its ends; null if nothing
    is left.  Spellings without a standard form count as one group.
    """
    counts = codes.where(F.col("state_crime_id").isNotNull()).groupBy("state_crime_id").agg(F.count(F.lit(1)).alias("charges"))
    section = F.regexp_replace(F.regexp_replace("state_crime_id", "^RS", ""), r"(?U)\s", "")
    section = F.upper(F.regexp_replace(section, r"^[:.]+|[:.]+\z", ""))
    named = counts.withColumn("standard_code", F.concat(F.lit("RS "), F.nullif(section, F.lit(""))))
    groups = named.groupBy(F.col("standard_code").alias("_standard")).agg(F.count(F.lit(1)).alias("spellings"))
    joined = named.join(groups, F.col("standard_code").eqNullSafe(F.col("_standard")))
    return joined.select("state_crime_id", "standard_code", "charges", "spellings")


def statute_label_variants(charges_with_own_label: DataFrame) -> DataFrame:
    """Per statute code, every own label: its charges, its people, and the charges that were given it."""
    own = F.col("charge_clean").isNotNull()
    counts = charges_with_own_label.groupBy("state_crime_id", F.col("charge_clean_full").alias("label")).agg(
        F.count_if(own).alias("charges"),
        F.count_distinct(F.when(own, F.col("id"))).alias("people"),
        F.count_if(~own).alias("filled"),
    )
    return counts.where("charges > 0")
