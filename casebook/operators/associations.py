"""Charge labels that are found together in one person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.functions.text import MISSING_TEXT
from casebook.operators.numbering import number_rows
from casebook.operators.storage import materialise


def charge_associations(charges: DataFrame) -> DataFrame:
    """For every two labels that someone has both of: how many people do, and the lift.

    The lift is the number of people with both over the number to expect if the
    labels were spread independently.  Labels are numbered in byte order first,
    so that pairs are two numbers, which Spark counts before it shuffles them.
    """
    label = F.nullif("charge_clean_full", F.lit(MISSING_TEXT))
    people = materialise(charges.groupBy("id").agg(F.collect_set(label).alias("labels")))
    having = people.select("id", F.explode("labels").alias("label"))
    counts = having.groupBy("label").agg(F.count(F.lit(1)).alias("people"))
    labels = number_rows(counts, ["label"], name="number").withColumn("number", F.col("number").cast("int"))
    # people with a single label make no pair
    several = people.where(F.size("labels") > 1).select("id", F.explode("labels").alias("label"))
    numbered = several.join(labels.select("label", "number"), "label").groupBy("id")
    sets = numbered.agg(F.sort_array(F.collect_list("number")).alias("numbers"))
    first = sets.select("numbers", F.posexplode("numbers").alias("_at", "a"))
    pairs = first.select("a", F.explode(F.slice("numbers", F.col("_at") + 2, F.size("numbers"))).alias("b"))
    both = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("people"))
    side = lambda n: labels.select(F.col("number").alias(n), F.col("label").alias(f"label_{n}"), F.col("people").alias(f"people_{n}"))
    everyone = people.agg(F.count(F.lit(1)).cast("double")).scalar()
    lift = F.col("people") * everyone / (F.col("people_a").cast("double") * F.col("people_b"))
    named = both.join(side("a"), "a").join(side("b"), "b")
    return named.select("label_a", "label_b", "people", "people_a", "people_b", lift.alias("lift"))
