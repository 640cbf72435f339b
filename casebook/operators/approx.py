"""Approximate statistics with stated error bounds.

These answer distribution questions in one pass with bounded memory per
task, where an exact answer would shuffle every distinct value.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.functions.text import merge_attempt_labels, normalize_parish

DECILES = tuple(round(0.1 * i, 1) for i in range(1, 10))


def approx_quantiles(
    df: DataFrame, value: str, probabilities=DECILES, accuracy: int = 10_000, name: str = "q"
) -> DataFrame:
    """One row per probability: a value whose rank is within ``n / accuracy`` of it."""
    qs = df.agg(
        F.percentile_approx(value, list(probabilities), accuracy).alias("_v"), F.count(value).alias("_n")
    ).where(F.col("_n") > 0)
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probabilities]).alias(name), F.col("_v").alias(value))
    return qs.select(F.inline(pairs)).select(F.col(name), F.col(value).cast("double"))


def approx_distinct_labels(charges: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per normalised parish: estimated distinct ``charge_clean_full`` (HyperLogLog++)."""
    return charges.groupBy(normalize_parish("parish").alias("parish")).agg(
        F.greatest(F.approx_count_distinct("charge_clean_full", rsd), F.lit(1)).cast("long").alias("labels")
    )


def approx_top_items(
    df: DataFrame, item: str, support: float = 0.01, error: float = 0.0025
) -> DataFrame:
    """Items whose count may reach ``support * n``, with counts off by at most ``error * n``.

    Every item with at least ``support * n`` rows is returned and none below
    ``(support - 2 * error) * n``.  One frequent-items sketch per task is all
    that is shuffled; its error is at most 3.5 rows in as many as it tracks.
    """
    most = math.ceil(1 / (support - 2 * error))  # no more items can have that share
    tracked = max(most, math.ceil(3.5 / error))
    items = df.select(F.col(item).cast("string").alias("item"))
    top = items.selectExpr(f"approx_top_k(item, {most}, {tracked}) AS top", "count(1) AS n")
    return (
        top.select("n", F.inline("top"))
        .where(F.col("count") >= F.lit(support - error) * F.col("n"))
        .select(F.col("item").alias(item), F.col("count").cast("long"))
    )


def approx_top_charge_combinations(people: DataFrame) -> DataFrame:
    """Most common charge combinations (at least 1% of people), counts within 0.25%."""
    desc = people.select(merge_attempt_labels("charge_clean_full").alias("charge_description"))
    return approx_top_items(desc, "charge_description", support=0.01, error=0.0025)
