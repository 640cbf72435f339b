"""Equal-width histograms with bin edges shared by all groups.

The bin rule, in doubles, with ``lo`` and ``hi`` the smallest and largest
value over all groups and ``bins`` = 30::

    width  = (hi - lo) / (bins - 1), or 0.1 when hi = lo
    origin = width/2 + floor((lo - width/2) / width) * width
    n      = max(floor((hi + (1 - 1e-8) * width - origin) / width), 1)
    bin(x) = max(ceil((x - origin) / width - 1e-8) - 1, 0)

Bins are right-closed.  ``lo`` and ``hi`` come from one scalar subquery, so
the edges are computed once and inlined into the binning stage; empty bins
are filled from each group's own map of counts, never by a join against the
data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.operators.storage import materialise

DEFAULT_BINS = 30
EPS = 1e-8


def _edges(values: DataFrame, value: str, bins: int) -> Column:
    """Scalar struct(width, origin, n) over all non-null values."""
    lo, hi = F.col("_lo"), F.col("_hi")
    width = F.when(hi == lo, F.lit(0.1)).otherwise((hi - lo) / F.lit(float(bins - 1)))
    stats = values.agg(F.min(value).cast("double").alias("_lo"), F.max(value).cast("double").alias("_hi"))
    stats = stats.withColumn("_w", width)
    origin = F.col("_w") / 2 + F.floor((lo - F.col("_w") / 2) / F.col("_w")) * F.col("_w")
    stats = stats.withColumn("_o", origin)
    n = F.greatest(
        F.floor((hi + (1 - EPS) * F.col("_w") - F.col("_o")) / F.col("_w")), F.lit(1)
    ).cast("int")
    return stats.select(
        F.struct(F.col("_w").alias("width"), F.col("_o").alias("origin"), n.alias("n"))
    ).scalar()


def histogram(
    df: DataFrame,
    value: str,
    groups: Sequence[str] = (),
    bins: int = DEFAULT_BINS,
    weight: str | None = None,
) -> DataFrame:
    """Rows ``*groups, bin, bin_start, bin_end, count`` for every group and bin.

    Null values are dropped first.  Every group that has a value gets all
    ``n`` bins, empty ones with count 0.  ``weight`` sums a column instead of
    counting rows.
    """
    # The edges and the bins both read the distinct values with their counts:
    # storing that small table keeps the upstream plan from running for each.
    amount = F.count(F.lit(1)) if weight is None else F.sum(weight)
    values = materialise(
        df.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(amount.cast("long").alias("_amount"))
    )
    edges = _edges(values, value, bins)
    width, origin, n = edges["width"], edges["origin"], edges["n"]
    b = F.greatest(F.ceil((F.col(value) - origin) / width - F.lit(EPS)) - 1, F.lit(0)).cast("int")
    counts = values.withColumn("bin", b).groupBy(*groups, "bin").agg(F.sum("_amount").alias("count"))
    # Each group's non-empty bins (at most n of them) become one map; every
    # bin of the grid then looks its count up, so empty bins need no join.
    per_group = counts.groupBy(*groups).agg(
        F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias("_counts")
    )
    per_group = per_group.where(width.isNotNull())  # no values: no bins
    joined = per_group.select(*groups, F.explode(F.sequence(F.lit(0), n - 1)).alias("bin"), "_counts").select(
        *groups, "bin", F.coalesce(F.col("_counts")[F.col("bin")], F.lit(0)).alias("count")
    )
    start = origin + F.col("bin") * width
    return joined.select(
        *groups,
        "bin",
        start.alias("bin_start"),
        (start + width).alias("bin_end"),
        F.col("count").cast("long"),
    )
