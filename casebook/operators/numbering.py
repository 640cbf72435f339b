"""Dense 1-based positions in a total order, computed without a global sort task.

A ``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned on the order keys instead: each task sorts
its own key range, numbers its rows locally, and adds the number of rows in
all earlier ranges.  The per-range counts form a table with one row per
shuffle partition, so broadcasting it is bounded by the partition count, not
by the data.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.operators.storage import materialise

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def default_partitions(df: DataFrame) -> int:
    """Shuffle partition count configured on the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def number_rows(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str = "position",
    start: int = 1,
    partitions: int | None = None,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add ``name``: the row's 1-based position when sorted by ``order``.

    ``prepare`` adds per-row columns after the range shuffle and before the
    materialisation: work placed there runs once, spread over all ranges, and
    is stored with the numbered rows (the shuffle's sampling pass does not
    evaluate it).

    ``order`` should be a total order; rows tied on every key get consecutive
    positions in an arbitrary order.  Nulls sort first in ascending keys, as in
    ``orderBy``.

    The range-partitioned, locally numbered rows are checkpointed (into
    ``spark.checkpoint.dir``, else cached) before the per-range counts are taken, so the
    counts and the final positions come from one materialisation: evaluating
    the range shuffle twice could sample different range bounds.  The counts,
    one per range, are the only rows read to the Spark driver.
    """
    parts = partitions or default_partitions(df)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = df.repartitionByRange(parts, *order_cols).sortWithinPartitions(*order_cols)
    if prepare is not None:
        ranged = prepare(ranged)
    ranged = (
        ranged.withColumn("_rowid", F.monotonically_increasing_id())
        .withColumn("_range", F.shiftright("_rowid", _LOCAL_BITS).cast("int"))
        .withColumn("_local", F.col("_rowid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
        .drop("_rowid")
    )
    sizes: dict[int, int] = {}
    stable = materialise(
        ranged, fill=lambda rows: sizes.update(rows.groupBy("_range").count().collect())
    )
    ranges = sorted(sizes)
    before = accumulate((sizes[r] for r in ranges), initial=start)
    offsets = df.sparkSession.createDataFrame(list(zip(ranges, before)), "_range int, _before long")
    placed = stable.join(F.broadcast(offsets), "_range")
    return placed.withColumn(name, F.col("_before") + F.col("_local")).drop("_range", "_local", "_before")


def dense_rank_desc(
    df: DataFrame, value: str, name: str = "rank"
) -> DataFrame:
    """Dense rank of ``value`` in descending order (ties share a rank).

    Only the distinct values are ranked.  There are at most about sqrt(2 * S)
    of them when ``value`` counts rows out of S, so the ranking table stays
    small however large the grouped table is; it is numbered with
    :func:`number_rows` and joined back on the value.
    """
    ranks = number_rows(df.select(value).distinct(), [F.col(value).desc()], name=name)
    return df.join(ranks, value)
