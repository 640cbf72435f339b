"""Population size bands of a parish."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Band labels, smallest first, with the inclusive upper edge of each band; the
# last band has no upper edge.
POPULATION_BANDS = (
    ("< 10k", 10_000),
    ("10k - 20k", 20_000),
    ("20k - 50k", 50_000),
    ("50k - 100k", 100_000),
    ("> 100k", None),
)


def population_band(estimate: Column | str) -> tuple[Column, Column]:
    """Band label and its 1-based order for a population estimate.

    Each band includes its upper edge, so exactly 10,000 is ``< 10k``.  A null
    estimate gives a null label and order.
    """
    est = F.col(estimate) if isinstance(estimate, str) else estimate
    label = None
    order = None
    for position, (name, upper) in enumerate(POPULATION_BANDS, start=1):
        cond = est.isNotNull() if upper is None else est <= upper
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
        order = F.when(cond, F.lit(position)) if order is None else order.when(cond, F.lit(position))
    return label, order.cast("int")
