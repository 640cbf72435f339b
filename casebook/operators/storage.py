"""Storing an intermediate result that several later steps read."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from casebook.session import shared_dir


def materialise(
    df: DataFrame, cut_lineage: bool = True, fill: Callable[[DataFrame], object] | None = None
) -> DataFrame:
    """Evaluate ``df`` once and return a DataFrame over the stored result.

    With ``cut_lineage`` and ``spark.checkpoint.dir`` set, the rows are written
    once, as Parquet in that shared folder: a lost executor costs a re-read, not
    a recomputation, and later steps read only the columns they need.  Use it
    where recomputation would not reproduce the rows exactly (row numbering) or
    would be long.  The files stay until the folder is cleaned.

    Otherwise the rows are cached in memory and on disk; a lost block is
    recomputed from its (deterministic) lineage.  This suits intermediates
    that several branches of one job read.

    ``fill`` is run on the stored rows; a caller that needs a small summary of
    them can compute it there (while a cache is filled, if they are cached).
    """
    spark = df.sparkSession
    if cut_lineage and spark.sparkContext.getCheckpointDir():
        path = f"{shared_dir(spark)}/casebook/steps/{uuid.uuid4().hex}"
        df.write.parquet(path)
        stored = spark.read.schema(df.schema).parquet(path)
        if fill:
            fill(stored)
        return stored
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    (fill or (lambda d: d.count()))(kept)
    return kept
