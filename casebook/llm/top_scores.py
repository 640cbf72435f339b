"""Exact top-k search by inner product with a uniform threshold in three phases.

Vectors are cut into slices of their dimensions, and each slice has a score
list of its own per query.

1. Every block of vectors reports, for each query, the exact scores of the
   vectors that lead one of its slice lists.  The k-th best score over all
   blocks is a safe cutoff: the true k-th best is at least as high.
2. The cutoff goes back to the blocks with the queries.  A vector can only
   reach it if one of its m slice scores is at least an m-th of it, so entries
   below that are left out.
3. The remaining entries are scored exactly, and the best k of each block are
   ranked per query.

Queries and vectors meet in blocks: every vector block is sent to every query
block, and a task holds one of each.  Query blocks are copied for each of a few
parts of the vectors, so that a single one still keeps many tasks busy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.llm.tables import read, stored

TOP = 20
SLICES = 4
SCALE = 64
QUERY_EVERY = 20
QUERY_BLOCK = 1024
VECTOR_BLOCK = 4096
PARTS = 16
_EXACT = 2.0**53  # whole numbers up to here are exact as doubles


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scaled, floored vectors in blocks of equal length; unusable vectors are left out."""
    for batch in batches:
        for start in range(0, len(batch), VECTOR_BLOCK):
            block = batch.slice(start, VECTOR_BLOCK)
            lengths = pc.fill_null(pc.list_value_length(block.column("vector")), 0).to_numpy(zero_copy_only=False)
            for length in np.unique(lengths[lengths > 0]):
                own = block.filter(pa.array(lengths == length))
                values = np.floor(own.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, length) * SCALE)
                usable = np.isfinite(values).all(axis=1)
                if usable.any():
                    ids = own.column("vec_id").to_numpy()[usable]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([int(length)], pa.int32()), pa.array([ids.tobytes()]), pa.array([values[usable].tobytes()])], ["length", "ids", "vectors"]
                    )


def _pack_queries(table: pa.Table) -> pa.Table:
    """One row per vector length of a query block, with each query's cutoff."""
    rows = []
    for batch in _pack(table.combine_chunks().to_batches(max_chunksize=VECTOR_BLOCK)):
        ids = np.frombuffer(batch.column("ids")[0].as_py(), np.int64)
        cutoffs = dict(zip(table.column("vec_id").to_pylist(), table.column("cutoff").to_pylist(), strict=True))
        known = np.array([-np.inf if cutoffs[i] is None else cutoffs[i] for i in ids.tolist()])
        rows.append((table.column("query_block")[0].as_py(), batch.column("length")[0].as_py(), ids.tobytes(), batch.column("vectors")[0].as_py(), known.tobytes()))
    names = [("query_block", pa.int32()), ("length", pa.int32()), ("query_ids", pa.binary()), ("queries", pa.binary()), ("cutoffs", pa.binary())]
    return pa.table([pa.array([r[k] for r in rows], kind) for k, (_, kind) in enumerate(names)], names=[n for n, _ in names])


def _matrices(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """Both blocks as matrices, in whole numbers of any size where doubles would round."""
    queries, vectors = (np.frombuffer(row[k], np.float64).reshape(-1, row["length"]) for k in ("queries", "vectors"))
    if np.abs(queries).max() * np.abs(vectors).max() * row["length"] * SLICES < _EXACT:
        return queries, vectors
    whole = np.frompyfunc(int, 1, 1)
    return whole(queries), whole(vectors)


def _score(top: int, resolve: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def scored(row: dict) -> pa.RecordBatch:
        query_ids, ids = (np.frombuffer(row[k], np.int64) for k in ("query_ids", "ids"))
        queries, vectors = _matrices(row)
        other = query_ids[:, None] != ids[None, :]
        slices = [s for s in np.array_split(np.arange(row["length"]), SLICES) if len(s)]
        wanted = np.zeros(other.shape, bool)
        share = np.frombuffer(row["cutoffs"], np.float64)[:, None]
        for own in slices:
            part = queries[:, own] @ vectors[:, own].T
            if resolve:
                wanted |= (part * len(slices) >= share).astype(bool)
            elif len(ids) > top + 1:
                leaders = np.argpartition(part.astype(np.float64), -top - 1, axis=1)[:, -top - 1 :]
                np.put_along_axis(wanted, leaders, True, axis=1)
            else:
                wanted[:] = True
        query, vector = np.nonzero(wanted & other)
        score = np.concatenate([np.zeros(0, queries.dtype), *((queries[q] * vectors[v]).sum(axis=1) for q, v in zip(*(np.array_split(x, 1 + len(x) // 100_000) for x in (query, vector)), strict=True))])
        if resolve:
            enough = (score >= share[query, 0]).astype(bool)
            query, vector, score = query[enough], vector[enough], score[enough]
        score = np.array([min(max(int(s), -(2**63)), 2**63 - 1) for s in score.tolist()], np.int64) if score.dtype == object else score.astype(np.int64)
        order = np.lexsort((ids[vector], -score.astype(np.float64) if len(score) and score.min() == -(2**63) else -score, query))
        query, vector, score = query[order], vector[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        best = rank < top
        return pa.RecordBatch.from_arrays([pa.array(x[best]) for x in (query_ids[query], ids[vector], score)], ["query_id", "vec_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                yield scored(batch.slice(k, 1).to_pylist()[0])

    return run


def top_scores(vectors: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``top`` best vectors, ties to the smaller id.

    Both inputs have ``vec_id`` and ``embedding``; other columns are ignored.
    Components are scaled by 64 and rounded down, scores are exact whole
    numbers.  A query never finds its own id.  Vectors that are null, empty or
    hold a null or a non-finite component take no part; vectors of different
    lengths never meet.  Fewer than ``top`` candidates are all returned.  An id
    that repeats among the queries is asked once, with the smallest of its
    vectors; repeated vectors are candidates of their own.
    Scores beyond a long's range count as its end.
    """
    shaped = lambda df: df.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector")).filter(
        "vec_id is not null and vector is not null and forall(vector, x -> x is not null)"
    )
    queries = shaped(queries).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    n_blocks = 1 + queries.count() // QUERY_BLOCK
    query_block = F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int").alias("query_block")
    blocks = stored(shaped(vectors).mapInArrow(_pack, "length int, ids binary, vectors binary"), "vectors")
    part = F.pmod(F.xxhash64("ids"), F.lit(PARTS)).cast("int")
    spread = blocks.withColumns({"part": part, "query_block": F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))})

    def meet(known: DataFrame, resolve: bool) -> DataFrame:
        packed = known.select("vec_id", "vector", "cutoff", query_block).groupBy("query_block").applyInArrow(
            _pack_queries, "query_block int, length int, query_ids binary, queries binary, cutoffs binary"
        )
        packed = packed.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
        return spread.join(packed, ["query_block", "part", "length"]).mapInArrow(_score(top, resolve), "query_id long, vec_id long, score long")

    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = lambda df: df.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= top)
    first = ranked(meet(queries.withColumn("cutoff", F.lit(None).cast("double")), False))
    cutoffs = first.filter(F.col("rank") == top).select(F.col("query_id").alias("vec_id"), F.col("score").cast("double").alias("cutoff"))
    return ranked(meet(queries.join(cutoffs.distinct(), "vec_id", "left"), True)).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The best matches among all ``embeddings`` of every twentieth one."""
    vectors = read(spark, folder, "embeddings")
    return top_scores(vectors, vectors.filter(F.col("vec_id") % QUERY_EVERY == 0))
