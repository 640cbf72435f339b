"""Document quality by a vote of the nearest labelled documents.

A text is described by how often each three-byte sequence occurs in it, hashed
into a fixed number of terms, and by the share of words that repeat the word
before.  Latent semantic analysis of a bounded sample of
labelled documents gives a small space in which every document is one vector.
The labelled vectors are broadcast; each task computes the cosines of its
documents with all of them in blocks, and the nearest ones vote with a weight
that grows with their similarity.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm.tables import read
from casebook.llm.words import blocks, separators, utf8, word_hashes, word_spans

TERMS = 2048
DIMENSIONS = 48
NEIGHBOURS = 25
SHARPNESS = 8  # power of the cosine that weights a vote
MAX_LABELLED = 4000  # labelled documents that the space and the vote are built from
THRESHOLD = 0.7


@dataclass(frozen=True)
class Space:
    """Term weights and axes of the space, and the labelled documents in it."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def describe(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row per text: the damped count of every term, then the share of repeated words."""
    n = len(offsets) - 1
    wide = data.astype(np.uint32)
    code = (wide[:-2] * np.uint32(0x9E3779B1) + wide[1:-1] * np.uint32(0x85EBCA77) + wide[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(21)
    owner = np.repeat(np.arange(n), np.diff(offsets))
    inside = owner[:-2] == owner[2:]
    counts = np.bincount(owner[:-2][inside] * TERMS + code[inside], minlength=n * TERMS)
    starts, ends, first = word_spans(data, offsets, separators("space"))
    words = word_hashes(data, starts, ends)
    repeats = np.zeros(len(words) + 1)
    repeats[2:] = np.cumsum(words[1:] == words[:-1])
    share = (repeats[first[1:]] - repeats[np.minimum(first[:-1] + 1, first[1:])]) / np.maximum(np.diff(first), 1)
    return np.column_stack([np.log1p(counts.reshape(n, TERMS)), share]).astype(np.float32)


def _normalised(rows: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(length > 0, length, 1)


def _weighted(described: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.column_stack([_normalised(described[:, :-1] * weights), described[:, -1]])


def build_space(described: np.ndarray, labels: np.ndarray) -> Space:
    weights = np.log((1 + len(described)) / (1 + (described[:, :-1] > 0).sum(axis=0))).astype(np.float32) + 1
    rows = _weighted(described, weights)
    _, axes = np.linalg.eigh(rows.T @ rows)
    axes = np.ascontiguousarray(axes[:, -DIMENSIONS:])
    return Space(weights, axes, _normalised(rows @ axes), labels.astype(np.float32))


def vote(space: Space, described: np.ndarray) -> np.ndarray:
    """For each row the similarity-weighted share of label 1 among its nearest labelled documents."""
    cosine = _normalised(_weighted(described, space.weights) @ space.axes) @ space.vectors.T
    k = min(NEIGHBOURS, len(space.labels))
    nearest = np.argpartition(cosine, -k, axis=1)[:, -k:]
    weight = np.maximum(np.take_along_axis(cosine, nearest, axis=1), 0).astype(np.float64) ** SHARPNESS + 1e-9
    score = np.clip((weight * space.labels[nearest]).sum(axis=1) / weight.sum(axis=1), 0, 1)
    return np.where(described[:, :-1].any(axis=1), score, space.labels.mean(dtype=np.float64))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, rows=500):
        rows = describe(*utf8(block.column("text")))
        yield pa.RecordBatch.from_arrays([block.column("label"), pa.array([row.tobytes() for row in rows], pa.binary())], ["label", "described"])


def _vote(space: Space | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, rows=500):
            score = vote(space, describe(*utf8(block.column("text")))) if space else np.full(len(block), 0.5)
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(score, pa.float64())], ["doc_id", "score"])

    return run


def train(documents: DataFrame, labels: DataFrame) -> Space | None:
    """Build the space from ``documents(doc_id, text)`` and ``labels(doc_id, quality)``.

    Uses the first ``MAX_LABELLED`` labelled documents in an order that a hash
    of the id gives.  Without any there is no space.
    """
    chosen = (
        labels.filter("quality is not null and doc_id is not null")
        .groupBy("doc_id")
        .agg(F.max("quality").cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(MAX_LABELLED)
    )
    texts = documents.select("doc_id", F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id")
    rows = texts.select("label", "text").mapInArrow(_describe, "label int, described binary").collect()
    if not rows:
        return None
    return build_space(np.stack([np.frombuffer(r.described, np.float32) for r in rows]), np.array([r.label for r in rows]))


def score_quality(documents: DataFrame, space: Space | None, threshold: float = THRESHOLD) -> DataFrame:
    """``(doc_id, score, predicted)`` for every row of ``documents(doc_id, text)``.

    A null or empty text resembles nothing, so the labelled documents vote with
    equal weight.  If nothing was learned, every score is 0.5.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(_vote(space), "doc_id long, score double").withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def held_out() -> Column:
    """The quarter of all documents that is kept out of training."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labels of three quarters of them."""
    documents, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    space = train(documents, labels.filter(~held_out()))
    return score_quality(documents, space).select("doc_id", held_out().alias("held_out"), "score", "predicted")
