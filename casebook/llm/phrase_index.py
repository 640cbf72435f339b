"""Benchmark decontamination with a full-text index per shard of training text.

Every task cuts its documents into shards and builds an FM-index of each: the
Burrows-Wheeler transform of the shard's word sequence in a wavelet matrix.
All test phrases are then searched backwards at once, found rows are turned
into positions by walking to sampled suffixes, and overlapping occurrences are
merged into spans for removal.

A phrase is ``window`` consecutive words of a benchmark item, or the whole item
if it is shorter.  Words outside the benchmark's vocabulary can't be part of an
occurrence, so they only part runs of known words, and runs shorter than the
shortest phrase are not indexed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm.tables import read
from casebook.llm.words import blocks, separators, utf8, word_hashes, word_spans

WINDOW_WORDS = 13
SHARD_BYTES = 1 << 22
SAMPLE_EVERY = 8
# Benchmark text searched in one pass over the documents; a larger benchmark
# takes several passes.
PASS_CHARS = 20_000_000


@dataclass(frozen=True)
class Phrases:
    """Distinct phrases as word numbers (from 1), by length, and the items that hold them."""

    vocabulary: np.ndarray
    by_length: dict[int, np.ndarray]
    items: dict[int, tuple[np.ndarray, np.ndarray]]
    """Per length: where each phrase's items begin, and the item numbers."""
    names: list[str]


def collect_phrases(names: list[str], texts: list[str | None], window: int) -> Phrases:
    data, offsets = utf8(pa.array(texts, pa.string()))
    starts, ends, first = word_spans(data, offsets, separators("not_letter_or_digit"))
    vocabulary, words = np.unique(word_hashes(data, starts, ends), return_inverse=True)
    found: dict[int, dict[tuple, set[int]]] = {}
    for item in range(len(texts)):
        own = tuple((words[first[item] : first[item + 1]] + 1).tolist())
        size = min(window, len(own))
        for at in range(len(own) - size + 1 if own else 0):
            found.setdefault(size, {}).setdefault(own[at : at + size], set()).add(item)
    by_length = {size: np.array(list(phrases), np.int64) for size, phrases in found.items()}
    items = {
        size: (np.cumsum([0, *map(len, phrases.values())]), np.array([i for held in phrases.values() for i in sorted(held)]))
        for size, phrases in found.items()
    }
    return Phrases(vocabulary, by_length, items, names)


class ShardIndex:
    """FM-index of a sequence of word numbers, in which 0 parts the runs."""

    def __init__(self, text: np.ndarray) -> None:
        n = self.n = len(text)
        suffixes = self._sorted_suffixes(text)
        before = np.where(suffixes > 0, text[suffixes - 1], 0)
        counts = np.bincount(text)
        self.smaller = np.concatenate([[0], np.cumsum(counts)])
        self.bits = range(int(text.max(initial=1)).bit_length() - 1, -1, -1)
        self.levels = []
        for bit in self.bits:
            ones = (before >> bit) & 1 == 1
            ranks = np.zeros(n + 1, np.int32)
            np.cumsum(ones, out=ranks[1:])
            self.levels.append((ranks, n - ranks[-1]))
            before = np.concatenate([before[~ones], before[ones]])
        # A run's first word is sampled as well, so a walk never leaves its run.
        sampled = (suffixes % SAMPLE_EVERY == 0) | (text[suffixes - 1] == 0)
        self.position = np.where(sampled, suffixes, -1)

    @staticmethod
    def _sorted_suffixes(text: np.ndarray) -> np.ndarray:
        """Suffix array by doubling; every 0 is a letter of its own, which ends all comparisons."""
        parting = text == 0
        rank = np.where(parting, np.cumsum(parting) - 1, text + parting.sum())
        order, width = np.argsort(rank, kind="stable"), 1
        while True:
            _, rank = np.unique(rank, return_inverse=True)
            if width > 1 and rank.max() == len(text) - 1 or width >= 2 * len(text):
                return np.argsort(rank, kind="stable")
            following = np.zeros(len(text), np.int64)
            following[:-width] = rank[width:] + 1
            rank = rank * (len(text) + 1) + following
            width *= 2

    def _rank(self, word: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each word stands before the first ``row`` suffixes."""
        start = np.zeros_like(row)
        for bit, (ranks, zeros) in zip(self.bits, self.levels, strict=True):
            one = (word >> bit) & 1 == 1
            row = np.where(one, zeros + ranks[row], row - ranks[row])
            start = np.where(one, zeros + ranks[start], start - ranks[start])
        return row - start

    def _step(self, row: np.ndarray) -> np.ndarray:
        """The row of the suffix that starts one word earlier."""
        word, at, start = np.zeros_like(row), row, np.zeros_like(row)
        for bit, (ranks, zeros) in zip(self.bits, self.levels, strict=True):
            one = ranks[at + 1] > ranks[at]
            word |= one.astype(word.dtype) << bit
            at = np.where(one, zeros + ranks[at], at - ranks[at])
            start = np.where(one, zeros + ranks[start], start - ranks[start])
        return self.smaller[word] + at - start

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(phrase, position)`` of every occurrence of phrases of one length."""
        known = np.flatnonzero((phrases < len(self.smaller) - 1).all(axis=1))
        low, high = np.zeros(len(known), np.int64), np.full(len(known), self.n)
        for column in range(phrases.shape[1] - 1, -1, -1):
            word = phrases[known, column]
            low, high = (self.smaller[word] + self._rank(word, x) for x in (low, high))
            left = low < high
            known, low, high = known[left], low[left], high[left]
        size = high - low
        row = np.repeat(low - np.cumsum(size) + size, size) + np.arange(size.sum())
        steps = np.zeros_like(row)
        while len(open_ := np.flatnonzero(self.position[row] < 0)):
            row[open_] = self._step(row[open_])
            steps[open_] += 1
        return np.repeat(known, size), self.position[row] + steps


def _known_runs(words: np.ndarray, text_of: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """The runs of known words, parted by 0, and the word that each entry stands for (-1 at a 0)."""
    known = words > 0
    joined = np.zeros(len(words), bool)
    joined[1:] = known[1:] & known[:-1] & (text_of[1:] == text_of[:-1])
    begins = np.flatnonzero(known & ~joined)
    ends = np.flatnonzero(known & ~np.append(joined[1:], False)) + 1
    long = ends - begins >= shortest
    begins, sizes = begins[long], (ends - begins)[long] + 1
    at = np.repeat(begins - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    at[np.cumsum(sizes) - 1] = -1
    at = np.concatenate([[-1], at])
    return np.where(at >= 0, words[at], 0), at


def _search(phrases: Phrases, last: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds the phrases' occurrences to each document's ``spans`` (of words) and ``items``."""
    shortest = min(phrases.by_length, default=1)

    def lists(owner: np.ndarray, values: list | np.ndarray, n: int) -> pa.Array:
        return pa.ListArray.from_arrays(np.searchsorted(owner, np.arange(n + 1)).astype(np.int32), pa.array(values))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, limit=SHARD_BYTES):
            n = len(block)
            data, offsets = utf8(block.column("text"))
            starts, ends, first = word_spans(data, offsets, separators("not_letter_or_digit"))
            text_of = np.repeat(np.arange(n), np.diff(first))
            hits = np.zeros(len(starts) + 1, np.int64)
            found = [np.zeros((0, 2), np.int64)]
            if len(starts) and len(phrases.vocabulary):
                hashes = word_hashes(data, starts, ends)
                number = np.minimum(np.searchsorted(phrases.vocabulary, hashes), len(phrases.vocabulary) - 1)
                words = np.where(phrases.vocabulary[number] == hashes, number + 1, 0)
                text, word_at = _known_runs(words, text_of, shortest)
                index = ShardIndex(text) if len(text) > 1 else None
                for size, own in phrases.by_length.items() if index else ():
                    phrase, position = index.find(own)
                    at = word_at[position]
                    np.add.at(hits, at, 1)
                    np.add.at(hits, at + size, -1)
                    begin, item = phrases.items[size]
                    many = begin[phrase + 1] - begin[phrase]
                    of = np.repeat(begin[phrase] - np.cumsum(many) + many, many) + np.arange(many.sum())
                    found.append(np.stack([np.repeat(text_of[at], many), item[of]], axis=1))
            covered = np.cumsum(hits[:-1]) > 0
            for i, spans in enumerate(block.column("spans")):
                for span in spans.as_py() or ():
                    covered[first[i] + span["start"] : first[i] + span["end"]] = True
            edge = np.zeros(len(covered) + 1, bool)
            edge[first] = True
            begins = np.flatnonzero(covered & (~np.append(False, covered[:-1]) | edge[:-1]))
            stops = np.flatnonzero(covered & (~np.append(covered[1:], False) | edge[1:])) + 1
            owner = text_of[begins]
            spans = pa.StructArray.from_arrays([pa.array(begins - first[owner]), pa.array(stops - first[owner])], ["start", "end"])
            pairs = np.unique(np.concatenate(found), axis=0)
            names = pa.array([phrases.names[i] for i in pairs[:, 1]], pa.string())
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("doc_id"),
                    block.column("carried"),
                    pa.nulls(n, pa.string()) if last else block.column("text"),
                    pa.array(np.diff(first)),
                    lists(owner, spans, n),
                    pa.array([a + b for a, b in zip(block.column("items").to_pylist(), lists(pairs[:, 0], names, n).to_pylist(), strict=True)], pa.list_(pa.string())),
                ],
                ["doc_id", "carried", "text", "n_words", "spans", "items"],
            )

    return run


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, carry: Sequence[str] = ()) -> DataFrame:
    """What each document shares with the benchmark.

    Takes ``documents(doc_id, text)`` and ``benchmark(item_id, text)``; other
    columns are ignored.  Returns ``doc_id``, ``n_words``, ``n_hit`` (words
    inside any occurrence), ``spans`` (merged occurrences as word positions,
    end excluded), ``items`` (ids of the items that occur, sorted as text) and
    ``contaminated``: at least every twentieth word is hit.

    Null and empty texts have no words and no hits, on either side; repeated
    items are each named; an empty benchmark hits nothing.  Rows keep their
    number, also if they repeat.
    """
    result = documents.select(
        F.col("doc_id").cast("long"),
        (F.struct(*carry) if carry else F.lit(False)).alias("carried"),
        F.col("text").cast("string"),
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<struct<start:long,end:long>>").alias("spans"),
        F.array().cast("array<string>").alias("items"),
    )
    items = benchmark.select(F.col("item_id").cast("string").alias("name"), F.col("text").cast("string"))
    passes = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // PASS_CHARS
    for k in range(passes):
        rows = items.filter(F.pmod(F.xxhash64("name", "text"), F.lit(passes)) == k).filter("text is not null").collect()
        phrases = collect_phrases([r.name for r in rows], [r.text for r in rows], window)
        result = result.mapInArrow(_search(phrases, k == passes - 1), result.schema)
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return (
        result.drop("text", *([] if carry else ["carried"]))
        .withColumn("n_hit", n_hit)
        .withColumn("items", F.array_sort(F.array_distinct(F.filter("items", lambda x: x.isNotNull()))))
        .withColumn("contaminated", F.expr("n_hit > 0 and 20 * n_hit >= n_words"))
    )


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark overlap of the whole ``documents`` table, its item list as count and digest."""
    found = benchmark_overlap(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        "spans",
    )
