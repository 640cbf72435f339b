"""Phrases whose words stand together more often than chance.

Numbers that stand for the phrases are counted first, one length after the other.
A phrase can only be frequent if its beginning and its end, one word shorter,
are; tasks test both against a bitmap of fixed size.  Each number also remembers
one group of documents that its phrase occurs in.  One more scan reads the texts
of the frequent phrases there and nowhere else, so a phrase travels as text about
once, however often it occurs.  The counts then lie in two sorted streams, one
ordered by how a phrase begins and one by how it ends.  Both are merged in
lockstep with the stream of all counts, which gives each phrase the counts of
its parts and tells each part whether a longer phrase covers it.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.llm.bitmaps import bitmap_of, may_hold
from casebook.llm.tables import read, stored
from casebook.llm.words import blocks, mixed, utf8, word_hashes, word_spans

MIN_COUNT = 100
MAX_WORDS = 5
TOP = 2000
NO_LANGUAGE = "und"


_CODES = np.arange(256)
BREAKS = np.isin(_CODES, [ord(c) for c in ".,;:!?"]) | ((_CODES >= 10) & (_CODES <= 13))
SEPARATORS = BREAKS | (_CODES == 32) | (_CODES == 9)
LOWER = np.where((_CODES >= 65) & (_CODES <= 90), _CODES + 32, _CODES).astype(np.uint8)
_STEP = np.uint64(0xD6E8FEB86659FD93)
GROUPS = 1 << 12  # of documents, by what they say


def _slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The texts between ``starts`` and ``ends`` in lower case."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(LOWER[data[at]]))


def _started(lang: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hashes of one-word phrases."""
    return mixed(word + lang * _STEP)


def _extended(phrase: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hashes of phrases with one more word."""
    return mixed(phrase * _STEP + word)


def _at_home(phrase: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Numbers for phrases in groups of documents."""
    return mixed(phrase + (group.astype(np.uint64) + np.uint64(1)) * _STEP)


class _Phrases:
    """The words of a block of texts, and the phrases that they form."""

    def __init__(self, block: pa.RecordBatch):
        self.data, offsets = utf8(block.column("text"))
        self.starts, self.ends, first = word_spans(self.data, offsets, SEPARATORS)
        langs = block.column("lang").dictionary_encode()
        self.langs = langs.dictionary
        names, places = utf8(self.langs)
        self.lang = np.repeat(langs.indices.to_numpy(zero_copy_only=False), np.diff(first))
        self.piece = np.cumsum(BREAKS[self.data])[self.starts] + np.repeat(np.arange(len(block)), np.diff(first))
        self.word = word_hashes(self.data, self.starts, self.ends)
        sums = np.append(np.uint64(0), np.cumsum(self.word, dtype=np.uint64))[first]
        self.group = np.repeat((mixed(sums[1:] - sums[:-1]) % np.uint64(GROUPS)).astype(np.int16), np.diff(first))
        self.single = _started(word_hashes(names, places[:-1], places[1:])[self.lang], self.word)

    def hashes(self) -> Iterator[np.ndarray]:
        """The hash of the phrase that starts at each word, for one word, two and so on."""
        phrase = self.single
        for length in itertools.count(1):
            yield phrase
            phrase = _extended(phrase[: max(len(self.word) - length, 0)], self.word[length:])

    def whole(self, words: int) -> np.ndarray:
        """Which phrases of so many words lie within one piece of text."""
        n = max(len(self.word) - words + 1, 0)
        return self.piece[:n] == self.piece[words - 1 :]

    def texts(self, at: np.ndarray, words: int) -> pa.Array:
        """The phrases that start at the given words, with single blanks."""
        return pc.replace_substring_regex(_slices(self.data, self.starts[at], self.ends[at + words - 1]), "[ \t]+", " ")


def hash_counts(texts: DataFrame, words: int, known: np.ndarray | None) -> DataFrame:
    """``hash, a, home`` of the phrases of so many words that may be frequent.

    ``home`` is a group of documents in which the phrase occurs.  ``known`` is the
    bitmap of frequent phrases that are one word shorter.
    """
    shared = texts.sparkSession.sparkContext.broadcast(known)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            phrases = _Phrases(block)
            *_, shorter, found = itertools.islice(itertools.chain([None], phrases.hashes()), words + 1)
            group = phrases.group[: len(found)]
            if words > 1:
                frequent = may_hold(shared.value, shorter)
                kept = frequent[: len(found)] & frequent[1:] & phrases.whole(words)
                found, group = found[kept], group[kept]
            hashes, place, counts = np.unique(found, return_index=True, return_counts=True)
            yield pa.record_batch([pa.array(hashes.view(np.int64)), pa.array(counts), pa.array(group[place])], names=["hash", "n", "home"])

    return texts.mapInArrow(counted, "hash long, n long, home short").groupBy("hash").agg(F.sum("n").alias("a"), F.min("home").alias("home"))


def home_bitmap(counts: DataFrame) -> np.ndarray:
    """The bitmap that tells where to read the text of each phrase in ``counts(hash, home)``."""

    def numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            phrase, home = (batch.column(c).to_numpy() for c in ("hash", "home"))
            yield pa.record_batch([pa.array(_at_home(phrase.view(np.uint64), home).view(np.int64))], names=["number"])

    return bitmap_of(counts.select("hash", "home").mapInArrow(numbers, "number long"), "number")


def phrase_texts(texts: DataFrame, homes: list[np.ndarray]) -> DataFrame:
    """``hash, lang, phrase, words, n`` of the phrases in the bitmaps of homes, one bitmap for each length.

    A phrase may have several rows, and a few others may be among them.  Rows of
    no words add up to the number ``n`` of all words of a language.
    """
    shared = texts.sparkSession.sparkContext.broadcast(homes)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(hashes: np.ndarray, lang: np.ndarray, phrase: pa.Array, words: int, counts: np.ndarray) -> pa.RecordBatch:
            columns = [pa.array(hashes.view(np.int64)), phrases.langs.take(pa.array(lang)), phrase, pa.array(np.full(len(lang), words, np.int32)), pa.array(counts)]
            return pa.record_batch(columns, names=["hash", "lang", "phrase", "words", "n"])

        for block in blocks(batches):
            phrases = _Phrases(block)
            lang, counts = np.unique(phrases.lang, return_counts=True)
            yield rows(np.zeros(len(lang), np.uint64), lang, pa.array([""] * len(lang), pa.string()), 0, counts)
            for words, (bitmap, hashes) in enumerate(zip(shared.value, phrases.hashes()), 1):
                at = np.flatnonzero(phrases.whole(words) & may_hold(bitmap, _at_home(hashes, phrases.group[: len(hashes)])))
                different, place = np.unique(hashes[at], return_index=True)
                yield rows(different, phrases.lang[at[place]], phrases.texts(at[place], words), words, np.zeros(len(place), np.int64))

    return texts.mapInArrow(found, "hash long, lang string, phrase string, words int, n long")


def frequent_phrases(documents: DataFrame, min_count: int, max_words: int) -> tuple[DataFrame, DataFrame]:
    """``lang, phrase, words, a`` of all phrases that occur ``min_count`` times, and ``lang, n``: all words."""
    texts = documents.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    counts: list[DataFrame] = []
    homes: list[np.ndarray] = []
    known = None
    for words in range(1, max_words + 1):
        counts.append(stored(hash_counts(texts, words, known).filter(F.col("a") >= min_count), "frequent-hashes"))
        known = bitmap_of(counts[-1], "hash")
        homes.append(home_bitmap(counts[-1]))
        if not known.any():
            break
    found = stored(phrase_texts(texts, homes), "phrase-texts")
    sizes = found.filter("words = 0").groupBy("lang").agg(F.sum("n").alias("n"))
    named = found.filter("words > 0").dropDuplicates(["hash"]).join(reduce(DataFrame.union, counts), "hash")
    return stored(named.select("lang", "phrase", "words", "a"), "phrase-counts"), sizes


def mine_phrases(documents: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of two to ``max_words`` words in each language, by how far they exceed chance.

    Words are parted by blanks and tabs, pieces of text by ``. , ; : ! ?`` and
    line ends, and A-Z count as a-z.  A phrase occurs ``a`` times; cut in two,
    its parts occur ``l`` and ``r`` times among the ``n`` words of the language.
    Its score is the lowest ``floor(1000 * a * n / (l * r))`` of all cuts, the
    earliest of equal ones.  Phrases that occur only inside a longer one that is
    just as frequent are left out.  Ranks go by score, then count, then phrase.

    Reads ``lang`` and ``text`` of every row; repeated rows count each time.  A
    missing language is ``und``, a missing text is empty, and an empty table
    gives no rows.
    """
    counts, sizes = frequent_phrases(documents, min_count, max_words)
    cuts = counts.filter("words > 1").select("lang", "phrase", "words", "a", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    parts = F.split("phrase", " ")
    cuts = cuts.withColumns({"start": F.array_join(F.slice(parts, 1, F.col("cut")), " "), "rest": F.array_join(F.slice(parts, F.col("cut") + 1, F.col("words")), " ")})
    by_start = counts.select("lang", F.col("phrase").alias("start"), F.col("a").alias("l"))
    by_end = counts.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r"))
    both = stored(cuts.join(by_start.hint("merge"), ["lang", "start"]).join(by_end.hint("merge"), ["lang", "rest"]), "phrase-cuts")
    covered = both.filter("cut = words - 1 and l = a").select("lang", F.col("start").alias("phrase"))
    covered = covered.union(both.filter("cut = 1 and r = a").select("lang", "rest"))
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    score = F.expr("(1000BD * whole * every) div (first * second)")
    scored = both.join(F.broadcast(sizes), "lang").withColumns({"whole": exact("a"), "every": exact("n"), "first": exact("l"), "second": exact("r")}).withColumn("score", score)
    lowest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r", "n")).alias("of"))
    kept = lowest.join(covered.hint("merge"), ["lang", "phrase"], "left_anti").select("lang", "phrase", "of.*")
    order = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of the whole ``documents`` table."""
    return mine_phrases(read(spark, folder, "documents"))
