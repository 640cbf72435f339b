"""Language identification by partial matching over byte contexts.

Each language gets a tree of byte contexts up to two bytes deep, counted over
all training texts.  A byte's probability comes from the longest context that
has seen it; every shorter step pays the escape probability of the context it
leaves.  After training the counts stand still, so the code length of a byte
depends only on itself and the two bytes before it, and a text's code length
under a language is a sum of table entries.  The shortest code wins.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm.tables import read, text_batches
from casebook.llm.words import SMALL_BLOCK_BYTES, blocks, utf8

UNDETERMINED = "und"
FOLD = np.arange(256, dtype=np.int32)
FOLD[65:91] += 32  # A-Z as a-z


def _with_contexts(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each byte and the two before it as a three-byte number; a text starts after two zeros."""
    before = np.zeros_like(symbols)
    before[1:] = symbols[:-1]
    earlier = np.zeros_like(symbols)
    earlier[2:] = symbols[:-2]
    first = offsets[:-1][np.diff(offsets) > 0]
    before[first] = earlier[first] = 0
    second = offsets[:-1][np.diff(offsets) > 1] + 1
    earlier[second] = 0
    return (earlier << 16) | (before << 8) | symbols


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(lang, gram, n)``: three-byte sequences of one task, added up per language."""
    totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    for block in blocks(batches, limit=SMALL_BLOCK_BYTES):
        langs = block.column("lang").dictionary_encode()
        data, offsets = utf8(block.column("text"))
        grams = _with_contexts(FOLD[data], offsets)
        of = np.repeat(langs.indices.to_numpy(), np.diff(offsets))
        for k, lang in enumerate(langs.dictionary.to_pylist()):
            seen, n = np.unique(grams[of == k], return_counts=True)
            if lang in totals:
                old, m = totals[lang]
                seen, at = np.unique(np.concatenate([old, seen]), return_inverse=True)
                n = np.bincount(at, np.concatenate([m, n])).astype(np.int64)
            totals[lang] = seen, n
    for lang, (seen, n) in totals.items():
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen, pa.int32()), pa.array(n, pa.int64())], ["lang", "gram", "n"])


def _refined(shorter: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Probabilities of the bytes (columns) after each context (row), from those after its shorter context."""
    total, distinct = n.sum(axis=-1, keepdims=True), (n > 0).sum(axis=-1, keepdims=True)
    seen = np.maximum(total + distinct, 1)
    return np.where(n > 0, n / seen, np.where(total > 0, distinct / seen, 1) * shorter)


class Model:
    """Each language's code lengths: a row for every context, a column for every byte.

    The first 256 rows are contexts of one byte.  Contexts of two bytes have a row
    if any language has seen them; the others use that of their last byte.
    """

    def __init__(self, lang: np.ndarray, gram: np.ndarray, n: np.ndarray) -> None:
        self.languages = sorted(set(lang.tolist()))
        pairs = np.unique(gram >> 8)
        self.row = np.tile(np.arange(256), 256)
        self.row[pairs] = 256 + np.arange(len(pairs))
        self.tables = []
        for name in self.languages:
            mine, many = gram[lang == name], n[lang == name]
            longer = np.bincount((self.row[mine >> 8] - 256) * 256 + (mine & 255), many, len(pairs) * 256).reshape(-1, 256)
            single = np.bincount(mine & 0xFFFF, many, 1 << 16).reshape(256, 256)
            after_one = _refined(_refined(np.full(256, 1 / 256), single.sum(axis=0)), single)
            after_two = _refined(after_one[pairs & 255], longer)
            self.tables.append(-np.log2(np.concatenate([after_one, after_two])).astype(np.float32).ravel())

    def bits(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Code length of every text (row) under every language (column)."""
        result = np.zeros((len(offsets) - 1, len(self.languages)))
        filled = np.flatnonzero(np.diff(offsets) > 0)
        if len(filled):
            grams = _with_contexts(FOLD[data], offsets)
            index = (self.row[grams >> 8] << 8) | (grams & 255)
            for k, table in enumerate(self.tables):
                result[filled, k] = np.add.reduceat(table[index], offsets[filled], dtype=np.float64)
        return result


def train(texts: DataFrame) -> Model:
    """Count over all rows of ``texts(text, lang)``.

    The driver receives one row per language and distinct three-byte sequence,
    at most 2^24 per language however large the input is, as arrays.
    """
    counts = texts.filter("lang is not null and text is not null").mapInArrow(_count, "lang string, gram int, n long")
    with text_batches(texts.sparkSession):
        found = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    return Model(*(found.column(c).to_numpy() for c in ("lang", "gram", "n")))


def _has_letter(texts: pa.Array, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which texts hold a letter of any script."""
    letters = np.concatenate([[0], np.cumsum((FOLD[data] >= 97) & (FOLD[data] <= 122))])
    known = letters[offsets[1:]] > letters[offsets[:-1]]
    for i in np.flatnonzero(~known):
        known[i] = any(map(str.isalpha, texts[int(i)].as_py() or ""))
    return known


def _languages(model: Model, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Language and score of every text."""
    data, offsets = utf8(texts)
    known = _has_letter(texts, data, offsets)
    if not model.languages:
        return np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
    bits = model.bits(data, offsets)
    best = bits.argmin(axis=1)
    score = 1 / np.exp2(bits.min(axis=1, keepdims=True) - bits).sum(axis=1)
    names = np.array([*model.languages, UNDETERMINED], object)[np.where(known, best, len(model.languages))]
    return names, np.where(known, score, 0.0)


def _keep(model: Model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, limit=SMALL_BLOCK_BYTES):
            names, _ = _languages(model, block.column("text"))
            yield block.filter(pa.array(names != UNDETERMINED, pa.bool_()))

    return run


def _predict(model: Model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, limit=SMALL_BLOCK_BYTES):
            names, score = _languages(model, block.column("text"))
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(names, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    return run


def identify(documents: DataFrame, model: Model) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row of ``documents(doc_id, text)``.

    ``score`` is the language's share among all languages, each weighted by two
    to the minus code length.  A text that is null, empty or without any letter
    is ``und`` with score 0, as is every text if nothing was learned.  Equal
    code lengths go to the name that sorts first.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(_predict(model), "doc_id long, lang_pred string, score double")


def keep_identified(documents: DataFrame, model: Model) -> DataFrame:
    """The rows, with all their columns, to which ``identify`` gives a language."""
    return documents.mapInArrow(_keep(model), documents.schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """The third of all documents that is kept out of training."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def learn_from(documents: DataFrame) -> Model:
    """A model from the documents that are not held out."""
    return train(documents.filter(~held_out()).select("text", "lang"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of them."""
    documents = read(spark, folder, "documents")
    return identify(documents, learn_from(documents)).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
