"""From raw documents to token ids, in five stages that each read the last one's output.

Every stage but the last returns the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm.language_id import keep_identified, learn_from
from casebook.llm.line_dedup import dedupe_lines
from casebook.llm.phrase_index import benchmark_overlap
from casebook.llm.piece_tokens import encode, read_model
from casebook.llm.shingle_join import near_duplicates
from casebook.llm.tables import read, stored


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: no text, or no letter in it."""
    return keep_identified(docs, learn_from(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first of all lines that say the same; ``n_chars`` follows the text."""
    return dedupe_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Of rows that repeat an id and its text, one stays.  Rows without an id can't
    be named as the first of a group, so all of them stay.
    """
    named = docs.filter("doc_id is not null")
    first = near_duplicates(named).filter("doc_id = component_id").select("doc_id")
    kept = named.join(first, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"])
    return kept.unionByName(docs.filter("doc_id is null"))


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text is made up of benchmark passages by a twentieth or more, with or without an id."""
    found = benchmark_overlap(docs, read(spark, sf_dir, "benchmark"), carry=docs.columns)
    return found.filter("not contaminated").select("carried.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the documents that are left."""
    return encode(docs, read_model())


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_texts),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name, texts=True)
    return docs
