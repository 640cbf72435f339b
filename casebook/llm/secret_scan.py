"""Secret scanning with a random forest that removes false positives.

Any long run of key characters with a digit in it is a candidate.  Most are
harmless: checksums, file names, ids, card numbers.  A random forest trained
on labelled findings tells them apart by the candidate's length, the changes
between kinds of characters in it, how much of it is made of dictionary words,
whether it stands in a path, and the words around it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm.tables import read

# An equals sign parts a name from its value, but stays where it fills up the end of a key.
CANDIDATE = r"[A-Za-z0-9+/_.-]{16,}(?:={1,2}(?![A-Za-z0-9+/_=.-]))?"
THRESHOLD = 0.5
TREES, DEPTH, FOREST_SEED = 24, 6, 11
MAX_LABELLED = 5_000  # labelled findings that the forest is trained on
# Words that harmless identifiers are often made of.
DICTIONARY = (
    "asset", "build", "bundle", "cache", "chunk", "class", "config", "content", "data", "default", "demo", "dist", "example",
    "file", "font", "image", "index", "item", "main", "module", "name", "page", "release", "sample", "script", "session",
    "static", "style", "test", "theme", "update", "upload", "user", "value", "vendor", "version",
)
# Words beside a finding, by what they hint at.
NEIGHBOURS = {
    "says_secret": r"(?i)key|token|secret|passw|credential|auth|bearer|private",
    "says_digest": r"(?i)commit|sha|md5|digest|checksum|hash|etag|revision|blob",
    "says_number": r"(?i)card|phone|order|invoice|account|isbn|call",
}
FEATURES = ("length", "changes", "digits", "capitals", "hexadecimal", "covered", "in_path", "assigned", *NEIGHBOURS)


def candidates(documents: DataFrame) -> DataFrame:
    """``(doc_id, line, word, finding, before, after)`` for every candidate of ``documents(doc_id, text)``.

    ``line`` and ``word`` count from 0; a word between blanks can hold many
    findings.  ``before`` holds what stands between the finding and the last
    run of key characters in its word, and that run; for the first one, the two
    words before and the start of its own.  ``after`` is the next word, for the
    last finding of a word.
    """
    lines = documents.filter(F.col("text").rlike("[0-9]")).select("doc_id", F.posexplode(F.split("text", "\n", -1)).alias("line", "content"))
    lines = lines.filter(F.col("content").rlike("[0-9]") & F.col("content").rlike(CANDIDATE))
    words = lines.withColumn("words", F.split("content", r"\s+")).select("doc_id", "line", "words", F.posexplode("words").alias("word", "own"))
    words = words.filter(F.col("own").rlike("[0-9]") & F.col("own").rlike(CANDIDATE))
    at = lambda k: F.coalesce(F.get("words", F.col("word") + k), F.lit(""))
    runs = F.regexp_extract_all("own", F.lit(CANDIDATE), F.lit(0))
    parts = F.arrays_zip(
        runs.alias("finding"),
        F.split("own", CANDIDATE, -1).alias("gap"),
        F.concat(F.array(F.concat_ws(" ", at(-2), at(-1), F.lit(""))), runs).alias("previous"),
        F.concat(F.array_repeat(F.lit(""), F.size(runs) - 1), F.array(at(1))).alias("after"),
    )
    found = words.select("doc_id", "line", "word", F.inline(parts).alias("finding", "gap", "previous", "after")).filter(F.col("finding").rlike("[0-9]"))
    return found.select("doc_id", "line", "word", "finding", F.concat("previous", "gap").alias("before"), "after")


def with_features(findings: DataFrame) -> DataFrame:
    """Adds the forest's inputs to ``findings(finding, before, after)``."""
    finding, length = F.col("finding"), F.length("finding")
    count: dict[str, Column] = {
        "changes": F.regexp_count(finding, F.lit(r"(?<=[a-z])(?![a-z])|(?<=[A-Z])(?![A-Z])|(?<=[0-9])(?![0-9])")),
        "digits": F.regexp_count(finding, F.lit("[0-9]")),
        "capitals": F.regexp_count(finding, F.lit("[A-Z]")),
        "hexadecimal": F.regexp_count(finding, F.lit("[0-9a-fA-F]")),
        "covered": length - F.length(F.regexp_replace(F.lower(finding), "|".join(DICTIONARY), "")),
    }
    around = F.concat_ws(" ", "before", "after")
    return findings.withColumns(
        {"length": length.cast("double")}
        | {name: value / length for name, value in count.items()}
        | {
            "in_path": (finding.contains("/") | F.col("before").rlike(r"[/\\]$") | finding.rlike(r"\.[a-z]{2,4}$")).cast("double"),
            "assigned": F.col("before").rlike("[=:][\\s\"']*$").cast("double"),
        }
        | {name: around.rlike(pattern).cast("double") for name, pattern in NEIGHBOURS.items()}
    )


def train(labelled: DataFrame) -> PipelineModel:
    """Forest from ``labelled(finding, before, after, label)``; label 1 is a secret.

    Uses at most ``MAX_LABELLED`` rows, in an order that a hash of the finding gives.
    """
    chosen = labelled.filter("finding is not null and label is not null").na.fill("", ["before", "after"])
    chosen = chosen.orderBy(F.xxhash64("finding", "before"), "label").limit(MAX_LABELLED)
    forest = RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=TREES, maxDepth=DEPTH, seed=FOREST_SEED)
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    return Pipeline(stages=[assembler, forest]).fit(with_features(chosen.withColumn("label", F.col("label").cast("double"))))


def scan(documents: DataFrame, model: PipelineModel, threshold: float = THRESHOLD) -> DataFrame:
    """``(doc_id, line, word, finding, score, is_secret)`` for every candidate.

    Null and empty texts have no candidates; repeated rows give repeated
    findings.  Other columns of ``documents`` are ignored.
    """
    found = candidates(documents.select("doc_id", F.col("text").cast("string")))
    scored = model.transform(with_features(found)).withColumn("score", vector_to_array("probability")[1])
    return scored.select("doc_id", "line", "word", "finding", "score", (F.col("score") >= threshold).alias("is_secret"))


def secrets_in_documents(spark: SparkSession, folder: str, labelled: DataFrame) -> DataFrame:
    """Scan the whole ``documents`` table with a forest trained on ``labelled``."""
    return scan(read(spark, folder, "documents"), train(labelled))
