"""Delivery files: which version of each is in force, and how late they came.

A file that is delivered again carries ``_resend`` in its name.  Deliveries are
few next to their lines, so versions are compared per file, and the lines follow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.functions.text import blank_to_null, parse_date
from casebook.operators.charges import names_a_charge

RESEND_MARK = "_resend"
RECORD_FIELDS = ("jdc", "parish", "age", "charge", "conviction_date")


def deliveries_in_force(raw: DataFrame) -> DataFrame:
    """The current record set: of each delivery the latest version, whole.

    ``file`` is the name without any ``_resend``.  The version with the latest
    ``delivered_at`` is in force (the greatest name, if several are), and lines
    that only another version has are gone.  Lines loaded twice count once.  The
    result can be given to this function again, alone or with newer deliveries.
    """
    versions = raw.groupBy("source_file").agg(F.max("delivered_at").alias("delivered_at"))
    versions = versions.withColumn("file", F.replace("source_file", F.lit(RESEND_MARK), F.lit("")))
    latest = versions.groupBy("file").agg(F.max(F.struct("delivered_at", "source_file")).alias("_version"))
    current = latest.select("file", "_version.*")
    lines = raw.drop("delivered_at", "file").join(current, "source_file").dropDuplicates(["source_file", "line_no"])
    fields = ["jdc", "parish", "age", "charge", "conviction_date"]
    return lines.select("file", "line_no", "source_file", "delivered_at", *fields)


def delivery_lag(raw: DataFrame) -> DataFrame:
    """Per delivery file: days since its newest conviction, and since the original if it is a resend.

    A resend is paired with the file whose name lacks the last ``_resend``; the
    delay is null where that file is not among the deliveries.
    """
    convicted = parse_date(blank_to_null("conviction_date"))
    files = raw.groupBy("source_file").agg(
        F.max("delivered_at").alias("delivered_at"), F.max(convicted).alias("newest_conviction")
    )
    original = F.regexp_replace("source_file", f"(?s)^(.*){RESEND_MARK}(.*)$", "$1$2")
    files = files.withColumn("resend_of", F.when(F.contains("source_file", F.lit(RESEND_MARK)), original))
    first = files.select(F.col("source_file").alias("resend_of"), F.col("delivered_at").alias("_first_at"))
    days = lambda later, earlier: F.datediff(F.col(later).cast("date"), F.col(earlier).cast("date")).cast("long")
    return files.join(first, "resend_of", "left").select(
        "source_file",
        "delivered_at",
        "newest_conviction",
        days("delivered_at", "newest_conviction").alias("lag_days"),
        "resend_of",
        days("delivered_at", "_first_at").alias("resend_delay_days"),
    )


def both_feeds(raw: DataFrame, parsed: DataFrame) -> DataFrame:
    """Delivered records and parsed CSV lines in one table; ``rejected`` marks broken lines."""
    records = raw.select(F.lit("records").alias("feed"), "source_file", "line_no", "delivered_at", *RECORD_FIELDS, F.lit(False).alias("rejected"))
    lines = parsed.select(
        F.lit("lines").alias("feed"),
        F.col("file_name").alias("source_file"),
        "line_no",
        F.lit(None).cast(raw.schema["delivered_at"].dataType).alias("delivered_at"),
        *RECORD_FIELDS,
        F.isnotnull("reason").alias("rejected"),
    )
    return records.union(lines)


def accepted_rows(delivered: DataFrame) -> DataFrame:
    """One row per readable line of each file of both feeds; ``in_force`` tells whether it counts.

    Of all versions of a file the latest is in force, whole.  CSV files have no
    delivery time: they are older than any record file and equally old among
    themselves, where the greatest name wins.  A file without a readable line is
    no version.
    """
    readable = delivered.where("not rejected").drop("rejected")
    versions = readable.groupBy("feed", "source_file").agg(F.max("delivered_at").alias("_at"))
    file = F.replace("source_file", F.lit(RESEND_MARK), F.lit(""))
    age = F.struct((F.col("feed") == "records").alias("timed"), "_at", "source_file", "feed")
    latest = versions.groupBy(file.alias("file")).agg(F.max(age).alias("_latest"))
    current = latest.select("_latest.feed", "_latest.source_file", F.lit(True).alias("in_force"))
    rows = readable.dropDuplicates(["feed", "source_file", "line_no"]).join(current, ["feed", "source_file"], "left")
    return rows.withColumn("in_force", F.coalesce("in_force", F.lit(False)))


def account_of_lines(delivered: DataFrame, accepted: DataFrame) -> DataFrame:
    """What became of every delivered line, per file: each counts in one column after ``received``."""
    received = delivered.groupBy("feed", "source_file").agg(
        F.count(F.lit(1)).alias("received"), F.count_if("rejected").alias("rejected"), F.lit(0).alias("_first"), *[F.lit(0).alias(c) for c in ("replaced", "no_charge", "people")]
    )
    in_force, charged = F.col("in_force"), F.coalesce(names_a_charge(blank_to_null("charge")), F.lit(False))
    kept = accepted.groupBy("feed", "source_file").agg(
        F.lit(0).alias("received"),
        F.lit(0).alias("rejected"),
        F.count(F.lit(1)).alias("_first"),
        F.count_if(~in_force).alias("replaced"),
        F.count_if(in_force & ~charged).alias("no_charge"),
        F.count_if(in_force & charged).alias("people"),
    )
    names = ["received", "rejected", "_first", "replaced", "no_charge", "people"]
    sums = received.union(kept).groupBy("feed", "source_file").agg(*[F.sum(c).alias(c) for c in names])
    repeated = (F.col("received") - F.col("rejected") - F.col("_first")).alias("repeated")
    return sums.select("feed", "source_file", "received", "rejected", repeated, "replaced", "no_charge", "people")
