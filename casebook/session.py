"""Session settings and durable storage locations."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

# Session settings the jobs are tuned for; any session works without them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

OUTPUT_DIR_CONF = "spark.casebook.output.dir"


def build_session(master: str | None = None, app_name: str = "casebook", **conf: str) -> SparkSession:
    """A session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """A folder that the driver and every executor reach, the same for each session.

    ``spark.checkpoint.dir`` names it; where that is unset, the warehouse
    folder serves.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    own = spark.sparkContext.getCheckpointDir()  # a folder of this session inside the named one
    if not path and own:
        path = own.rstrip("/").rpartition("/")[0]
    return (path or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def output_dir(spark: SparkSession, job: str) -> str:
    """Where a job writes its tables: ``spark.casebook.output.dir`` or the shared folder."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None) or shared_dir(spark) + "/casebook"
    return f"{root.rstrip('/')}/{job}"


def input_dir(spark: SparkSession, job: str, folder: str) -> str:
    """The job's output folder for one input folder, the same in every session."""
    return f"{output_dir(spark, job)}/{hashlib.sha1(folder.rstrip('/').encode()).hexdigest()[:16]}"
