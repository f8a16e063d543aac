"""Session helpers: the shared work folder and UTC-safe settings."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or land intermediate tables write below it, so
    every executor can read what another one wrote.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every "
            "executor can reach (for example an object-store prefix)"
        )
    return found.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared folder for one job run."""
    return f"{shared_dir(spark)}/cargopulse/{name}-{uuid.uuid4().hex[:12]}"


def session_time_zone(spark: SparkSession) -> str:
    """The session time zone used for calendar expressions."""
    return spark.conf.get("spark.sql.session.timeZone", "UTC")


def accept_repeated_names(spark: SparkSession) -> None:
    """Let the session read JSON objects that repeat a name; the last value counts.

    By default Spark takes such a body for invalid JSON, and all its rows would be lost.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
