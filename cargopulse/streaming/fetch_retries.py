"""The tracking client's retry queue as a stream: what is tried again, and when.

The log of attempts is read as it grows. The query's state keeps the attempts
of every key, and each batch compares the retries they call for with the queue
so far, so a restart neither loses a waiting key nor asks again for a finished
one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cargopulse.operators.enrichment import BACKOFF_BASE, MAX_ATTEMPTS, decode
from cargopulse.sources.registry import write_load
from cargopulse.streaming.jobs import load_names, read_landing

_CHANGES = (
    "shipment_id string, attempt int, due_us long, retried boolean, released boolean, dropped boolean, "
    "change long, log_us long, batch_id string"
)


def logged_attempts(responses: DataFrame) -> DataFrame:
    """The attempts of each key: ``a1``, ``a2`` and so on with their time and the wait they ask for, null if final.

    ``newest_us`` is the time of the key's latest attempt. A repeated attempt
    number takes the smaller ``response_id``.
    """
    reply = decode(F.col("status"), F.col("body"))
    backoff = F.pow(F.lit(BACKOFF_BASE), F.col("attempt"))
    seconds = F.when(F.col("reply.outcome") == "rate_limited", F.greatest("reply.retry_after", F.lit(0))).when(F.col("reply.retriable"), backoff)
    logged = responses.where(F.col("attempt").between(1, MAX_ATTEMPTS)).withColumn("reply", reply).select(
        "shipment_id", "attempt",
        F.struct("response_id", F.unix_micros("received_at").alias("at_us"), (seconds * 1_000_000).cast("long").alias("wait_us")).alias("a"),
    )
    numbered = [F.min(F.when(F.col("attempt") == n, F.col("a"))).alias(f"a{n}") for n in range(1, MAX_ATTEMPTS + 1)]
    return logged.groupBy("shipment_id").agg(F.max("a.at_us").alias("newest_us"), *numbered)


def retries_called_for(attempts: DataFrame) -> DataFrame:
    """For each key and retry number when it is due, null if it is not called for, and whether it has been made.

    Attempts count from 1 on as long as the one before was retriable.
    """
    retries: list[Column] = []
    called = F.lit(True)
    for n in range(1, MAX_ATTEMPTS):
        called = called & F.col(f"a{n}.wait_us").isNotNull()
        due = F.when(called, F.col(f"a{n}.at_us") + F.col(f"a{n}.wait_us"))
        retries.append(F.struct(F.lit(n + 1).alias("attempt"), due.alias("due_us"), F.col(f"a{n + 1}").isNotNull().alias("retried")))
    return attempts.select("shipment_id", "newest_us", F.inline(F.array(*retries)))


def last_changes(changes: DataFrame) -> DataFrame:
    """The latest change of each retry."""
    fields = ("change", "due_us", "retried", "released", "dropped")
    last = changes.groupBy("shipment_id", "attempt").agg(F.max(F.struct(*fields)).alias("last"))
    return last.select("shipment_id", "attempt", *[f"last.{c}" for c in fields])


def queue_changes(retries: DataFrame, queue: DataFrame, log_us: int) -> DataFrame:
    """What changes in the ``queue`` by the ``retries`` of keys with new attempts, and by waits that are over at ``log_us``."""
    before = queue.select("shipment_id", "attempt", F.struct("due_us", "retried", "released", "dropped").alias("before"))
    both = retries.withColumn("seen", F.lit(True)).join(before, ["shipment_id", "attempt"], "full")
    due = F.when(F.col("seen"), F.col("due_us")).otherwise(F.when(~F.col("before.dropped"), F.col("before.due_us")))
    both = both.withColumn("due_us", due).withColumn("retried", F.coalesce("retried", "before.retried"))
    called = F.struct("due_us", "retried", (F.col("due_us") <= log_us).alias("released"), F.lit(False).alias("dropped"))
    dropped = F.struct("before.due_us", "before.retried", "before.released", F.lit(True).alias("dropped"))
    after = F.when(F.col("due_us").isNotNull(), called).when(F.col("before").isNotNull(), dropped)
    changed = both.select("shipment_id", "attempt", "before", after.alias("after"))
    return changed.where("after is not null and not (after <=> before)").select("shipment_id", "attempt", "after.*")


def retry_queue(changes: DataFrame) -> DataFrame:
    """The queue after all ``changes``: one row for each retry that a key's attempts call for.

    ``released`` tells that the wait was over when the stream last looked;
    a released retry that is not ``retried`` yet is what a client does next.
    """
    last = last_changes(changes).where("not dropped")
    return last.select("shipment_id", "attempt", F.timestamp_micros("due_us").alias("due_at"), "retried", "released")


def stream_fetch_retries(
    spark: SparkSession,
    landing_dir: str,
    changes_path: str,
    checkpoint: str,
    files_per_batch: int | None = 1,
    late_by: str = "1 hour",
) -> StreamingQuery:
    """Keep the retry queue's changes at ``changes_path``; ``retry_queue`` reads the queue from them.

    Time is that of the log: a retry is released once the log has gone
    ``late_by`` beyond the end of its wait, never earlier. Attempts count
    however late they land.
    """
    load = load_names(spark, checkpoint)
    attempts = logged_attempts(read_landing(spark, "api_responses", landing_dir, files_per_batch))
    # The first batch reads a queue without changes.
    spark.createDataFrame([], _CHANGES).write.mode("append").partitionBy("batch_id").parquet(changes_path)

    def per_batch(df: DataFrame, batch_id: int) -> None:
        earlier = spark.read.schema(_CHANGES).parquet(changes_path).where(F.col("batch_id") != load(batch_id))
        retries = retries_called_for(df).persist()
        try:
            newest = F.timestamp_micros(F.max("newest_us")) - F.expr(f"interval '{late_by}'")
            reached = retries.agg(F.unix_micros(newest)).first()[0]
            looked, change = earlier.agg(F.max("log_us"), F.coalesce(F.max("change"), F.lit(0)) + 1).first()
            if reached is None:
                return
            log_us = max(reached, looked) if looked is not None else reached
            changes = queue_changes(retries, last_changes(earlier), log_us)
            changes = changes.withColumn("change", F.lit(change).cast("long")).withColumn("log_us", F.lit(log_us).cast("long"))
            write_load(changes, changes_path, load(batch_id), "batch_id")
        finally:
            retries.unpersist()

    return (
        attempts.writeStream.outputMode("update")
        .foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
