"""Continuous landing of the event log as a clean, deduplicated table.

Every event id is written once however often it is delivered, late events
included (nothing is dropped for lateness). Rows with an unknown event type
or no ts go to a quarantine table. The table is partitioned by event day;
each micro-batch checks only the days it touches for ids already written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources import schemas
from marketlens.streaming.arrivals import DATED, read_event_stream
from marketlens.streaming.commits import Attempt, is_committed, read_committed

EVENT_TYPES = ("cart_add", "cart_set", "cart_clear", "login")


def land_epoch(batch: DataFrame, epoch: int, root: str) -> None:
    """Write one micro-batch, unless it is committed: new event ids by day, and quarantined rows."""
    spark = batch.sparkSession
    if is_committed(spark, root, epoch):
        return
    good = F.col("event_type").isin(*EVENT_TYPES) & F.col("ts").isNotNull()
    batch = batch.persist()
    events = batch.filter(good).dropDuplicates(["event_id"]).withColumn("event_date", F.to_date("ts"))
    days = events.select("event_date").distinct()
    earlier = read_committed(spark, root, "events", DATED).join(F.broadcast(days), "event_date", "left_semi")
    events = events.join(earlier.select("event_id"), "event_id", "left_anti")
    attempt = Attempt(spark, root, epoch)
    # one file per event day and epoch, not one per task and day
    attempt.write("events", events.select(*DATED.names).repartition("event_date"), ("event_date",))
    attempt.write("quarantine", batch.filter(~good | F.col("event_type").isNull()).dropDuplicates(["event_id"]))
    attempt.commit()
    batch.unpersist()


def event_log_ingest_stream(spark: SparkSession, events_dir: str, root: str,
                            max_files_per_trigger: int = 16) -> DataFrame:
    """Land every available event file under ``root`` and return the landed table."""
    query = (
        read_event_stream(spark, events_dir, max_files_per_trigger).writeStream
        .option("checkpointLocation", f"{root}/_checkpoint")
        .foreachBatch(lambda df, epoch: land_epoch(df, epoch, root))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return landed_table(spark, root)


def landed_table(spark: SparkSession, root: str) -> DataFrame:
    """The landed events: one row per distinct event id, with event_date."""
    return read_committed(spark, root, "events", DATED).drop("epoch")
