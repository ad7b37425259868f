"""First stage of the event streams: lateness by arrival order, and redeliveries.

An event is late when its ts is more than ``delay`` below the largest ts of
all events (of any type) that arrived before it, in (received_at, event_id)
order. That
rule depends only on arrival order, so any split of the stream into
micro-batches gives the same kept events (a per-batch watermark would not).

Each micro-batch (``foreachBatch``):

1. carries the high-water mark (largest ts so far) from committed epochs;
2. computes each event's prefix maximum of ts in arrival order without
   moving the batch into one partition (range partitions, per-partition
   running maxima, and a tiny table of partition offsets);
3. drops event ids that earlier epochs kept or set aside (an anti-join with
   the batch's event days) and repeats within the batch;
4. writes kept and late events and then a commit record (see ``commits``). A
   replayed epoch that is already committed is skipped, and what an attempt
   left that did not finish is never read, so a restart loses and repeats nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.sources import schemas
from marketlens.sources.sinks import checkpointed
from marketlens.streaming.commits import Attempt, commits, is_committed, only_committed, read_committed

DAY_MS = 86_400_000
#: The keys of a stateful stream share so many groups of state. A group is read and written whole, so
#: more groups suit small, frequent micro-batches. A running stream cannot change its number.
KEY_GROUPS = 2_000

#: Kept and late events as written, by day.
DATED = T.StructType([*schemas.WEB_EVENTS.schema.fields, T.StructField("event_date", T.DateType(), True)])


def read_event_stream(spark: SparkSession, events_dir: str, max_files_per_trigger: int = 16) -> DataFrame:
    """The site's event log as a stream of Parquet files, with its declared schema.

    Files are taken oldest first, ``max_files_per_trigger`` per micro-batch.
    """
    return (
        spark.readStream.schema(schemas.WEB_EVENTS.schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(events_dir)
    )


def prefix_max_before(df: DataFrame, order: list[str], value: str, name: str) -> DataFrame:
    """``name`` = max of ``value`` over rows strictly before each row in ``order``.

    Range partitions keep the order across partitions; each partition's
    running maximum plus the maximum of all earlier partitions gives the
    global prefix maximum.
    """
    # stored once: adaptive execution may merge partitions differently in each use
    ranged = checkpointed(df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()))
    w_local = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.max(value).over(w_local))
    parts = ranged.groupBy("_part").agg(F.max(value).alias("_pmax"))
    offsets = parts.select(
        "_part",
        F.max("_pmax").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_before"),
    )
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.greatest("_local", "_before"))
        .drop("_part", "_local", "_before")
    )


def split_epoch(spark: SparkSession, batch: DataFrame, epoch: int, root: str,
                delay_ms: int = 3 * DAY_MS, event_filter=None) -> None:
    """Handle one micro-batch: write kept and late events of ``epoch`` under ``root``."""
    if is_committed(spark, root, epoch):
        return
    high = commits(spark, root).agg(F.max("high_water")).first()[0]
    # the high-water mark runs over every event read, whatever its type
    events = batch.dropDuplicates(["event_id"])
    ordered = prefix_max_before(events, ["received_at", "event_id"], "ts", "_seen_before")
    seen = F.greatest(F.col("_seen_before"), F.lit(high).cast("timestamp")) if high is not None \
        else F.col("_seen_before")
    marked = ordered.withColumn("_seen", seen).withColumn(
        "late",
        F.col("ts").isNotNull() & F.col("_seen").isNotNull()
        & (F.unix_millis("ts") < F.unix_millis("_seen") - F.lit(delay_ms)),
    ).drop("_seen_before").withColumn("event_date", F.to_date("ts"))
    cached = marked.persist()
    new_high = cached.agg(F.max("ts")).first()[0]
    if event_filter is not None:
        marked = marked.filter(event_filter)
    days = marked.select("event_date").distinct()
    for table in ("kept", "late"):
        earlier = read_committed(spark, root, table, DATED).join(days, "event_date", "left_semi")
        marked = marked.join(earlier.select("event_id"), "event_id", "left_anti")
    attempt = Attempt(spark, root, epoch)
    attempt.write("kept", marked.filter(~F.col("late")).select(*DATED.names))
    attempt.write("late", marked.filter("late").select(*DATED.names))
    if high is not None and (new_high is None or new_high < high):
        new_high = high
    attempt.commit(new_high)
    cached.unpersist()


def run_arrivals(spark: SparkSession, events_dir: str, root: str, event_types: tuple[str, ...],
                 delay_ms: int = 3 * DAY_MS, max_files_per_trigger: int = 16) -> None:
    """Run the first stage over every available file, then stop."""
    events = read_event_stream(spark, events_dir, max_files_per_trigger)
    cond = F.col("event_type").isin(*event_types)
    query = (
        events.writeStream
        .option("checkpointLocation", f"{root}/_checkpoint_arrivals")
        .foreachBatch(lambda df, epoch: split_epoch(spark, df, epoch, root, delay_ms, cond))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def kept_stream(spark: SparkSession, root: str) -> DataFrame:
    """The kept events as a stream, every epoch that is new in one micro-batch.

    Every kept event's ts is at least (largest ts of earlier arrivals) minus
    the delay. Epochs are never split between micro-batches, however many files
    they have, so no kept event is ever behind the second stage's watermark.
    """
    schema = T.StructType([*DATED.fields, T.StructField("epoch", T.LongType()), T.StructField("attempt", T.StringType())])
    # no limit of files: one would cut epochs apart
    return only_committed(spark.readStream.schema(schema).parquet(f"{root}/kept"), root)


def key_group(*key: str) -> Column:
    """The group of state that holds a key; equal keys, nulls included, are in one group."""
    return F.pmod(F.xxhash64(*key), F.lit(KEY_GROUPS))


def late_counts(spark: SparkSession, root: str, streams: dict[str, tuple[str, ...]]) -> DataFrame:
    """Late and kept events of each stream (its name and event types) after a run of the first stage.

    Counts come from committed micro-batches, so a restart counts nothing twice.
    """
    names = spark.createDataFrame([(s, t) for s, types in streams.items() for t in types], "stream string, event_type string")
    found = [
        read_committed(spark, root, table, DATED).select("event_type", F.lit(late).alias("late"))
        for table, late in (("kept", False), ("late", True))
    ]
    return names.join(found[0].unionByName(found[1]), "event_type", "left").groupBy("stream").agg(
        F.count_if("late").alias("late_events"), F.count_if(~F.col("late")).alias("kept_events")
    )
