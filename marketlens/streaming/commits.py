"""Exactly-once tables written by micro-batches.

A micro-batch may run again after a crash, at any point of its writes. So each
attempt writes into folders of its own, ``<root>/<table>/epoch=N/attempt=X``, and
ends with one commit record that names it. Readers take only committed
attempts: what a lost attempt left behind, whole or half written, never counts.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMITS = T.StructType([
    T.StructField("epoch", T.LongType(), False),
    T.StructField("attempt", T.StringType(), False),
    T.StructField("high_water", T.TimestampType(), True),
])


def read_or_none(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None while there is none."""
    try:
        reader = spark.read if schema is None else spark.read.schema(schema)
        df = reader.parquet(path)
        df.schema  # resolve the folder now
        return df
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def commits(spark: SparkSession, root: str) -> DataFrame:
    """The commit records under ``root``, one for each finished micro-batch."""
    records = read_or_none(spark, f"{root}/_epochs", COMMITS)
    return spark.createDataFrame([], COMMITS) if records is None else records


def is_committed(spark: SparkSession, root: str, epoch: int) -> bool:
    return not commits(spark, root).filter(F.col("epoch") == epoch).isEmpty()


class Attempt:
    """One try at a micro-batch: write its tables, then commit."""

    def __init__(self, spark: SparkSession, root: str, epoch: int):
        self.spark, self.root, self.epoch = spark, root, epoch
        self.name = f"a{uuid.uuid4().hex}"

    def write(self, table: str, rows: DataFrame, partition_by: tuple[str, ...] = ()) -> None:
        rows.write.partitionBy(*partition_by).parquet(f"{self.root}/{table}/epoch={self.epoch}/attempt={self.name}")

    def commit(self, high_water: dt.datetime | None = None) -> None:
        record = self.spark.createDataFrame([(self.epoch, self.name, high_water)], COMMITS)
        record.coalesce(1).write.mode("append").parquet(f"{self.root}/_epochs")


def only_committed(rows: DataFrame, root: str) -> DataFrame:
    """``rows`` (attempt, ...) without those of attempts that never finished."""
    return rows.join(commits(rows.sparkSession, root).select("attempt"), "attempt", "left_semi")


def read_committed(spark: SparkSession, root: str, table: str, schema: T.StructType) -> DataFrame:
    """All committed rows of a table that micro-batches write, with their ``epoch``; empty while there are none."""
    placed = T.StructType([*schema.fields, T.StructField("epoch", T.LongType()), T.StructField("attempt", T.StringType())])
    rows = read_or_none(spark, f"{root}/{table}", placed)
    if rows is None:
        rows = spark.createDataFrame([], placed)
    return only_committed(rows, root).select(*schema.fieldNames(), "epoch")
