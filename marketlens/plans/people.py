"""Data-access requests and support lookups over a folder of marketplace tables."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import people
from marketlens.sources import sinks
from marketlens.sources.tables import load


def _smallest_ids(spark: SparkSession, source: str, n: int) -> list[int]:
    return [row.id for row in load(spark, source).users.select("id").orderBy("id").limit(n).collect()]


def personal_data_export(spark: SparkSession, source: str, user_id: int | None = None, out_root: str | None = None) -> DataFrame:
    """Publish the full records about one user (the first, if none is given) and return their index."""
    if user_id is None:
        user_id = next(iter(_smallest_ids(spark, source, 1)), 0)
    run = sinks.Run(spark, out_root or sinks.job_root(spark, "personal_data_export"))
    index = [spark.createDataFrame([], "table_name string, record_key string, recorded_at timestamp")]
    for name, records in people.personal_records(load(spark, source), user_id).items():
        run.write(f"{name}_records", records)
        index.append(people.record_index(name, run.read(f"{name}_records")))
    run.write("index", reduce(DataFrame.unionByName, index))
    run.commit()
    return run.read("index")


def member_lookup(spark: SparkSession, source: str, user_ids: Iterable[int] | None = None) -> DataFrame:
    """Support summary of the given users; by default of the ten first ones and of id 0, which nobody has."""
    return people.member_lookup(load(spark, source), [0, *_smallest_ids(spark, source, 10)] if user_ids is None else user_ids)
