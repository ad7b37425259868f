"""Typed readers for the marketplace tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.session import configure
from marketlens.sources import schemas


def table_path(source: str, name: str) -> str:
    return f"{source.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read one table of ``source`` with its declared schema.

    The schema is given, never inferred, so a file whose column cannot be read
    as the declared type fails the read instead of being silently coerced.
    Filters and column selections applied later reach the Parquet scan.
    """
    spec = schemas.ALL[name]
    configure(spark)
    return spark.read.schema(spec.schema).parquet(table_path(source, name))


def only(rows: DataFrame, column: str, ids: Iterable[int] | None) -> DataFrame:
    """Rows whose ``column`` is one of ``ids``, or all; the filter reaches the scan."""
    return rows if ids is None else rows.filter(F.col(column).isin(*ids))


class Tables:
    """Lazy bundle of the marketplace tables of one source folder.

    ``t.users`` reads the users table on first use and caches the DataFrame
    object (not its data), so several operators share one logical scan.
    Tables may be replaced, e.g. by the output of a table-change job, with
    ``t.replace(users=new_users)``.
    """

    def __init__(self, spark: SparkSession, source: str | None = None, **frames: DataFrame):
        self.spark = spark
        self.source = source
        self._frames: dict[str, DataFrame] = dict(frames)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        frames = self.__dict__.get("_frames", {})
        if name not in frames:
            if name not in schemas.ALL:
                raise AttributeError(name)
            if self.source is None:
                raise AttributeError(f"table {name!r} was not given")
            frames[name] = scan_table(self.spark, self.source, name)
        return frames[name]

    def replace(self, **frames: DataFrame) -> "Tables":
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.source, **merged)


def load(spark: SparkSession, source: str) -> Tables:
    """The marketplace tables of ``source``, read lazily with declared schemas."""
    configure(spark)
    return Tables(spark, source)


def bulk_load(rows: DataFrame, name: str, as_of: dt.datetime) -> DataFrame:
    """Rows to insert into table ``name``, typed and completed like an insert.

    Columns ``rows`` lacks take the table's default, else ``as_of`` for a
    non-null timestamp, else null. Given columns are cast to the declared
    type (ANSI casts fail on bad values). Extra columns are an error.
    """
    spec = schemas.ALL[name]
    extra = set(rows.columns) - set(spec.columns)
    if extra:
        raise ValueError(f"{name} has no columns {sorted(extra)}")
    defaults = schemas.DEFAULTS.get(name, {})
    cols = []
    for field in spec.schema.fields:
        if field.name in rows.columns:
            value = F.col(field.name)
        elif field.name in defaults:
            value = F.lit(defaults[field.name])
        elif isinstance(field.dataType, T.TimestampType) and not field.nullable:
            value = F.lit(as_of)
        else:
            value = F.lit(None)
        cols.append(value.cast(field.dataType).alias(field.name))
    return rows.select(*cols)
