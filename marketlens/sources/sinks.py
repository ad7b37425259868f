"""Writing job outputs so readers see all of a run's tables or none.

Parquet folders have no multi-table commit. A run writes every table into a
fresh folder under ``<root>/runs/<run_id>`` and, only after all of them are
written, appends one commit record to ``<root>/_commits``. Readers resolve
the newest committed run, so a run that dies half way is never visible and
an earlier snapshot stays readable while a new one is written. Nothing is
overwritten or deleted.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.session import checkpoint_dir
from marketlens.sources import schemas

_COMMIT_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType(), False),
    T.StructField("committed_at", T.TimestampType(), False),
    T.StructField("tables", T.ArrayType(T.StringType(), False), False),
    T.StructField("folders", T.ArrayType(T.StringType(), False), True),
])


def new_run_id() -> str:
    now = dt.datetime.now(dt.timezone.utc)
    return f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def read_typed(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A written table, read with its declared schema if it has one."""
    reader = spark.read.schema(schemas.ALL[name].schema) if name in schemas.ALL else spark.read
    return reader.parquet(path)


class Run:
    """One run folder under ``root``: write tables one by one, then commit.

    Later tables of a run may be derived from tables already written (read
    them back with ``read``), which cuts lineage without a checkpoint. A table
    may be written again, e.g. by a later job of the run; the last version counts.
    Nothing is visible to ``read_published`` until ``commit``.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.run_id = new_run_id()
        self.base = f"{self.root}/runs/{self.run_id}"
        self.paths: dict[str, str] = {}
        self.versions: dict[str, int] = {}

    def write(self, name: str, frame: DataFrame, partition_by: list[str] | None = None) -> str:
        self.versions[name] = version = self.versions.get(name, 0) + 1
        path = f"{self.base}/{name}" if version == 1 else f"{self.base}/{name}-{version}"
        writer = frame.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self.paths[name] = path
        return path

    def read(self, name: str) -> DataFrame:
        """The last version of a table, with its declared schema if it has one."""
        return read_typed(self.spark, self.paths[name], name)

    def commit(self) -> dict[str, str]:
        record = self.spark.createDataFrame(
            [(self.run_id, dt.datetime.now(dt.timezone.utc), list(self.paths),
              [path.rsplit("/", 1)[1] for path in self.paths.values()])], _COMMIT_SCHEMA
        )
        record.coalesce(1).write.mode("append").parquet(f"{self.root}/_commits")
        return dict(self.paths)


def publish(
    spark: SparkSession,
    root: str,
    frames: dict[str, DataFrame],
    partition_by: dict[str, list[str]] | None = None,
) -> dict[str, str]:
    """Write ``frames`` as one run under ``root`` and commit it.

    Returns the folder written for each table. Each table write is its own
    Spark job with its own output commit; the run becomes visible only when
    the commit record is appended after the last table.
    """
    partition_by = partition_by or {}
    run = Run(spark, root)
    for name, frame in frames.items():
        run.write(name, frame, partition_by.get(name))
    return run.commit()


def latest_run(spark: SparkSession, root: str) -> str | None:
    """Id of the newest committed run under ``root``, or None."""
    row = _latest_commit(spark, root)
    return row["run_id"] if row else None


def _latest_commit(spark: SparkSession, root: str) -> Row | None:
    commits = spark.read.schema(_COMMIT_SCHEMA).parquet(f"{root.rstrip('/')}/_commits")
    return commits.orderBy(F.desc("run_id")).first()


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` of the newest committed run under ``root``."""
    commit = _latest_commit(spark, root)
    if commit is None:
        raise FileNotFoundError(f"no committed run under {root}")
    folders = dict(zip(commit["tables"], commit["folders"] or commit["tables"]))
    return spark.read.parquet(f"{root.rstrip('/')}/runs/{commit['run_id']}/{folders[name]}")


def job_root(spark: SparkSession, job: str) -> str:
    """Output folder of a named job under the session's shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/marketlens/{job}"


def checkpointed(df: DataFrame, eager: bool = True) -> DataFrame:
    """Cut a long lineage with a reliable checkpoint in the shared folder.

    The frame is persisted while the checkpoint is written, so its plan runs
    once (writing checkpoint files would otherwise recompute it).
    """
    checkpoint_dir(df.sparkSession)
    cached = df.persist()
    out = cached.checkpoint(eager=eager)
    if eager:
        cached.unpersist()
    return out


def checkpointed_count(df: DataFrame) -> tuple[DataFrame, int]:
    """A reliable checkpoint of ``df`` and its row count, from one action.

    The count computes the (persisted) frame once; the checkpoint files are
    then written from the cache.
    """
    checkpoint_dir(df.sparkSession)
    cached = df.persist()
    out = cached.checkpoint(eager=False)
    n = out.count()
    cached.unpersist()
    return out, n
