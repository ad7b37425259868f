"""Access-control migration jobs over a folder of marketplace tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import migration
from marketlens.sources import sinks
from marketlens.sources.tables import load


def upsert_catalog(spark: SparkSession, source: str) -> DataFrame:
    return migration.upsert_roles(load(spark, source).roles)


def insert_missing_users(spark: SparkSession, source: str, out_root: str | None = None) -> DataFrame:
    """Append the standard staff accounts whose email is free; publish the users table.

    The accounts are returned in their listed order.
    """
    result, users = migration.insert_missing_users(load(spark, source).users)
    root = out_root or sinks.job_root(spark, "insert_missing_users")
    paths = sinks.publish(spark, root, {"result": result, "users": users})
    return spark.read.parquet(paths["result"]).orderBy("pos").drop("pos")


def grant_permissions(spark: SparkSession, source: str) -> DataFrame:
    t = load(spark, source)
    return migration.grant_permissions(t.roles, t.permissions, t.role_permissions)


def backfill_roles(spark: SparkSession, source: str) -> DataFrame:
    t = load(spark, source)
    return migration.backfill_roles(t.users, t.user_roles, t.roles)


def assign_staff_roles(spark: SparkSession, source: str) -> DataFrame:
    t = load(spark, source)
    return migration.assign_staff_roles(t.users, t.user_roles, t.roles)


MIGRATED = ("roles", "permissions", "users", "role_permissions", "user_roles")


def rbac_migration(spark: SparkSession, source: str, out_root: str | None = None) -> DataFrame:
    """Whole migration: publish the five tables together; report row counts before and after."""
    t = load(spark, source)
    before = {name: getattr(t, name) for name in MIGRATED}
    after = migration.rbac_migration(**before)
    root = out_root or sinks.job_root(spark, "rbac_migration")
    paths = sinks.publish(spark, root, after)
    counts = None
    for name in MIGRATED:
        part = before[name].agg(F.count(F.lit(1)).alias("rows_before")).crossJoin(
            spark.read.parquet(paths[name]).agg(F.count(F.lit(1)).alias("rows_after"))
        ).select(F.lit(name).alias("table_name"), "rows_before", "rows_after")
        counts = part if counts is None else counts.unionByName(part)
    return counts
