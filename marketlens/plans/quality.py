"""Quality and ingest jobs over a folder of marketplace tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import quality
from marketlens.sources import schemas, sinks
from marketlens.sources.tables import scan_table


def _marketplace(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    return {spec.name: scan_table(spark, source, spec.name) for spec in schemas.MARKETPLACE}


def check_column_constraints(spark: SparkSession, source: str) -> DataFrame:
    return quality.check_column_constraints(_marketplace(spark, source))


def check_foreign_keys(spark: SparkSession, source: str) -> DataFrame:
    return quality.check_foreign_keys(_marketplace(spark, source))


def check_unique_keys(spark: SparkSession, source: str) -> DataFrame:
    return quality.check_unique_keys(_marketplace(spark, source))


def data_quality_audit(spark: SparkSession, source: str, out_root: str | None = None) -> DataFrame:
    """Whole quality job: publish the three detail reports and their summary."""
    tables = _marketplace(spark, source)
    run = sinks.Run(spark, out_root or sinks.job_root(spark, "data_quality_audit"))
    run.write("column_violations", quality.check_column_constraints(tables))
    run.write("foreign_key_violations", quality.check_foreign_keys(tables))
    run.write("unique_key_violations", quality.check_unique_keys(tables))
    summary = quality.audit_summary(
        run.read("column_violations"), run.read("foreign_key_violations"),
        run.read("unique_key_violations"),
    )
    run.write("summary", summary)
    return spark.read.parquet(run.commit()["summary"])


# Published layout of the clean tables: listings by status, orders by month.
PARTITIONS = {"listings": ["status"], "shop_orders": ["order_month"]}


def ingest_tables(spark: SparkSession, source: str, out_root: str | None = None) -> DataFrame:
    """Load every table with its declared schema, quarantine rows breaking a
    column rule (with their reasons), publish the clean tables together, and
    report rows read, kept and quarantined per table."""
    run = sinks.Run(spark, out_root or sinks.job_root(spark, "ingest_tables"))
    report = None
    for spec in (*schemas.MARKETPLACE, schemas.SELLER_PROFILES, *schemas.LOGS):
        df = scan_table(spark, source, spec.name)
        if spec not in schemas.LOGS:
            flagged = quality.with_reasons(df, spec)
        else:
            # raw logs have no column rules beyond their declared types
            flagged = df.withColumn("reasons", F.array().cast("array<string>"))
        bad = F.size("reasons") > 0
        kept = flagged.filter(~bad).drop("reasons")
        if spec.name == "shop_orders":
            kept = kept.withColumn("order_month", F.date_format("created_at", "yyyy-MM"))
        run.write(spec.name, kept, PARTITIONS.get(spec.name))
        run.write(spec.name + "_quarantine", flagged.filter(bad))
        sides = {"rows_read": df, "rows_kept": run.read(spec.name), "rows_quarantined": run.read(spec.name + "_quarantine")}
        counts = [rows.agg(F.count(F.lit(1)).alias(name)) for name, rows in sides.items()]
        part = reduce(DataFrame.crossJoin, counts).select(F.lit(spec.name).alias("table_name"), *sides)
        report = part if report is None else report.unionByName(part)
    run.write("report", report)
    return spark.read.parquet(run.commit()["report"])


# Reference SQL (DuckDB) for the foreign-key report, over views named like the tables.
CHECK_FOREIGN_KEYS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'user_roles' AS child_table, 'user_id' AS child_column,
         CAST(user_id AS VARCHAR) || ',' || CAST(role_id AS VARCHAR) AS row_key, user_id AS missing_id
  FROM user_roles WHERE user_id NOT IN (SELECT id FROM users)
  UNION ALL
  SELECT 'user_roles', 'assigned_by_user_id', CAST(user_id AS VARCHAR) || ',' || CAST(role_id AS VARCHAR),
         assigned_by_user_id
  FROM user_roles WHERE assigned_by_user_id IS NOT NULL AND assigned_by_user_id NOT IN (SELECT id FROM users)
  UNION ALL
  SELECT 'listings', 'user_id', CAST(id AS VARCHAR), user_id FROM listings
  WHERE user_id NOT IN (SELECT id FROM users)
  UNION ALL
  SELECT 'seller_verifications', 'user_id', CAST(id AS VARCHAR), user_id FROM seller_verifications
  WHERE user_id NOT IN (SELECT id FROM users)
  UNION ALL
  SELECT 'shop_orders', 'buyer_id', CAST(id AS VARCHAR), buyer_id FROM shop_orders
  WHERE buyer_id NOT IN (SELECT id FROM users)
  UNION ALL
  SELECT 'order_items', 'seller_id', CAST(id AS VARCHAR), seller_id FROM order_items
  WHERE seller_id NOT IN (SELECT id FROM users)
  UNION ALL
  SELECT 'user_roles', 'role_id', CAST(user_id AS VARCHAR) || ',' || CAST(role_id AS VARCHAR), role_id
  FROM user_roles WHERE role_id NOT IN (SELECT id FROM roles)
  UNION ALL
  SELECT 'role_permissions', 'role_id', CAST(role_id AS VARCHAR) || ',' || CAST(permission_id AS VARCHAR),
         role_id FROM role_permissions WHERE role_id NOT IN (SELECT id FROM roles)
  UNION ALL
  SELECT 'role_permissions', 'permission_id',
         CAST(role_id AS VARCHAR) || ',' || CAST(permission_id AS VARCHAR), permission_id
  FROM role_permissions WHERE permission_id NOT IN (SELECT id FROM permissions)
  UNION ALL
  SELECT 'listings', 'category_id', CAST(id AS VARCHAR), category_id FROM listings
  WHERE category_id NOT IN (SELECT id FROM categories)
  UNION ALL
  SELECT 'order_items', 'order_id', CAST(id AS VARCHAR), order_id FROM order_items
  WHERE order_id NOT IN (SELECT id FROM shop_orders)
  UNION ALL
  SELECT 'order_items', 'listing_id', CAST(id AS VARCHAR), listing_id FROM order_items
  WHERE listing_id IS NOT NULL AND listing_id NOT IN (SELECT id FROM listings)
)
"""
