"""Dashboard and report jobs over a folder of marketplace tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import access, catalog, reports
from marketlens.sources import sinks
from marketlens.sources.tables import load


def user_stats(spark: SparkSession, source: str) -> DataFrame:
    return reports.user_stats(load(spark, source))


def listing_stats(spark: SparkSession, source: str) -> DataFrame:
    return reports.listing_stats(load(spark, source))


def order_stats(spark: SparkSession, source: str) -> DataFrame:
    return reports.order_stats(load(spark, source))


def staff_stats(spark: SparkSession, source: str) -> DataFrame:
    return access.staff_stats(load(spark, source))


def recent_users(spark: SparkSession, source: str) -> DataFrame:
    return access.recent_users(load(spark, source), k=5)


def seller_sales(spark: SparkSession, source: str) -> DataFrame:
    return reports.seller_sales(load(spark, source))


def buyer_orders(spark: SparkSession, source: str) -> DataFrame:
    return reports.buyer_orders(load(spark, source))


def orders_overview(spark: SparkSession, source: str) -> DataFrame:
    return reports.orders_overview(load(spark, source))


def order_report(spark: SparkSession, source: str) -> DataFrame:
    return reports.order_report(load(spark, source))


def order_references(spark: SparkSession, source: str) -> DataFrame:
    return reports.order_references(load(spark, source), prefix="CT")


def verification_queue(spark: SparkSession, source: str) -> DataFrame:
    return reports.verification_queue(load(spark, source))


def verification_report(spark: SparkSession, source: str) -> DataFrame:
    return reports.verification_report(load(spark, source))


def admin_dashboard_row(spark: SparkSession, source: str, k: int = 5) -> DataFrame:
    """All dashboard counters in one row plus the ids of the k newest users and listings.

    Every part is its own aggregate over the tables as read at the start; the
    one-row parts are joined without any shuffle of table data.
    """
    t = load(spark, source)
    recent_u = access.recent_users(t, k=k).agg(
        F.array_sort(F.collect_list(F.struct("rank", "id"))).alias("_u")
    ).select(F.transform("_u", lambda r: r["id"]).alias("recent_user_ids"))
    recent_l = catalog.recent_listings(t, k=k).agg(
        F.array_sort(F.collect_list(F.struct("rank", "id"))).alias("_l")
    ).select(F.transform("_l", lambda r: r["id"]).alias("recent_listing_ids"))
    parts = [reports.user_stats(t), reports.listing_stats(t), reports.order_stats(t),
             access.staff_stats(t), recent_u, recent_l]
    row = parts[0]
    for part in parts[1:]:
        row = row.crossJoin(part)
    return row


def admin_dashboard(spark: SparkSession, source: str, out_root: str | None = None) -> DataFrame:
    """Whole admin dashboard job: write the one-row snapshot, publish it, return it."""
    root = out_root or sinks.job_root(spark, "admin_dashboard")
    paths = sinks.publish(spark, root, {"admin_dashboard": admin_dashboard_row(spark, source)})
    return spark.read.parquet(paths["admin_dashboard"])


# Reference SQL (DuckDB) for the report jobs, over views named like the tables.
USER_STATS_SQL = """
SELECT count(*) AS total_users,
       count(*) FILTER (WHERE account_status = 'active') AS active_users,
       count(*) FILTER (WHERE verification_status = 'pending') AS pending_verifications
FROM users
"""

LISTING_STATS_SQL = """
SELECT count(*) AS total_listings,
       count(*) FILTER (WHERE status = 'active') AS active_listings,
       count(*) FILTER (WHERE status = 'paused') AS paused_listings
FROM listings
"""

ORDER_STATS_SQL = """
SELECT count(*) AS total_orders,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20,2)) AS total_order_value,
       count(*) FILTER (WHERE payment_status = 'pending') AS pending_payments
FROM shop_orders
"""

STAFF_STATS_SQL = """
SELECT count(*) FILTER (WHERE r.slug = 'super_admin') AS super_admins,
       count(*) FILTER (WHERE r.slug = 'admin') AS admins,
       count(*) FILTER (WHERE r.slug = 'moderator') AS moderators,
       count(*) FILTER (WHERE r.slug IN ('super_admin', 'admin', 'moderator')) AS staff_total
FROM (SELECT DISTINCT user_id, role_id FROM user_roles) ur JOIN roles r ON r.id = ur.role_id
WHERE r.admin_area_access
"""

SELLER_SALES_SQL = """
SELECT u.id AS seller_id,
       coalesce(l.n, 0) AS listings_count,
       coalesce(s.orders, 0) AS orders_count,
       CAST(coalesce(s.total, 0) AS DECIMAL(22,2)) AS sales_total
FROM users u
LEFT JOIN (SELECT user_id, count(*) AS n FROM listings GROUP BY user_id) l ON l.user_id = u.id
LEFT JOIN (SELECT seller_id, count(DISTINCT order_id) AS orders,
                  sum(quantity * unit_price) AS total
           FROM order_items GROUP BY seller_id) s ON s.seller_id = u.id
"""

BUYER_ORDERS_SQL = """
SELECT o.id, o.buyer_id, o.order_reference, o.subtotal, o.delivery_fee, o.total_amount,
       o.delivery_method, o.payment_method, o.payment_status, o.order_status, o.created_at,
       coalesce(i.n, 0) AS items_count
FROM shop_orders o
LEFT JOIN (SELECT order_id, count(*) AS n FROM order_items GROUP BY order_id) i ON i.order_id = o.id
ORDER BY o.buyer_id, o.created_at DESC, o.id DESC
"""

ORDERS_OVERVIEW_SQL = """
SELECT o.id, o.order_reference, u.full_name AS buyer_name, coalesce(i.n, 0) AS items_count,
       o.total_amount, o.delivery_method, o.payment_status, o.order_status, o.created_at
FROM shop_orders o JOIN users u ON u.id = o.buyer_id
LEFT JOIN (SELECT order_id, count(*) AS n FROM order_items GROUP BY order_id) i ON i.order_id = o.id
ORDER BY o.created_at DESC, o.id DESC
"""

VERIFICATION_QUEUE_SQL = """
SELECT v.id, v.user_id, v.document_type, v.document_number, v.status, v.reviewer_notes,
       v.submitted_at, v.verified_at, u.full_name, u.email, u.township
FROM seller_verifications v JOIN users u ON u.id = v.user_id
ORDER BY v.submitted_at DESC, v.id DESC
"""
