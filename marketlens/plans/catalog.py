"""Catalog and home page jobs over a folder of marketplace tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import catalog
from marketlens.sources import sinks
from marketlens.sources.tables import load


def catalog_search(spark: SparkSession, source: str) -> DataFrame:
    """Active listings matching 'widget' in any category, newest first."""
    return catalog.catalog_search(load(spark, source), search="widget", category="")


def listing_detail(spark: SparkSession, source: str) -> DataFrame:
    return catalog.listing_detail(load(spark, source))


def featured_listings(spark: SparkSession, source: str) -> DataFrame:
    return catalog.featured_listings(load(spark, source), k=6)


def recent_listings(spark: SparkSession, source: str) -> DataFrame:
    return catalog.recent_listings(load(spark, source), k=5)


def category_list(spark: SparkSession, source: str) -> DataFrame:
    return catalog.category_list(load(spark, source))


def listing_feed(spark: SparkSession, source: str) -> DataFrame:
    return catalog.listing_feed(load(spark, source), length=110)


def marketplace_snapshot(spark: SparkSession, source: str) -> DataFrame:
    return catalog.marketplace_snapshot(load(spark, source))


def moderation_queue(spark: SparkSession, source: str) -> DataFrame:
    return catalog.moderation_queue(load(spark, source), status="")


def seller_listings(spark: SparkSession, source: str) -> DataFrame:
    return catalog.seller_listings(load(spark, source))


def home_page_rows(spark: SparkSession, source: str, k: int = 6) -> DataFrame:
    """Featured listings with 96-character excerpts plus the home page counters."""
    t = load(spark, source)
    return catalog.featured_with_text(t, k=k, length=96).crossJoin(
        catalog.marketplace_snapshot(t)
    ).select(
        "rank", "id", "title", "excerpt", "price_text", "category_name", "seller_name",
        "seller_verification", "active_listings", "verified_sellers", "townships",
    )


def home_page(spark: SparkSession, source: str, out_root: str | None = None) -> DataFrame:
    """Whole home page job: build the snapshot, publish it atomically, return it.

    The snapshot is written to a new run folder under ``out_root`` (default:
    the session's shared checkpoint folder) and committed only once written.
    """
    root = out_root or sinks.job_root(spark, "home_page")
    paths = sinks.publish(spark, root, {"home_page": home_page_rows(spark, source)})
    return spark.read.parquet(paths["home_page"]).orderBy("rank")


# Reference SQL (DuckDB) for the catalog jobs, over views named like the tables.
CATALOG_SEARCH_SQL = """
SELECT l.id, l.user_id, l.category_id, l.title, l.description, l.price, l.stock_quantity,
       l.item_condition, l.image_url, l.pickup_township, l.created_at,
       c.name AS category_name, c.slug AS category_slug, u.full_name AS seller_name,
       u.township AS seller_township, u.verification_status AS seller_verification
FROM listings l JOIN categories c ON c.id = l.category_id JOIN users u ON u.id = l.user_id
WHERE l.status = 'active'
  AND (lower(strip_accents(l.title)) LIKE '%widget%'
       OR lower(strip_accents(l.description)) LIKE '%widget%'
       OR lower(strip_accents(u.township)) LIKE '%widget%')
ORDER BY l.created_at DESC, l.id DESC
"""

LISTING_DETAIL_SQL = """
SELECT l.id, l.user_id, l.category_id, l.title, l.description, l.price, l.stock_quantity,
       l.item_condition, l.image_url, l.delivery_available, l.pickup_available,
       l.pickup_township, l.created_at, c.name AS category_name, u.full_name AS seller_name,
       u.township AS seller_township, u.language_pref AS seller_language,
       u.verification_status AS seller_verification
FROM listings l JOIN categories c ON c.id = l.category_id JOIN users u ON u.id = l.user_id
WHERE l.status = 'active'
"""

FEATURED_LISTINGS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY l.created_at DESC, l.id DESC) AS INTEGER) AS rank,
       l.id, l.title, l.price, l.image_url, l.created_at, c.name AS category_name,
       u.full_name AS seller_name, u.verification_status AS seller_verification
FROM listings l JOIN categories c ON c.id = l.category_id JOIN users u ON u.id = l.user_id
WHERE l.status = 'active'
ORDER BY l.created_at DESC, l.id DESC
LIMIT 6
"""

RECENT_LISTINGS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY l.created_at DESC, l.id DESC) AS INTEGER) AS rank,
       l.id, l.title, l.status, l.created_at, u.full_name AS seller_name
FROM listings l JOIN users u ON u.id = l.user_id
ORDER BY l.created_at DESC, l.id DESC
LIMIT 5
"""

CATEGORY_LIST_SQL = "SELECT id, name, slug FROM categories ORDER BY lower(strip_accents(name)), id"

MARKETPLACE_SNAPSHOT_SQL = """
SELECT (SELECT count(*) FROM listings WHERE status = 'active') AS active_listings,
       (SELECT count(*) FROM users WHERE verification_status = 'verified') AS verified_sellers,
       (SELECT count(DISTINCT rtrim(lower(strip_accents(township)), ' ')) FROM users
         WHERE trim(township, ' ') <> '') AS townships
"""

MODERATION_QUEUE_SQL = """
SELECT l.id, l.title, l.price, l.stock_quantity, l.status, l.created_at,
       c.name AS category_name, u.full_name AS seller_name, u.email AS seller_email
FROM listings l JOIN categories c ON c.id = l.category_id JOIN users u ON u.id = l.user_id
ORDER BY l.created_at DESC, l.id DESC
"""

SELLER_LISTINGS_SQL = """
SELECT l.user_id, l.id, l.title, l.price, l.stock_quantity, l.status, l.created_at,
       c.name AS category_name
FROM listings l JOIN categories c ON c.id = l.category_id
ORDER BY l.user_id, l.created_at DESC, l.id DESC
"""
