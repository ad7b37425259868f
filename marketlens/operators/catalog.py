"""Catalog, product page, home page and moderation views of listings."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import text
from marketlens.sources.tables import Tables, only


def newest_first():
    """Sort keys: created_at descending, then id descending (a total order)."""
    return (F.col("created_at").desc(), F.col("id").desc())


def _sellers(t: Tables) -> DataFrame:
    return t.users.select(
        F.col("id").alias("_seller_id"),
        F.col("full_name").alias("seller_name"),
        F.col("township").alias("seller_township"),
        F.col("language_pref").alias("seller_language"),
        F.col("verification_status").alias("seller_verification"),
        F.col("email").alias("seller_email"),
    )


def _categories(t: Tables) -> DataFrame:
    return t.categories.select(
        F.col("id").alias("_category_id"),
        F.col("name").alias("category_name"),
        F.col("slug").alias("category_slug"),
    )


def listings_with_names(t: Tables, listings: DataFrame | None = None) -> DataFrame:
    """Listings whose category and seller exist, with category and seller columns.

    Both joins are inner: a listing with a missing category or seller has no
    row. Categories are a small fixed table, so Spark broadcasts them by its
    size threshold; users are joined by key.
    """
    listings = t.listings if listings is None else listings
    return (
        listings
        .join(_categories(t), F.col("category_id") == F.col("_category_id"))
        .join(_sellers(t), F.col("user_id") == F.col("_seller_id"))
        .drop("_category_id", "_seller_id")
    )


def active_listings(t: Tables) -> DataFrame:
    return listings_with_names(t, t.listings.filter(F.col("status") == "active"))


LISTING_OUT = ("id", "user_id", "category_id", "title", "description", "price",
               "stock_quantity", "item_condition", "image_url", "pickup_township", "created_at")


def catalog_search(t: Tables, search: str = "", category: str = "") -> DataFrame:
    """Active listings matching an optional term and category slug, newest first.

    The term is trimmed; blank means no filter. It matches the title, the
    description or the seller's township, ignoring case and Latin accents,
    with ``%`` and ``_`` as wildcards. The category slug is compared the same
    way but whole. No limit.
    """
    search = (search or "").strip(text.TRIM_CHARS)
    category = (category or "").strip(text.TRIM_CHARS)
    df = active_listings(t)
    if search:
        df = df.filter(
            text.matches("title", search)
            | text.matches("description", search)
            | text.matches("seller_township", search)
        )
    if category:
        df = df.filter(text.fold(F.col("category_slug")) == text.fold(F.lit(category)))
    return df.select(
        *LISTING_OUT, "category_name", "category_slug", "seller_name",
        "seller_township", "seller_verification",
    ).orderBy(*newest_first())


def listing_detail(t: Tables, ids: Iterable[int] | None = None) -> DataFrame:
    """Product page data for every active listing, or those of ``ids``; other statuses give no row."""
    return active_listings(t.replace(listings=only(t.listings, "id", ids))).select(
        "id", "user_id", "category_id", "title", "description", "price",
        "stock_quantity", "item_condition", "image_url", "delivery_available",
        "pickup_available", "pickup_township", "created_at", "category_name",
        "seller_name", "seller_township", "seller_language", "seller_verification",
    )


def _top_k(df: DataFrame, k: int) -> DataFrame:
    """The first ``k`` rows newest first, numbered 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k merged into one
    partition of at most ``k`` rows; the numbering runs over those k rows only.
    """
    top = df.orderBy(*newest_first()).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*newest_first())))


def featured_listings(t: Tables, k: int = 6) -> DataFrame:
    """The k newest active listings with category, seller name and verification."""
    top = _top_k(active_listings(t), k)
    return top.select(
        "rank", "id", "title", "price", "image_url", "created_at", "category_name",
        "seller_name", "seller_verification",
    ).orderBy("rank")


def featured_with_text(t: Tables, k: int = 6, length: int = 96) -> DataFrame:
    """Featured listings with a short excerpt and price text, for the home page."""
    top = _top_k(active_listings(t), k)
    return top.select(
        "rank", "id", "title",
        text.excerpt("description", length).alias("excerpt"),
        text.money_text("price").alias("price_text"),
        "category_name", "seller_name", "seller_verification",
    )


def recent_listings(t: Tables, k: int = 5) -> DataFrame:
    """The k newest listings of any status whose seller exists, with seller name."""
    df = t.listings.join(_sellers(t), F.col("user_id") == F.col("_seller_id"))
    return _top_k(df, k).select(
        "rank", "id", "title", "status", "created_at", "seller_name"
    ).orderBy("rank")


def category_list(t: Tables) -> DataFrame:
    """Categories by name (ignoring case and accents), then id; sort_order is ignored."""
    return t.categories.select("id", "name", "slug").orderBy(text.fold("name"), "id")


def listing_feed(t: Tables, length: int = 110) -> DataFrame:
    """Publishable feed of every active listing with display text, newest first.

    Descriptions are cut before the sort, so whole ones are never shuffled.
    """
    return active_listings(t).select(
        "id",
        "title",
        text.excerpt("description", length).alias("excerpt"),
        text.money_text("price").alias("price_text"),
        F.concat(F.lit("/product.php?id="), F.col("id").cast("string")).alias("link"),
        (F.col("seller_verification") == "verified").alias("seller_verified"),
        text.sentence_label("item_condition").alias("condition_label"),
        "category_name",
        "created_at",
    ).orderBy(*newest_first())


def marketplace_snapshot(t: Tables) -> DataFrame:
    """Home page counters in one row.

    Each counter is one aggregate over one scan; the two one-row results are
    joined, which needs no shuffle of the tables.
    """
    listings = t.listings.agg(F.count_if(F.col("status") == "active").alias("active_listings"))
    township = text.fold_key("township")
    users = t.users.agg(
        F.count_if(F.col("verification_status") == "verified").alias("verified_sellers"),
        F.count_distinct(F.when(F.trim(township) != "", township)).alias("townships"),
    )
    return listings.crossJoin(users).select(
        F.col("active_listings").cast("bigint"),
        F.col("verified_sellers").cast("bigint"),
        F.col("townships").cast("bigint"),
    )


def moderation_queue(t: Tables, status: str = "") -> DataFrame:
    """Listings of every status, or of one, with category and seller, newest first."""
    listings = t.listings
    status = (status or "").strip(text.TRIM_CHARS)
    if status:
        listings = listings.filter(F.col("status") == status)
    return listings_with_names(t, listings).select(
        "id", "title", "price", "stock_quantity", "status", "created_at",
        "category_name", "seller_name", "seller_email",
    ).orderBy(*newest_first())


def seller_listings(t: Tables, seller_ids: Iterable[int] | None = None) -> DataFrame:
    """Listings of all sellers or some, whatever the status, with category name, newest first per seller."""
    df = only(t.listings, "user_id", seller_ids).join(_categories(t), F.col("category_id") == F.col("_category_id"))
    return df.select(
        "user_id", "id", "title", "price", "stock_quantity", "status", "created_at",
        "category_name",
    ).orderBy("user_id", *newest_first())
