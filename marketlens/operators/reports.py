"""Dashboard counters and order, seller and buyer reports.

Counters are single-pass aggregates (partial aggregation per task, one tiny
final merge). Per-order and per-seller figures aggregate the child table by
key first and join the result, so no parent row fans out.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import text
from marketlens.sources.tables import Tables, only


def newest_first():
    """Sort keys: created_at descending, then id descending (a total order)."""
    return (F.col("created_at").desc(), F.col("id").desc())


def user_stats(t: Tables) -> DataFrame:
    return t.users.agg(
        F.count(F.lit(1)).alias("total_users"),
        F.count_if(F.col("account_status") == "active").alias("active_users"),
        F.count_if(F.col("verification_status") == "pending").alias("pending_verifications"),
    ).select(*[F.col(c).cast("bigint") for c in
               ("total_users", "active_users", "pending_verifications")])


def listing_stats(t: Tables) -> DataFrame:
    return t.listings.agg(
        F.count(F.lit(1)).alias("total_listings"),
        F.count_if(F.col("status") == "active").alias("active_listings"),
        F.count_if(F.col("status") == "paused").alias("paused_listings"),
    ).select(*[F.col(c).cast("bigint") for c in
               ("total_listings", "active_listings", "paused_listings")])


def order_stats(t: Tables) -> DataFrame:
    """Order count, value and pending payments over every order, whatever its status."""
    return t.shop_orders.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_orders"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(20,2)").alias("total_order_value"),
        F.count_if(F.col("payment_status") == "pending").cast("bigint").alias("pending_payments"),
    )


def item_counts(t: Tables) -> DataFrame:
    """Order item lines per order id."""
    return t.order_items.groupBy(F.col("order_id").alias("id")).agg(
        F.count(F.lit(1)).alias("items_count")
    )


def buyer_orders(t: Tables, buyer_ids: Iterable[int] | None = None) -> DataFrame:
    """Orders of all buyers or some with their item line count (0 if none), newest first per buyer."""
    orders = only(t.shop_orders, "buyer_id", buyer_ids).select(
        "id", "buyer_id", "order_reference", "subtotal", "delivery_fee", "total_amount",
        "delivery_method", "payment_method", "payment_status", "order_status", "created_at",
    )
    return (
        orders.join(item_counts(t), "id", "left")
        .withColumn("items_count", F.coalesce("items_count", F.lit(0)).cast("bigint"))
        .orderBy("buyer_id", *newest_first())
    )


def orders_overview(t: Tables) -> DataFrame:
    """Orders whose buyer exists, with buyer name and line count, newest first."""
    buyers = t.users.select(F.col("id").alias("buyer_id"), F.col("full_name").alias("buyer_name"))
    orders = t.shop_orders.select(
        "id", "buyer_id", "order_reference", "total_amount", "delivery_method",
        "payment_status", "order_status", "created_at",
    )
    return (
        orders.join(buyers, "buyer_id")
        .join(item_counts(t), "id", "left")
        .select("id", "order_reference", "buyer_name",
                F.coalesce("items_count", F.lit(0)).cast("bigint").alias("items_count"),
                "total_amount", "delivery_method", "payment_status", "order_status", "created_at")
        .orderBy(*newest_first())
    )


def order_report(t: Tables) -> DataFrame:
    """Display-ready labels for every row of the orders overview."""
    o = orders_overview(t)
    ref = F.col("order_reference")
    return o.select(
        "id",
        F.when(ref.isNull() | ref.isin("", "0"), F.concat(F.lit("Order #"), F.col("id").cast("string")))
        .otherwise(ref).alias("order_label"),
        "buyer_name",
        "items_count",
        text.money_text("total_amount").alias("total_text"),
        text.day_text("created_at").alias("order_date"),
        text.sentence_label("order_status").alias("status_label"),
        text.first_upper("delivery_method").alias("delivery_label"),
        text.sentence_label("payment_status").alias("payment_label"),
    )


def seller_sales(t: Tables, seller_ids: Iterable[int] | None = None) -> DataFrame:
    """Per user, or for some: listings owned, distinct orders sold in and sales total; zeros if none."""
    listings = only(t.listings, "user_id", seller_ids).groupBy(F.col("user_id").alias("seller_id")).agg(
        F.count(F.lit(1)).alias("listings_count")
    )
    sales = only(t.order_items, "seller_id", seller_ids).groupBy("seller_id").agg(
        F.count_distinct("order_id").alias("orders_count"),
        F.sum(F.col("quantity") * F.col("unit_price")).alias("sales_total"),
    )
    users = only(t.users, "id", seller_ids).select(F.col("id").alias("seller_id"))
    return users.join(listings, "seller_id", "left").join(sales, "seller_id", "left").select(
        "seller_id",
        F.coalesce("listings_count", F.lit(0)).cast("bigint").alias("listings_count"),
        F.coalesce("orders_count", F.lit(0)).cast("bigint").alias("orders_count"),
        F.coalesce("sales_total", F.lit(0)).cast("decimal(22,2)").alias("sales_total"),
    )


def reference_second(ts: F.Column, prefix: str) -> F.Column:
    """``PREFIX-yyyyMMdd-HHmmss`` of a timestamp in UTC."""
    return F.concat(F.lit(prefix + "-"), F.date_format(ts, "yyyyMMdd-HHmmss"))


def used_suffixes(t: Tables, prefix: str = "CT") -> DataFrame:
    """Per reference second: the largest four-or-more-digit suffix already used."""
    ref = F.col("order_reference")
    stem = F.regexp_extract(ref, r"^(.*-\d{8}-\d{6})-\d{4,}$", 1)
    suffix = F.regexp_extract(ref, r"-(\d{4,})$", 1)
    return (
        t.shop_orders.filter(ref.isNotNull() & (stem != "") & ref.startswith(prefix + "-"))
        .select(stem.alias("second"), suffix.cast("decimal(38,0)").alias("suffix"))
        .groupBy("second").agg(F.max("suffix").alias("max_suffix"))
    )


def assign_references(new: DataFrame, used: DataFrame, ts_col: str, prefix: str = "CT") -> DataFrame:
    """Give each row of ``new`` (columns id and ``ts_col``) a fresh reference.

    Within a second, the number is the largest suffix already used in that
    second (at least 999) plus the row's rank by id among the new rows of the
    second, so references never collide. The rank window is partitioned by
    second; many rows in one second share a partition but stream through it.
    """
    with_second = new.withColumn("second", reference_second(F.col(ts_col), prefix))
    rank = F.row_number().over(Window.partitionBy("second").orderBy("id"))
    base = F.greatest(F.coalesce(F.col("max_suffix"), F.lit(999)), F.lit(999))
    n = (base + rank).cast("decimal(38,0)").cast("string")
    return (
        with_second.join(used, "second", "left")
        .withColumn("order_reference", F.concat(F.col("second"), F.lit("-"), n))
        .drop("second", "max_suffix")
    )


def order_references(t: Tables, prefix: str = "CT") -> DataFrame:
    """References for every stored order that lacks one."""
    new = t.shop_orders.filter(F.col("order_reference").isNull()).select("id", "created_at")
    return assign_references(new, used_suffixes(t, prefix), "created_at", prefix).select(
        "id", "order_reference"
    )


def verification_queue(t: Tables) -> DataFrame:
    """Every verification submission whose user exists, latest submitted first."""
    users = t.users.select(F.col("id").alias("user_id"), "full_name", "email", "township")
    return t.seller_verifications.join(users, "user_id").select(
        "id", "user_id", "document_type", "document_number", "status", "reviewer_notes",
        "submitted_at", "verified_at", "full_name", "email", "township",
    ).orderBy(F.col("submitted_at").desc(), F.col("id").desc())


def verification_report(t: Tables) -> DataFrame:
    """Display-ready labels for every row of the verification queue."""
    notes = F.col("reviewer_notes")
    return verification_queue(t).select(
        "id", "full_name", "email",
        text.title_label("document_type").alias("document_label"),
        text.first_upper("status").alias("status_label"),
        F.when(notes.isNull() | notes.isin("", "0"), F.lit("No notes")).otherwise(notes).alias("notes_text"),
        text.day_text("submitted_at").alias("submitted"),
    )
