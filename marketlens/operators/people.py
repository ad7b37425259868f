"""Answers about given people: what is stored about one, and a support summary of a few.

Only their rows are of interest in tables of any size, so the ids are filters
that reach each scan, and joins start from what is left.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.operators import access
from marketlens.sources import schemas
from marketlens.sources.tables import Tables, only

BLANKS = " \t\n\r\x0b\x0c"
SECRETS = ("password", "password_hash")
RECORDED = ("created_at", "assigned_at", "submitted_at", "ts")


def _plain_email(email: Column) -> Column:
    return F.lower(F.btrim(email, F.lit(BLANKS)))


def personal_records(t: Tables, user_id: int) -> dict[str, DataFrame]:
    """Every record about one user, by table and without passwords; none if the user is unknown.

    Order items have their order's ``created_at``. Form posts and sign-ins also match by email, trimmed and
    ignoring case. A record is returned once however often it matches or is stored.
    """
    me = F.lit(user_id).cast("bigint")
    user = t.users.filter(F.col("id") == me).select(_plain_email(F.col("email")).alias("email")).first()
    if user is None:
        return {}
    mine = F.lit(False) if not user.email else F.coalesce(_plain_email(F.col("email")) == user.email, F.lit(False))
    orders = t.shop_orders.filter(F.col("buyer_id") == me)
    bought = t.order_items.join(orders.select(F.col("id").alias("order_id")), "order_id", "left_semi")
    items = t.order_items.filter(F.col("seller_id") == me).unionByName(bought).dropDuplicates(["id"])
    dates = t.shop_orders.select(F.col("id").alias("order_id"), "created_at")
    records = {
        "users": t.users.filter(F.col("id") == me),
        "seller_profiles": t.seller_profiles.filter(F.col("user_id") == me),
        "user_roles": t.user_roles.filter((F.col("user_id") == me) | (F.col("assigned_by_user_id") == me)),
        "listings": t.listings.filter(F.col("user_id") == me),
        "seller_verifications": t.seller_verifications.filter(F.col("user_id") == me),
        "shop_orders": orders,
        "order_items": items.join(dates, "order_id", "left"),
        "form_posts": t.form_posts.filter((F.col("actor_id") == me) | (F.col("user_id") == me) | mine),
        "web_events": t.web_events.filter((F.col("event_type") == "login") & mine),
    }
    return {name: rows.drop(*SECRETS).dropDuplicates(list(schemas.ALL[name].key)) for name, rows in records.items()}


def record_index(name: str, records: DataFrame) -> DataFrame:
    """table_name, record_key and recorded_at of each record of a table."""
    key = F.concat_ws(",", *(F.col(c).cast("string") for c in schemas.ALL[name].key))
    recorded = next(c for c in RECORDED if c in records.columns)
    return records.select(F.lit(name).alias("table_name"), key.alias("record_key"), F.col(recorded).alias("recorded_at"))


def member_lookup(t: Tables, user_ids: Iterable[int]) -> DataFrame:
    """Roles, permissions, listings, purchases and sales of the given users, one row for each id.

    An id without a user has no name; all else is looked up for it all the same.
    """
    wanted = sorted(set(user_ids))
    ids = t.spark.createDataFrame([(i,) for i in wanted], "user_id bigint")
    names = only(t.users, "id", wanted).select(F.col("id").alias("user_id"), "full_name")
    rights = access.user_grants(t.replace(user_roles=only(t.user_roles, "user_id", wanted))).select(
        "user_id", *(F.array_sort(F.array_distinct(c)).alias(c) for c in ("role_slugs", "permission_slugs")))
    listings = only(t.listings, "user_id", wanted).groupBy("user_id").agg(F.count("*").alias("listings_count"))
    bought = only(t.shop_orders, "buyer_id", wanted).groupBy(F.col("buyer_id").alias("user_id")).agg(
        F.count("*").alias("orders_placed"), F.max("created_at").alias("last_order_at"))
    sold = only(t.order_items, "seller_id", wanted).groupBy(F.col("seller_id").alias("user_id")).agg(
        F.count_distinct("order_id").alias("orders_received"), F.sum(F.col("quantity") * F.col("unit_price")).alias("sales_total"))
    found = ids
    for part in (names, rights, listings, bought, sold):
        found = found.join(part, "user_id", "left")

    def filled(column: str, empty: Column) -> Column:
        return F.coalesce(F.col(column), empty).alias(column)

    none = F.array().cast("array<string>")
    return found.select(
        "user_id", "full_name", filled("role_slugs", none), filled("permission_slugs", none),
        filled("listings_count", F.lit(0)), filled("orders_placed", F.lit(0)), "last_order_at", filled("orders_received", F.lit(0)),
        F.coalesce("sales_total", F.lit(0)).cast("decimal(22,2)").alias("sales_total"),
    )
