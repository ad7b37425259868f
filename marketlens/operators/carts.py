"""Carts replayed from the event log, priced against the current listings.

Cart replay is order dependent (add, set, clear), but its result has a
closed form that needs only aggregations and equi-joins, never a sort of a
whole cart: a line's final quantity is decided by the last *reset* of the
line (the cart's last clear, or the line's last set, whichever is later)
plus the sum of valid adds after it. Hot carts are handled by partial
aggregation and adaptive skew-join splitting, not by one task per cart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import text
from marketlens.operators.catalog import listings_with_names
from marketlens.sources.tables import Tables

CART_TYPES = ("cart_add", "cart_set", "cart_clear")


def cart_events(web_events: DataFrame) -> DataFrame:
    """Cart events counted once per event_id, with a (ts, event_id) position."""
    return (
        web_events.filter(F.col("event_type").isin(*CART_TYPES) & F.col("cart_id").isNotNull())
        .select("event_id", "ts", "event_type", "cart_id", "listing_id", "quantity")
        .dropDuplicates(["event_id"])
        .filter((F.col("event_type") == "cart_clear") | F.col("listing_id").isNotNull())
        .withColumn("pos", F.struct("ts", "event_id"))
    )


def addable_listings(t: Tables) -> DataFrame:
    """Listings an add may put in a cart: active, with existing category and seller."""
    active = t.listings.filter(F.col("status") == "active")
    return listings_with_names(t, active).select(
        F.col("id").alias("listing_id"), F.col("stock_quantity").alias("stock")
    )


def replay(events: DataFrame, addable: DataFrame) -> DataFrame:
    """Final (cart_id, listing_id, quantity) lines from deduplicated cart events.

    ``events`` has columns cart_id, listing_id, event_type, quantity, pos;
    ``addable`` has listing_id and stock.
    """
    clears = events.filter(F.col("event_type") == "cart_clear").groupBy("cart_id").agg(
        F.max("pos").alias("clear_pos")
    )
    sets = events.filter(F.col("event_type") == "cart_set").groupBy("cart_id", "listing_id").agg(
        F.max("pos").alias("set_pos"),
        F.max_by("quantity", "pos").alias("set_q"),
    )
    adds = (
        events.filter(F.col("event_type") == "cart_add")
        .join(addable, "listing_id")
        .select(
            "cart_id", "listing_id", "pos",
            F.least(F.greatest(F.lit(1), F.coalesce("quantity", F.lit(0))), F.col("stock"))
            .cast("bigint").alias("amount"),
        )
        .join(clears, "cart_id", "left")
        .join(sets.select("cart_id", "listing_id", "set_pos"), ["cart_id", "listing_id"], "left")
        .filter(
            (F.col("clear_pos").isNull() | (F.col("pos") > F.col("clear_pos")))
            & (F.col("set_pos").isNull() | (F.col("pos") > F.col("set_pos")))
        )
        .groupBy("cart_id", "listing_id")
        .agg(F.sum("amount").alias("add_sum"))
    )
    set_base = sets.join(clears, "cart_id", "left").select(
        "cart_id", "listing_id",
        F.when(
            (F.col("clear_pos").isNull() | (F.col("set_pos") > F.col("clear_pos")))
            & (F.col("set_q") > 0),
            F.col("set_q").cast("bigint"),
        ).alias("base"),
    ).filter(F.col("base").isNotNull())
    lines = set_base.join(adds, ["cart_id", "listing_id"], "full_outer")
    return lines.select(
        "cart_id", "listing_id",
        (F.coalesce("base", F.lit(0)) + F.coalesce("add_sum", F.lit(0))).cast("int").alias("quantity"),
    )


def cart_replay(t: Tables, web_events: DataFrame | None = None) -> DataFrame:
    """Final cart contents of every cart, replayed against the current listings."""
    events = cart_events(t.web_events if web_events is None else web_events)
    return replay(events, addable_listings(t))


def price_lines(t: Tables, lines: DataFrame) -> DataFrame:
    """Cart lines priced at the current price; inactive or missing listings and
    listings whose seller is gone drop out."""
    listings = t.listings.filter(F.col("status") == "active").select(
        F.col("id").alias("listing_id"), "user_id", "title", "price", "stock_quantity", "image_url"
    )
    sellers = t.users.select(F.col("id").alias("user_id"), F.col("full_name").alias("seller_name"))
    return (
        lines.join(listings, "listing_id")
        .join(sellers, "user_id")
        .select(
            "cart_id", "listing_id", "quantity", "title", "price", "stock_quantity", "image_url",
            "seller_name", (F.col("price") * F.col("quantity")).alias("line_subtotal"),
        )
    )


def cart_lines(t: Tables, carts: DataFrame | None = None) -> DataFrame:
    return price_lines(t, cart_replay(t) if carts is None else carts)


def delivery_fee(subtotal: F.Column, free_from: str = "750.00", fee: str = "65.00") -> F.Column:
    """The fee when 0 < subtotal < free_from, else 0.00, whatever the delivery method."""
    return F.when(
        (subtotal > 0) & (subtotal < F.lit(free_from).cast("decimal(10,2)")),
        F.lit(fee).cast("decimal(10,2)"),
    ).otherwise(F.lit("0.00").cast("decimal(10,2)"))


def cart_totals(t: Tables, carts: DataFrame | None = None, priced: DataFrame | None = None,
                free_from: str = "750.00", fee: str = "65.00") -> DataFrame:
    """Per cart with any line: subtotal of priced lines (0.00 if none), fee and total."""
    carts = cart_replay(t) if carts is None else carts
    priced = price_lines(t, carts) if priced is None else priced
    ids = carts.select("cart_id").distinct()
    sums = priced.groupBy("cart_id").agg(F.sum("line_subtotal").alias("subtotal"))
    subtotal = F.coalesce(F.col("subtotal"), F.lit(0)).cast("decimal(22,2)")
    return ids.join(sums, "cart_id", "left").select(
        "cart_id",
        subtotal.alias("subtotal"),
        delivery_fee(subtotal, free_from, fee).alias("delivery_fee"),
    ).withColumn("total", (F.col("subtotal") + F.col("delivery_fee")).cast("decimal(22,2)"))


def cart_counts(carts: DataFrame) -> DataFrame:
    """Units per cart over all its lines, including ones pricing drops."""
    return carts.groupBy("cart_id").agg(F.sum("quantity").cast("bigint").alias("units"))


def cart_page(t: Tables) -> DataFrame:
    """Priced lines with their cart's subtotal, fee, total, units and display text."""
    carts = cart_replay(t)
    priced = price_lines(t, carts)
    totals = cart_totals(t, carts, priced)
    counts = cart_counts(carts)
    return (
        priced.join(totals, "cart_id").join(counts, "cart_id")
        .select(
            "cart_id", "listing_id", "quantity", "title",
            text.money_text("price").alias("price_text"),
            "line_subtotal", "seller_name", "subtotal", "delivery_fee",
            F.when(F.col("delivery_fee") == 0, F.lit("Free"))
            .otherwise(text.money_text("delivery_fee")).alias("fee_text"),
            "total", "units",
        )
    )
