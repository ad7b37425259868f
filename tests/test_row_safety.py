"""Jobs that number, grant or refer must lose, add and repeat nothing."""

import datetime as dt

from pyspark.sql import functions as F
from marketlens.operators.reports import assign_references
from marketlens.operators.requests import validate_user_edits
from marketlens.sources.tables import Tables
from marketlens.streaming.arrivals import prefix_max_before


def test_running_maximum_keeps_all_rows(spark):
    rows = spark.range(100_000).select("id", (F.col("id") % 1000).alias("v"), F.repeat(F.lit("x"), 200).alias("pad"))
    got = prefix_max_before(rows, ["id"], "v", "before").agg(F.count("*"), F.min("before"), F.max("before")).first()
    assert tuple(got) == (100_000, 0, 999)


def test_references_grow_past_four_digits(spark):
    at = dt.datetime(2025, 3, 1, 12, 0, 0)
    new = spark.createDataFrame([(1, at), (2, at)], "id long, ts timestamp")
    used = spark.createDataFrame([("CT-20250301-120000", 9999)], "second string, max_suffix int")
    got = {r.id: r.order_reference for r in assign_references(new, used, "ts").collect()}
    assert got == {1: "CT-20250301-120000-10000", 2: "CT-20250301-120000-10001"}


def test_only_super_admins_grant_super_admin(spark, sf001):
    """Every post that asks for the role and comes from others ends without it, in slugs and ids alike."""
    t = Tables(spark, sf001)
    super_id = t.roles.where("slug = 'super_admin'").first().id
    posts = t.form_posts.withColumn(
        "roles", F.when(F.col("kind") == "user_save", F.array(F.lit("buyer"), F.lit("super_admin"))).otherwise(F.col("roles"))
    )
    edits = validate_user_edits(t, posts).where("not coalesce(actor_is_super_admin, false)")
    assert edits.count() > 0
    assert edits.where(F.array_contains("role_ids", super_id) | F.array_contains("role_slugs", "super_admin")).count() == 0
    assert edits.where(F.size("role_ids") != F.size("role_slugs")).count() == 0
