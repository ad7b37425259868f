"""Atomic publishing of run folders and order-derived ids."""

import tempfile

from pyspark.sql import functions as F
from marketlens.sources import sinks


def test_publish_commits_last_and_reads_newest(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/job"
    first = spark.range(3).withColumn("v", F.lit("a"))
    sinks.publish(spark, root, {"t": first, "u": first})
    assert sorted(r.id for r in sinks.read_published(spark, root, "t").collect()) == [0, 1, 2]
    # a run written but never committed stays invisible
    pending = sinks.Run(spark, root)
    pending.write("t", spark.range(10))
    assert sinks.read_published(spark, root, "t").count() == 3
    sinks.publish(spark, root, {"t": spark.range(5)})
    assert sinks.read_published(spark, root, "t").count() == 5


def test_bulk_load_fills_defaults(spark):
    import datetime as dt

    from marketlens.sources.tables import bulk_load

    as_of = dt.datetime(2026, 7, 2, tzinfo=dt.timezone.utc)
    rows = spark.createDataFrame([(10, 3, 2, "Lamp", "A lamp", "12.50", "https://x.test/a.jpg")],
                                 "id long, user_id long, category_id long, title string, "
                                 "description string, price string, image_url string")
    got = bulk_load(rows, "listings", as_of).collect()[0]
    assert got.stock_quantity == 1 and got.item_condition == "used" and got.status == "active"
    assert got.delivery_available and got.pickup_township is None
    assert str(got.price) == "12.50"
    assert got.created_at == as_of.replace(tzinfo=None)


def test_lookup_users_by_email(spark):
    from golden import frames
    from marketlens.operators.access import lookup_users

    keys = spark.createDataFrame([(" AYO@example.test ",), ("nobody@example.test",)], "key string")
    got = {r.key: (r.user_id, r.may_sign_in) for r in lookup_users(frames(spark), keys, "email").collect()}
    assert got == {" AYO@example.test ": (1, True), "nobody@example.test": (None, False)}
