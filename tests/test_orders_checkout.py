"""Order references and checkout validation."""

from decimal import Decimal as D

from pyspark.sql import functions as F

from table_folders import data_dir
from golden import at, frames
from marketlens.operators import reports
from marketlens.sources.tables import load


def _order(oid, minute, ref):
    return (oid, 1, ref, D("10.00"), D("0.00"), D("0.00"), D("10.00"), "pickup", None, None,
            "eft", "paid", "completed", at(minute), at(minute))


def test_references_continue_after_the_seconds_largest_suffix(spark):
    stamp = at(0).strftime("%Y%m%d-%H%M%S")
    orders = [_order(1, 0, f"CT-{stamp}-1004"), _order(2, 0, None), _order(3, 0, None),
              _order(4, 1, None)]
    got = {r.id: r.order_reference for r in reports.order_references(
        frames(spark, shop_orders=orders)).collect()}
    later = at(1).strftime("%Y%m%d-%H%M%S")
    assert got == {2: f"CT-{stamp}-1005", 3: f"CT-{stamp}-1006", 4: f"CT-{later}-1000"}


def test_references_are_distinct_on_real_data(spark):
    t = load(spark, data_dir("sf0.01"))
    new = reports.order_references(t)
    existing = t.shop_orders.filter(F.col("order_reference").isNotNull()).select("order_reference")
    every = new.select("order_reference").unionByName(existing)
    assert every.count() == every.distinct().count()
    assert new.filter(~F.col("order_reference").rlike(r"^CT-\d{8}-\d{6}-\d{4,}$")).count() == 0
    assert new.count() == t.shop_orders.filter(F.col("order_reference").isNull()).count()
