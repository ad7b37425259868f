"""Cart replay and stock allocation against one-at-a-time models."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketlens.operators import carts
from marketlens.sources.tables import load
from serial_models import replay_carts
from table_folders import data_dir


def _addable(t):
    return {int(r.listing_id): int(r.stock) for r in carts.addable_listings(t).collect()}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_cart_replay_matches_serial(spark, scale):
    t = load(spark, data_dir(scale))
    got = {(r.cart_id, r.listing_id): r.quantity for r in carts.cart_replay(t).collect()}
    events = t.web_events.toPandas()
    assert got == replay_carts(events, _addable(t))


def test_cart_replay_edge_cases(spark):
    from pyspark.sql import types as T
    from marketlens.sources import schemas

    ts = pd.Timestamp("2025-01-01", tz="UTC")
    rows = [
        # add 5 of listing 1 (stock 2) twice, then set it to 0
        (1, ts, "cart_add", 10, 1, 5), (2, ts, "cart_add", 10, 1, 5),
        (3, ts + pd.Timedelta(seconds=1), "cart_set", 10, 1, 0),
        # add to a listing without stock leaves a line of 0
        (4, ts, "cart_add", 11, 2, 3),
        # set needs no listing; a later add to an inactive listing is ignored
        (5, ts, "cart_set", 12, 99, 7), (6, ts + pd.Timedelta(seconds=2), "cart_add", 12, 3, 1),
        # clear, then add with a null quantity counts as 1
        (7, ts, "cart_add", 13, 1, 1), (8, ts + pd.Timedelta(seconds=3), "cart_clear", 13, None, None),
        (9, ts + pd.Timedelta(seconds=4), "cart_add", 13, 1, None),
        # same ts: event_id orders; a repeated event counts once
        (11, ts, "cart_set", 14, 1, 4), (10, ts, "cart_clear", 14, None, None),
        (11, ts, "cart_set", 14, 1, 4),
        # null cart id is ignored
        (12, ts, "cart_add", None, 1, 1),
    ]
    schema = T.StructType([schemas.WEB_EVENTS.schema[c] for c in
                           ("event_id", "ts", "event_type", "cart_id", "listing_id", "quantity")])
    ev = spark.createDataFrame([(a, b.to_pydatetime(), c, d, e, f) for a, b, c, d, e, f in rows], schema)
    addable = spark.createDataFrame([(1, 2), (2, 0)], "listing_id bigint, stock int")
    got = {(r.cart_id, r.listing_id): r.quantity
           for r in carts.replay(carts.cart_events(ev), addable).collect()}
    assert got == {(11, 2): 0, (12, 99): 7, (13, 1): 1, (14, 1): 4}
    pdf = ev.toPandas()
    assert got == replay_carts(pdf, {1: 2, 2: 0})
