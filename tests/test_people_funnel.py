"""Questions about single people and listings, and the way of carts to orders, against plain Python."""

import io
import tempfile
from collections import defaultdict
from contextlib import redirect_stdout

import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketlens.operators import access, catalog, people, reports
from marketlens.plans import people as jobs
from marketlens.sources import sinks
from marketlens.sources.tables import load
from table_folders import data_dir

DATED = {"users": "created_at", "seller_profiles": "created_at", "user_roles": "assigned_at", "listings": "created_at",
         "seller_verifications": "submitted_at", "shop_orders": "created_at", "form_posts": "ts", "web_events": "ts"}


def records_of(folder, user_id):
    """(table, key) -> date of everything about a user, found by looking at every row."""
    tables = {name: pd.read_parquet(f"{folder}/{name}.parquet").to_dict("records") for name in (*DATED, "order_items")}
    email = next(r["email"].strip().lower() for r in tables["users"] if r["id"] == user_id)
    keys = {"users": ("id",), "seller_profiles": ("user_id",), "user_roles": ("user_id", "assigned_by_user_id"), "listings": ("user_id",),
            "seller_verifications": ("user_id",), "shop_orders": ("buyer_id",), "form_posts": ("actor_id", "user_id"), "web_events": ()}
    found = {}
    for name, columns in keys.items():
        for r in tables[name]:
            by_email = name in ("form_posts", "web_events") and r["email"] and r["email"].strip().lower() == email
            if any(r[c] == user_id for c in columns) or (by_email and (name != "web_events" or r["event_type"] == "login")):
                first = next(iter(r))
                found[name, f"{r['user_id']},{r['role_id']}" if name == "user_roles" else str(r[first])] = r[DATED[name]]
    orders = {r["id"]: r for r in tables["shop_orders"]}
    for r in tables["order_items"]:
        order = orders.get(r["order_id"])
        if r["seller_id"] == user_id or (order and order["buyer_id"] == user_id):
            found["order_items", str(r["id"])] = order["created_at"] if order else None
    return found


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_export_finds_every_record(spark, scale):
    folder, root = data_dir(scale), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    user_id = load(spark, folder).users.agg(F.min("id")).first()[0]
    got = jobs.personal_data_export(spark, folder, user_id, root).toPandas()
    want = records_of(folder, user_id)
    assert len(got) == len(want) > 20 and set(zip(got.table_name, got.record_key)) == set(want)
    for name, key, date in got.itertuples(index=False):
        expected = want[name, key]
        assert (pd.isna(date) and pd.isna(expected)) or date == pd.Timestamp(expected).tz_convert("UTC").tz_localize(None)
    posts = sinks.read_published(spark, root, "form_posts_records")
    assert "full_name" in posts.columns and not {"password", "password_hash"} & set(posts.columns)
    assert jobs.personal_data_export(spark, folder, -5, root).collect() == []


def plan(frame) -> str:
    shown = io.StringIO()
    with redirect_stdout(shown):
        frame.explain("formatted")
    return shown.getvalue()


def test_ids_reach_the_scans(spark):
    t = load(spark, data_dir("sf0.001"))
    for name, records in people.personal_records(t, 1).items():
        if name not in ("order_items", "form_posts", "web_events"):
            assert "EqualTo" in plan(records), name
    for frame in (access.user_role_rows(t, [1, 2]), reports.buyer_orders(t, [1, 2]), catalog.seller_listings(t, [1, 2])):
        assert "In(" in plan(frame) or "EqualTo" in plan(frame)


def test_some_ids_get_the_rows_that_all_would(spark):
    t = load(spark, data_dir("sf0.01"))
    ids = [r.id for r in t.users.orderBy("id").limit(7).collect()] + [0]
    listing_ids = [r.id for r in t.listings.orderBy("id").limit(9).collect()]
    staff = [r.actor_id for r in access.manageable_users(t).select("actor_id").distinct().orderBy("actor_id").limit(2).collect()]
    for job, column, some in (
        (access.user_role_rows, "user_id", ids), (access.effective_permissions, "user_id", ids), (reports.buyer_orders, "buyer_id", ids),
        (reports.seller_sales, "seller_id", ids), (catalog.seller_listings, "user_id", ids), (catalog.listing_detail, "id", listing_ids),
        (access.manageable_users, "actor_id", staff),
    ):
        want = sorted(map(str, job(t).filter(F.col(column).isin(some)).collect()))
        assert want and sorted(map(str, job(t, some).collect())) == want, job.__name__


def test_member_lookup(spark):
    t = load(spark, data_dir("sf0.01"))
    ids = [r.id for r in t.users.orderBy("id").limit(10).collect()]
    got = {r.user_id: r for r in people.member_lookup(t, [0, *ids, ids[0]]).collect()}
    assert got.keys() == {0, *ids}
    assert tuple(got[0])[1:] == (None, [], [], 0, 0, None, 0, 0)
    profiles = {r.user_id: r for r in access.access_profiles(t).collect()}
    sales = {r.seller_id: r for r in reports.seller_sales(t).collect()}
    orders = defaultdict(list)
    for r in t.shop_orders.collect():
        orders[r.buyer_id].append(r.created_at)
    for i in ids:
        r = got[i]
        assert (r.full_name, r.role_slugs, r.permission_slugs) == (
            profiles[i].full_name, sorted(set(profiles[i].role_slugs)), sorted(profiles[i].permission_slugs))
        assert (r.listings_count, r.orders_received, r.sales_total) == tuple(sales[i])[1:]
        assert (r.orders_placed, r.last_order_at) == (len(orders[i]), max(orders[i], default=None))
