"""The whole-site run: jobs pass their tables on, row counts balance, and only a finished run is visible."""

import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from golden import at, event, frames, post
from marketlens.operators import accounts, requests, site_run
from marketlens.plans import site_run as jobs
from marketlens.sources import sinks
from table_folders import data_dir

PERSON = {"phone": "1", "township": "Soweto", "password": "Abcdefg1", "password_hash": "h"}
GOODS = {"title": "Kettle", "description": "A kettle in good order", "category_id": "1", "price": "90.00",
         "stock_quantity": "5", "item_condition": "used", "image_url": "https://img.example.test/k.jpg", "status": "active"}
CASH = {"delivery_method": "pickup", "payment_method": "cash_on_collection"}
STAFF = {**PERSON, "actor_id": 4, "language_pref": "English", "verification_status": "verified", "account_status": "active"}

# made-up posts: 7 is created by staff, 8 and 9 sign up, 9 is deleted again with all that is theirs
POSTS = [
    post(1, 1, "user_save", full_name="Gi", email="gi@example.test", roles=["seller"], **STAFF),
    post(2, 2, "user_save", full_name="Gi Two", email="GI@example.test", roles=["buyer"], **STAFF),
    post(3, 3, "register", full_name="Ha", email="ha@example.test", **PERSON),
    post(4, 4, "register", full_name="Io", email="io@example.test", **PERSON),
    post(4, 4, "register", full_name="Io", email="io@example.test", **PERSON),
    post(5, 5, "register", full_name="Gi Three", email="gi@example.test", **PERSON),
    post(6, 6, "role_sync", actor_id=4, user_id=8, roles=["buyer"]),
    post(7, 7, "role_sync", actor_id=4, user_id=99, roles=["buyer"]),
    post(8, 8, "listing_save", actor_id=9, **GOODS),
    post(9, 9, "moderate", actor_id=6, listing_id=3, status="paused"),
    post(10, 10, "review", actor_id=6, verification_id=3, status="approved"),
    post(11, 11, "checkout", actor_id=8, cart_id=10, **CASH),
    post(12, 12, "checkout", actor_id=9, cart_id=11, **CASH),
    post(13, 13, "checkout", actor_id=8, cart_id=12, **CASH),
    post(14, 14, "delete_user", actor_id=4, user_id=9),
    post(15, 15, "access_check", actor_id=4, permission="users.view"),
]
EVENTS = [event(1, 0, "cart_add", 10, 6, 1), event(2, 0, "cart_add", 11, 6, 2), event(3, 0, "cart_add", 12, 3, 1)]
PROFILE = (1, "Ayo's shop", None, None, "cash", None, D("4.50"), 2, 3, 5, at(0), at(0))


@pytest.fixture(scope="module")
def made_up(spark):
    tables = frames(spark, form_posts=POSTS, web_events=EVENTS, seller_profiles=[PROFILE])
    run = sinks.Run(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    site_run.apply_form_posts(tables, run)
    return run


def test_each_job_sees_the_tables_of_the_one_before(made_up):
    got = {r.request_id: (r.accepted, r.created_id) for r in made_up.read("requests").collect()}
    assert got == {
        1: (True, 7), 2: (False, None), 3: (True, 8), 4: (True, 9), 5: (False, None), 6: (True, None), 7: (False, None),
        8: (True, 7), 9: (True, None), 10: (True, None), 11: (True, 4), 12: (True, 5), 13: (False, None), 14: (True, None),
    }
    reasons = {r.request_id: r.reasons for r in made_up.read("rejects").collect()}
    assert reasons == {2: [requests.EMAIL_TAKEN], 5: [requests.EMAIL_TAKEN], 7: [accounts.USER_NOT_FOUND], 13: ["Your cart is empty."]}


def test_the_next_state_holds_together(made_up):
    ids = {name: {r.id for r in made_up.read(name).collect()} for name in ("users", "listings", "shop_orders", "payments")}
    assert ids == {"users": {*range(1, 9)}, "listings": {*range(1, 7)}, "shop_orders": {1, 2, 3, 4}, "payments": {1}}
    stock = {r.id: r.stock_quantity for r in made_up.read("listings").collect()}
    assert stock[6] == 7  # the deleted buyer's order had been taken out of stock
    profiles = {r.user_id: r.display_name for r in made_up.read("seller_profiles").collect()}
    assert profiles == {1: "Ayo's shop", 7: "Gi", 8: "Ha"}
    history = made_up.read("order_status_history").collect()
    assert [(r.order_id, r.status, r.changed_by_user_id) for r in history] == [(4, "processing", 8)]


def test_row_counts_balance(made_up):
    rows = {r.table_name: tuple(r)[1:] for r in made_up.read("balance").collect()}
    assert rows.keys() == set(site_run.CHANGED)
    assert all(before + added - removed == after for before, added, removed, after in rows.values())
    assert rows["users"] == (6, 2, 0, 8) and rows["payments"] == (0, 1, 0, 1) and rows["listings"] == (6, 0, 0, 6)


def test_later_versions_are_published(spark):
    run = sinks.Run(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    for n in (3, 5):
        run.write("numbers", spark.range(n))
    run.commit()
    assert sinks.read_published(spark, run.root, "numbers").count() == 5


def test_seller_profiles_cover_all_sellers(spark):
    source, root = data_dir("sf0.001"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stored = spark.read.parquet(f"{source}/seller_profiles.parquet")
    got = jobs.seller_profile_table(spark, source, root)
    columns = got.columns[:-1]
    kept = got.filter(~F.col("added")).select(columns)
    assert kept.exceptAll(stored.select(columns)).isEmpty() and stored.select(columns).exceptAll(kept).isEmpty()
    roles = sinks.read_published(spark, root, "user_roles").join(
        spark.read.parquet(f"{source}/roles.parquet").filter("slug = 'seller'"), F.col("role_id") == F.col("id"))
    users = sinks.read_published(spark, root, "users").select(F.col("id").alias("user_id"))
    sellers = roles.select("user_id").distinct().join(users, "user_id", "left_semi")
    assert sellers.join(got, "user_id", "left_anti").isEmpty()
    assert got.count() == got.select("user_id").distinct().count()
