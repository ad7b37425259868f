"""Hand-worked answers on the golden marketplace."""

from decimal import Decimal as D

from pyspark.sql import functions as F

from golden import event, frames, post
from marketlens.operators import (access, accounts, carts, catalog, migration, reports)


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_counters(spark):
    t = frames(spark)
    snap = one(catalog.marketplace_snapshot(t))
    assert (snap.active_listings, snap.verified_sellers, snap.townships) == (6, 5, 6)
    assert tuple(one(reports.user_stats(t))) == (6, 6, 1)
    assert tuple(one(reports.listing_stats(t))) == (6, 6, 0)
    assert tuple(one(reports.order_stats(t))) == (3, D("2935.00"), 1)
    assert tuple(one(access.staff_stats(t))) == (1, 1, 1, 3)


def test_counters_on_empty_tables(spark):
    t = frames(spark, users=[], listings=[], shop_orders=[], user_roles=[])
    assert tuple(one(reports.user_stats(t))) == (0, 0, 0)
    assert tuple(one(reports.order_stats(t))) == (0, D("0.00"), 0)
    assert tuple(one(access.staff_stats(t))) == (0, 0, 0, 0)
    assert tuple(one(catalog.marketplace_snapshot(t))) == (0, 0, 0)


def test_seller_sales(spark):
    got = {r.seller_id: (r.listings_count, r.orders_count, r.sales_total)
           for r in reports.seller_sales(frames(spark)).collect()}
    assert got[1] == (3, 2, D("570.00"))
    assert got[2] == (2, 1, D("2300.00"))
    assert got[3] == (1, 0, D("0.00"))
    assert got[4] == (0, 0, D("0.00"))


def test_role_matrix_and_directory(spark):
    t = frames(spark)
    m = access.role_matrix(t).collect()
    assert [r.slug for r in m] == ["buyer", "seller", "moderator", "admin", "super_admin"]
    assert [r.users_count for r in m] == [3, 3, 1, 1, 1]
    assert [None if r.permission_names is None else len(r.permission_names.split(", ")) for r in m] == \
        [None, None, 7, 12, 13]
    d = access.user_directory(t, role="seller").collect()
    assert sorted(r.id for r in d) == [1, 2, 3]
    assert {r.role_slugs for r in d} == {"buyer,seller"}
    assert {r.role_names for r in d} == {"Buyer, Seller"}


def test_catalog_search_township_and_wildcards(spark):
    t = frames(spark)
    ids = [r.id for r in catalog.catalog_search(t, search="  SOWETO ").collect()]
    assert ids == [6, 3, 1]
    assert len(catalog.catalog_search(t, search="%").collect()) == 6
    assert [r.id for r in catalog.catalog_search(t, search="item__number 4").collect()] == []
    assert [r.id for r in catalog.catalog_search(t, search="item_number_4").collect()] == [4]
    assert [r.id for r in catalog.catalog_search(t, category=" CATEGORY-2 ").collect()] == [2]


def test_labels(spark):
    t = frames(spark)
    feed = {r.id: r for r in catalog.listing_feed(t).collect()}
    assert feed[2].price_text == "R2,300.00"
    assert feed[2].excerpt == "A good item number 2"
    assert feed[2].condition_label == "Used" and feed[2].link == "/product.php?id=2"
    rep = {r.id: r for r in reports.order_report(t).collect()}
    assert rep[2].status_label == "Ready for pickup"
    assert rep[3].order_label == "Order #3"
    assert rep[1].order_date == "01 Jan 2025"


def _cart_tables(spark, events, posts=()):
    return frames(spark, web_events=events, form_posts=list(posts))


def test_cart_totals_and_fee_boundaries(spark):
    ev = [event(1, 0, "cart_add", 1, 1, 1),
          event(2, 0, "cart_add", 2, 1, 1), event(3, 0, "cart_add", 2, 4, 1),
          event(4, 0, "cart_add", 3, 5, 1)]
    totals = {r.cart_id: (r.subtotal, r.delivery_fee, r.total)
              for r in carts.cart_totals(_cart_tables(spark, ev)).collect()}
    assert totals == {1: (D("220.00"), D("65.00"), D("285.00")),
                      2: (D("719.00"), D("65.00"), D("784.00")),
                      3: (D("780.00"), D("0.00"), D("780.00"))}
    fee = spark.createDataFrame([(D("0.00"),), (D("749.99"),), (D("750.00"),)], "s decimal(22,2)") \
        .select(carts.delivery_fee(F.col("s")).alias("fee")).collect()
    assert [r.fee for r in fee] == [D("0.00"), D("65.00"), D("0.00")]


def test_sync_user_roles(spark):
    posts = [post(1, 0, "role_sync", actor_id=4, user_id=1, roles=[]),
             post(2, 0, "role_sync", actor_id=4, user_id=2, roles=[" seller ", "nope"]),
             post(3, 0, "role_sync", actor_id=4, user_id=3, roles=["nope"])]
    out = accounts.sync_user_roles(frames(spark, form_posts=posts))
    held = {}
    for r in out["user_roles"].collect():
        held.setdefault(r.user_id, set()).add(r.role_id)
    assert held[1] == {1} and held[2] == {2} and held[3] == {1, 2}
    assert [r.request_id for r in out["rejects"].collect()] == [3]


def test_delete_users(spark):
    posts = [post(1, 0, "delete_user", actor_id=4, user_id=1),
             post(2, 1, "delete_user", actor_id=4, user_id=4),
             post(3, 2, "delete_user", actor_id=5, user_id=3),
             post(4, 3, "delete_user", actor_id=4, user_id=3),
             post(5, 4, "delete_user", actor_id=4, user_id=3)]
    t = frames(spark, form_posts=posts)
    out = accounts.delete_users(t)
    res = {r.request_id: (r.outcome, r.error) for r in out["result"].collect()}
    assert res[1] == ("refused", accounts.HAS_SALES)
    assert res[2] == ("refused", accounts.DELETE_SELF)
    assert res[3] == ("refused", accounts.NO_PERMISSION)
    assert res[4] == ("deleted", None)
    assert res[5] == ("refused", accounts.USER_NOT_FOUND)
    assert 3 not in {r.id for r in out["users"].collect()}
    assert 4 not in {r.id for r in out["listings"].collect()}
    assert 2 not in {r.id for r in out["shop_orders"].collect()}
    assert 2 not in {r.id for r in out["order_items"].collect()}
    assert 3 not in {r.user_id for r in out["seller_verifications"].collect()}
    assert 3 not in {r.user_id for r in out["user_roles"].collect()}
    after = t.replace(order_items=out["order_items"], users=out["users"], listings=out["listings"])
    sales = {r.seller_id: r.sales_total for r in reports.seller_sales(after).collect()}
    assert sales[1] == D("220.00")


def test_moderation_and_review(spark):
    posts = [post(1, 0, "moderate", actor_id=6, listing_id=1, status=" paused "),
             post(2, 1, "moderate", actor_id=6, listing_id=1, status="sold"),
             post(3, 2, "moderate", actor_id=1, listing_id=2, status="paused"),
             post(4, 3, "moderate", actor_id=6, listing_id=0, status="paused"),
             post(5, 4, "review", actor_id=6, verification_id=3, status="rejected", reviewer_notes="  "),
             post(6, 5, "review", actor_id=6, verification_id=1, status="pending", reviewer_notes=" ok ")]
    t = frames(spark, form_posts=posts)
    mod = accounts.moderate_listings(t)
    st = {r.id: r.status for r in mod["listings"].collect()}
    assert st[1] == "sold" and st[2] == "active"
    assert sorted(r.request_id for r in mod["rejects"].collect()) == [3, 4]
    rev = {r.id: r for r in accounts.review_verifications(t)["seller_verifications"].collect()}
    assert rev[3].status == "rejected" and rev[3].reviewer_notes is None and rev[3].verified_at is not None
    assert rev[1].status == "pending" and rev[1].reviewer_notes == "ok" and rev[1].verified_at is None


def test_migration_is_idempotent(spark):
    t = frames(spark)
    names = ("roles", "permissions", "role_permissions", "users", "user_roles")
    once = migration.rbac_migration(*[getattr(t, n) for n in names])
    twice = migration.rbac_migration(*[once[n] for n in names])
    for n in names:
        a = sorted(tuple(r) for r in once[n].collect())
        b = sorted(tuple(r) for r in twice[n].collect())
        assert a == b, n
    added_users = {r.email for r in once["users"].collect()} - {r.email for r in t.users.collect()}
    assert added_users == {e for e, _ in migration.STAFF_ACCOUNTS}
