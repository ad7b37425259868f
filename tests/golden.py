"""A small marketplace with hand-worked answers; all names and contact details are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from marketlens.sources import schemas
from marketlens.sources.tables import Tables

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
D = Decimal


def at(minutes: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


PERMISSION_SLUGS = [
    "admin.access", "admin.dashboard.view", "users.view", "users.create", "users.edit",
    "users.delete", "roles.view", "roles.assign", "listings.view", "listings.moderate",
    "orders.view", "verifications.view", "verifications.review",
]


def golden_rows() -> dict[str, list[tuple]]:
    users = [
        (1, "Ayo Khanye", "ayo@example.test", "0800000001", "Soweto", "English", "h1", "verified", "active", at(1), at(1)),
        (2, "Bo Dlamini", "bo@example.test", "0800000002", "Tembisa", "English", "h2", "verified", "active", at(2), at(2)),
        (3, "Cy Mokoena", "cy@example.test", "0800000003", "Alexandra", "isiZulu", "h3", "pending", "active", at(3), at(3)),
        (4, "Di Super", "di@example.test", "0800000004", "Sandton", "English", "h4", "verified", "active", at(4), at(4)),
        (5, "Ed Admin", "ed@example.test", "0800000005", "Midrand", "English", "h5", "verified", "active", at(5), at(5)),
        (6, "Fi Moderator", "fi@example.test", "0800000006", "Randburg", "English", "h6", "verified", "active", at(6), at(6)),
    ]
    roles = [
        (1, "Buyer", "buyer", None, False, 10, at(0)),
        (2, "Seller", "seller", None, False, 20, at(0)),
        (3, "Moderator", "moderator", None, True, 30, at(0)),
        (4, "Admin", "admin", None, True, 40, at(0)),
        (5, "Super Admin", "super_admin", None, True, 50, at(0)),
    ]
    permissions = [
        (i + 1, slug.replace(".", " ").title(), slug, None, slug.split(".")[0], at(0))
        for i, slug in enumerate(PERMISSION_SLUGS)
    ]
    grants = [(5, p) for p in range(1, 14)] + [(4, p) for p in range(1, 14) if p != 6] \
        + [(3, p) for p in (1, 2, 9, 10, 11, 12, 13)]
    user_roles = [(u, r, 4, at(10)) for u in (1, 2, 3) for r in (1, 2)] + [
        (4, 5, 4, at(10)), (5, 4, 4, at(10)), (6, 3, 4, at(10))]
    categories = [(i, f"Category {i}", f"category-{i}", None, 10 * i) for i in range(1, 7)]
    listing_rows = [(1, 1, "220.00", 2), (2, 2, "2300.00", 1), (3, 1, "850.00", 1),
                    (4, 3, "499.00", 3), (5, 2, "780.00", 1), (6, 1, "175.00", 10)]
    listings = [
        (lid, seller, lid, f"Item {lid}", f"A  good\titem number {lid}", D(price), stock, "used",
         f"https://img.example.test/{lid}.jpg", True, True, None, "active", at(100 + lid), at(100 + lid))
        for lid, seller, price, stock in listing_rows
    ]
    verifications = [
        (1, 1, "passport", "P1", "approved", None, at(20), at(30)),
        (2, 2, "selfie", None, "approved", "", at(21), at(31)),
        (3, 3, "proof_of_address", "A3", "pending", None, at(22), None),
    ]
    orders = [
        (1, 2, "CT-20250101-030000-1000", D("220.00"), D("65.00"), D("0.00"), D("285.00"), "courier",
         "1 Main Road", None, "eft", "paid", "completed", at(200), at(200)),
        (2, 3, "CT-20250101-031000-1000", D("350.00"), D("0.00"), D("0.00"), D("350.00"), "pickup",
         None, None, "cash_on_collection", "pending", "ready_for_pickup", at(210), at(210)),
        (3, 1, None, D("2300.00"), D("0.00"), D("0.00"), D("2300.00"), "pickup",
         None, None, "card_demo", "paid", "completed", at(220), at(220)),
    ]
    items = [
        (1, 1, 1, 1, 1, D("220.00"), "Item 1", None, "Ayo Khanye"),
        (2, 2, 6, 1, 2, D("175.00"), "Item 6", None, "Ayo Khanye"),
        (3, 3, 2, 2, 1, D("2300.00"), "Item 2", None, "Bo Dlamini"),
    ]
    return {
        "users": users, "roles": roles, "permissions": permissions, "role_permissions": grants,
        "user_roles": user_roles, "categories": categories, "listings": listings,
        "seller_verifications": verifications, "shop_orders": orders, "order_items": items,
        "web_events": [], "form_posts": [],
    }


def frames(spark, rows: dict[str, list[tuple]] | None = None, **overrides: list) -> Tables:
    rows = dict(golden_rows() if rows is None else rows)
    rows.update(overrides)
    made = {}
    for name, data in rows.items():
        spec = schemas.ALL[name]
        made[name] = spark.createDataFrame(data, spec.schema) if data else \
            spark.createDataFrame([], spec.schema)
    return Tables(spark, None, **made)


def event(eid, minutes, kind, cart=None, listing=None, qty=None, email=None, ok=None, ip="198.51.100.1"):
    """One web event row (made up for the tests)."""
    ts = at(minutes)
    return (eid, ts, ts, kind, cart, listing, qty, email, ip,
            None if kind != "login" else True, ok)


def post(rid, minutes, kind, **fields):
    """One form post row (made up for the tests); unnamed fields are null."""
    cols = schemas.FORM_POSTS.columns
    values = {"request_id": rid, "ts": at(minutes), "kind": kind}
    values.update(fields)
    return tuple(values.get(c) for c in cols)
