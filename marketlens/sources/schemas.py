"""Declared schemas of the marketplace tables and their column rules.

Each table has one explicit ``StructType`` used when reading it (nothing is
inferred) and a rule spec used by the quality checks: which columns must not
be null, which take values from a fixed domain, the longest text allowed and
which columns hold money.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
BOOL = T.BooleanType()
STR = T.StringType()
TS = T.TimestampType()
MONEY = T.DecimalType(10, 2)


def _schema(*cols: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in cols])


# Value domains of the enum columns of the marketplace schema.
USER_CHECK = ("pending", "verified", "rejected")
ACCOUNT = ("active", "suspended")
DOCUMENT = ("south_african_id", "passport", "proof_of_address", "selfie")
REVIEW = ("pending", "approved", "rejected")
CONDITION = ("new", "used", "refurbished")
LISTING_STATUS = ("draft", "active", "paused", "sold")
DELIVERY = ("pickup", "courier")
# Payment methods; 'stripe' is what card checkouts record, so it is allowed.
PAYMENT_METHOD = ("eft", "cash_on_collection", "card_demo", "stripe")
PAYMENT_STATUS = ("pending", "paid", "failed", "refunded")
PAYOUT = ("bank_transfer", "cash", "mobile_wallet")
ORDER_STATUS = ("processing", "ready_for_pickup", "out_for_delivery", "completed", "cancelled")


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: tuple[str, ...] = ("id",)
    domains: dict[str, tuple[str, ...]] = field(default_factory=dict)
    max_length: dict[str, int] = field(default_factory=dict)
    money: tuple[str, ...] = ()

    @property
    def not_null(self) -> tuple[str, ...]:
        return tuple(f.name for f in self.schema.fields if not f.nullable)

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(self.schema.fieldNames())


USERS = TableSpec(
    "users",
    _schema(
        ("id", LONG, False), ("full_name", STR, False), ("email", STR, False),
        ("phone", STR, False), ("township", STR, False), ("language_pref", STR, False),
        ("password_hash", STR, False), ("verification_status", STR, False),
        ("account_status", STR, False), ("created_at", TS, False), ("updated_at", TS, False),
    ),
    domains={"verification_status": USER_CHECK, "account_status": ACCOUNT},
    max_length={"full_name": 120, "email": 120, "phone": 30, "township": 120,
                "language_pref": 50, "password_hash": 255},
)

ROLES = TableSpec(
    "roles",
    _schema(
        ("id", LONG, False), ("name", STR, False), ("slug", STR, False),
        ("description", STR, True), ("admin_area_access", BOOL, False),
        ("sort_order", INT, False), ("created_at", TS, False),
    ),
    max_length={"name": 100, "slug": 60, "description": 255},
)

PERMISSIONS = TableSpec(
    "permissions",
    _schema(
        ("id", LONG, False), ("name", STR, False), ("slug", STR, False),
        ("description", STR, True), ("module", STR, False), ("created_at", TS, False),
    ),
    max_length={"name": 100, "slug": 80, "description": 255, "module": 80},
)

USER_ROLES = TableSpec(
    "user_roles",
    _schema(
        ("user_id", LONG, False), ("role_id", LONG, False),
        ("assigned_by_user_id", LONG, True), ("assigned_at", TS, False),
    ),
    key=("user_id", "role_id"),
)

ROLE_PERMISSIONS = TableSpec(
    "role_permissions",
    _schema(("role_id", LONG, False), ("permission_id", LONG, False)),
    key=("role_id", "permission_id"),
)

CATEGORIES = TableSpec(
    "categories",
    _schema(
        ("id", LONG, False), ("name", STR, False), ("slug", STR, False),
        ("description", STR, True), ("sort_order", INT, False),
    ),
    max_length={"name": 100, "slug": 100, "description": 255},
)

LISTINGS = TableSpec(
    "listings",
    _schema(
        ("id", LONG, False), ("user_id", LONG, False), ("category_id", LONG, False),
        ("title", STR, False), ("description", STR, False), ("price", MONEY, False),
        ("stock_quantity", INT, False), ("item_condition", STR, False),
        ("image_url", STR, False), ("delivery_available", BOOL, False),
        ("pickup_available", BOOL, False), ("pickup_township", STR, True),
        ("status", STR, False), ("created_at", TS, False), ("updated_at", TS, False),
    ),
    domains={"item_condition": CONDITION, "status": LISTING_STATUS},
    max_length={"title": 150, "image_url": 255, "pickup_township": 120},
    money=("price",),
)

SELLER_VERIFICATIONS = TableSpec(
    "seller_verifications",
    _schema(
        ("id", LONG, False), ("user_id", LONG, False), ("document_type", STR, False),
        ("document_number", STR, True), ("status", STR, False),
        ("reviewer_notes", STR, True), ("submitted_at", TS, False), ("verified_at", TS, True),
    ),
    domains={"document_type": DOCUMENT, "status": REVIEW},
    max_length={"document_number": 60, "reviewer_notes": 255},
)

SHOP_ORDERS = TableSpec(
    "shop_orders",
    _schema(
        ("id", LONG, False), ("buyer_id", LONG, False), ("order_reference", STR, True),
        ("subtotal", MONEY, False), ("delivery_fee", MONEY, False),
        ("service_fee", MONEY, False), ("total_amount", MONEY, False),
        ("delivery_method", STR, False), ("delivery_address", STR, True),
        ("buyer_note", STR, True), ("payment_method", STR, False),
        ("payment_status", STR, False), ("order_status", STR, False),
        ("created_at", TS, False), ("updated_at", TS, False),
    ),
    domains={"delivery_method": DELIVERY, "payment_method": PAYMENT_METHOD,
             "payment_status": PAYMENT_STATUS, "order_status": ORDER_STATUS},
    max_length={"order_reference": 30, "buyer_note": 255},
    money=("subtotal", "delivery_fee", "service_fee", "total_amount"),
)

ORDER_ITEMS = TableSpec(
    "order_items",
    _schema(
        ("id", LONG, False), ("order_id", LONG, False), ("listing_id", LONG, True),
        ("seller_id", LONG, False), ("quantity", INT, False), ("unit_price", MONEY, False),
        ("item_title", STR, False), ("item_image_url", STR, True), ("seller_name", STR, True),
    ),
    max_length={"item_title": 150, "item_image_url": 255, "seller_name": 120},
    money=("unit_price",),
)

SELLER_PROFILES = TableSpec(
    "seller_profiles",
    _schema(
        ("user_id", LONG, False), ("display_name", STR, True), ("short_bio", STR, True),
        ("collection_area", STR, True), ("preferred_payout_method", STR, False),
        ("payout_reference", STR, True), ("rating_average", T.DecimalType(3, 2), False),
        ("rating_count", INT, False), ("completed_sales_count", INT, False),
        ("response_time_hours", INT, False), ("created_at", TS, False), ("updated_at", TS, False),
    ),
    key=("user_id",),
    domains={"preferred_payout_method": PAYOUT},
    max_length={"display_name": 120, "short_bio": 255, "collection_area": 120, "payout_reference": 120},
)

PAYMENTS = TableSpec(
    "payments",
    _schema(
        ("id", LONG, False), ("order_id", LONG, False), ("amount", MONEY, False),
        ("payment_method", STR, False), ("gateway_name", STR, True),
        ("transaction_reference", STR, True), ("status", STR, False), ("paid_at", TS, True),
        ("created_at", TS, False),
    ),
    domains={"payment_method": PAYMENT_METHOD, "status": PAYMENT_STATUS},
    max_length={"gateway_name": 80, "transaction_reference": 80},
    money=("amount",),
)

ORDER_STATUS_HISTORY = TableSpec(
    "order_status_history",
    _schema(
        ("id", LONG, False), ("order_id", LONG, False), ("status", STR, False),
        ("note", STR, True), ("changed_by_user_id", LONG, True), ("created_at", TS, False),
    ),
    domains={"status": ORDER_STATUS},
    max_length={"note": 255},
)

LOGIN_ATTEMPTS = TableSpec(
    "login_attempts",
    _schema(
        ("email", STR, False), ("ip_address", STR, False), ("failed_attempts", INT, False),
        ("last_attempt_at", TS, False), ("locked_until", TS, True), ("created_at", TS, False),
        ("updated_at", TS, False),
    ),
    key=("email", "ip_address"),
    max_length={"email": 120, "ip_address": 45},
)

WEB_EVENTS = TableSpec(
    "web_events",
    _schema(
        ("event_id", LONG, False), ("ts", TS, True), ("received_at", TS, False),
        ("event_type", STR, False), ("cart_id", LONG, True), ("listing_id", LONG, True),
        ("quantity", INT, True), ("email", STR, True), ("ip_address", STR, False),
        ("has_password", BOOL, True), ("credentials_ok", BOOL, True),
    ),
    key=("event_id",),
)

FORM_POSTS = TableSpec(
    "form_posts",
    _schema(
        ("request_id", LONG, False), ("ts", TS, False), ("kind", STR, False),
        ("actor_id", LONG, True), ("user_id", LONG, True), ("listing_id", LONG, True),
        ("verification_id", LONG, True), ("cart_id", LONG, True),
        ("full_name", STR, True), ("email", STR, True), ("phone", STR, True),
        ("township", STR, True), ("language_pref", STR, True), ("password", STR, True),
        ("password_hash", STR, True), ("verification_status", STR, True),
        ("account_status", STR, True), ("title", STR, True), ("category_id", STR, True),
        ("price", STR, True), ("stock_quantity", STR, True), ("item_condition", STR, True),
        ("image_url", STR, True), ("current_image_url", STR, True),
        ("description", STR, True), ("status", STR, True), ("reviewer_notes", STR, True),
        ("delivery_method", STR, True), ("delivery_address", STR, True),
        ("payment_method", STR, True), ("permission", STR, True),
        ("roles", T.ArrayType(STR, True), True),
    ),
    key=("request_id",),
)

# Tables with column rules, in dependency order (parents first).
MARKETPLACE = (USERS, ROLES, PERMISSIONS, ROLE_PERMISSIONS, USER_ROLES, CATEGORIES,
               LISTINGS, SELLER_VERIFICATIONS, SHOP_ORDERS, ORDER_ITEMS)
# Tables that only the jobs write.
WRITTEN = (PAYMENTS, ORDER_STATUS_HISTORY, LOGIN_ATTEMPTS)
# Raw logs read as they are.
LOGS = (WEB_EVENTS, FORM_POSTS)
ALL = {spec.name: spec for spec in (*MARKETPLACE, SELLER_PROFILES, *WRITTEN, *LOGS)}

# Foreign keys: (child table, child column, parent table).
FOREIGN_KEYS = (
    ("user_roles", "user_id", "users"),
    ("user_roles", "assigned_by_user_id", "users"),
    ("listings", "user_id", "users"),
    ("seller_verifications", "user_id", "users"),
    ("shop_orders", "buyer_id", "users"),
    ("order_items", "seller_id", "users"),
    ("user_roles", "role_id", "roles"),
    ("role_permissions", "role_id", "roles"),
    ("role_permissions", "permission_id", "permissions"),
    ("listings", "category_id", "categories"),
    ("order_items", "order_id", "shop_orders"),
    ("order_items", "listing_id", "listings"),
)

# Unique keys besides the id: (table, key name, columns).
UNIQUE_KEYS = (
    ("users", "email", ("email",)),
    ("roles", "slug", ("slug",)),
    ("permissions", "slug", ("slug",)),
    ("categories", "slug", ("slug",)),
    ("user_roles", "user_id,role_id", ("user_id", "role_id")),
    ("role_permissions", "role_id,permission_id", ("role_id", "permission_id")),
    ("seller_verifications", "user_id,document_type", ("user_id", "document_type")),
    ("shop_orders", "order_reference", ("order_reference",)),
)

# Column defaults applied when an insert omits a column (non-null timestamps
# without a default take the time of the change).
DEFAULTS = {
    "users": {"language_pref": "English", "verification_status": "pending", "account_status": "active"},
    "roles": {"admin_area_access": False, "sort_order": 0},
    "permissions": {"module": "general"},
    "categories": {"sort_order": 0},
    "listings": {"stock_quantity": 1, "item_condition": "used", "delivery_available": True,
                 "pickup_available": True, "status": "active"},
    "seller_verifications": {"status": "pending"},
    "shop_orders": {"delivery_fee": "0.00", "service_fee": "0.00", "payment_status": "pending",
                    "order_status": "processing"},
    "seller_profiles": {"preferred_payout_method": "bank_transfer", "rating_average": "0.00",
                        "rating_count": 0, "completed_sales_count": 0, "response_time_hours": 24},
    "payments": {"status": "pending"},
    "login_attempts": {"failed_attempts": 0},
}
