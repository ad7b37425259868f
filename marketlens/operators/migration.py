"""The access-control migration: standard roles, permissions, staff and grants.

Every step is an anti-join plus union over the current tables, so each one
is idempotent: applied to its own output it adds and changes nothing. The
standard rows are parameters (a handful of rows), never data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.sources import schemas

AS_OF = dt.datetime(2026, 7, 2, tzinfo=dt.timezone.utc)

# Standard roles: (name, slug, admin_area_access, sort_order).
STANDARD_ROLES = (
    ("Buyer", "buyer", False, 10),
    ("Seller", "seller", False, 20),
    ("Moderator", "moderator", True, 30),
    ("Admin", "admin", True, 40),
    ("Super Admin", "super_admin", True, 50),
)

# Standard permission slugs, in catalogue order.
STANDARD_PERMISSIONS = (
    "admin.access", "admin.dashboard.view", "users.view", "users.create", "users.edit",
    "users.delete", "roles.view", "roles.assign", "listings.view", "listings.moderate",
    "orders.view", "verifications.view", "verifications.review",
)

# Standard staff accounts: (email, full_name).
STAFF_ACCOUNTS = (
    ("staff.super@example.test", "Staff Super"),
    ("staff.admin@example.test", "Staff Admin"),
    ("staff.mod@example.test", "Staff Moderator"),
)

# Staff role of each standard staff account: (email, role slug).
STAFF_ROLES = (
    ("staff.super@example.test", "super_admin"),
    ("staff.admin@example.test", "admin"),
    ("staff.mod@example.test", "moderator"),
)

# Standard grants: role slug -> permission slugs.
_MODERATOR = ("admin.access", "admin.dashboard.view", "listings.view", "listings.moderate",
              "orders.view", "verifications.view", "verifications.review")
_ADMIN = _MODERATOR + ("users.view", "users.create", "users.edit", "roles.view", "roles.assign")
GRANT_RULES = {
    "moderator": _MODERATOR,
    "admin": _ADMIN,
    "super_admin": _ADMIN + ("users.delete",),
}

MEMBER_ROLES = ("buyer", "seller")


def _params(spark: SparkSession, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(list(rows), schema)


def _with_order(spark: SparkSession, rows, schema: str) -> DataFrame:
    """Parameter rows with their 1-based position in the list."""
    return _params(spark, [(i + 1,) + tuple(r) for i, r in enumerate(rows)], "pos int, " + schema)


def _new_ids(df: DataFrame, table: DataFrame) -> DataFrame:
    """Ids after the table's largest id, in list order (parameter rows only)."""
    base = table.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_base"))
    rank = F.dense_rank().over(Window.orderBy("pos"))
    return df.crossJoin(F.broadcast(base)).withColumn("id", (F.col("_base") + rank).cast("bigint")).drop("_base")


def upsert_roles(roles: DataFrame, rows=STANDARD_ROLES, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Upsert roles by slug (ignoring case): matches keep id, slug and created_at."""
    spark = roles.sparkSession
    params = _with_order(spark, rows, "name string, slug string, admin_area_access boolean, sort_order int") \
        .withColumn("_k", F.lower("slug"))
    keyed = roles.withColumn("_k", F.lower("slug"))
    matched = keyed.join(params.select("_k", F.col("name").alias("_n"),
                                       F.col("admin_area_access").alias("_a"),
                                       F.col("sort_order").alias("_s")), "_k", "left")
    hit = F.col("_n").isNotNull()
    updated = matched.select(
        "id",
        F.when(hit, F.col("_n")).otherwise(F.col("name")).alias("name"),
        "slug",
        F.when(hit, F.lit(None).cast("string")).otherwise(F.col("description")).alias("description"),
        F.when(hit, F.col("_a")).otherwise(F.col("admin_area_access")).alias("admin_area_access"),
        F.when(hit, F.col("_s")).otherwise(F.col("sort_order")).alias("sort_order"),
        "created_at",
    )
    new = params.join(keyed.select("_k"), "_k", "left_anti")
    new = _new_ids(new, roles).select(
        "id", "name", "slug", F.lit(None).cast("string").alias("description"),
        "admin_area_access", "sort_order", F.lit(as_of).cast("timestamp").alias("created_at"),
    )
    return updated.unionByName(new)


def upsert_permissions(permissions: DataFrame, slugs=STANDARD_PERMISSIONS,
                       as_of: dt.datetime = AS_OF) -> DataFrame:
    """Upsert the standard permissions by slug; module is the slug's first word."""
    spark = permissions.sparkSession
    params = _with_order(spark, [(s,) for s in slugs], "slug string").withColumn("_k", F.lower("slug"))
    keyed = permissions.withColumn("_k", F.lower("slug"))
    hit_keys = params.select("_k", F.lit(True).alias("_hit"))
    module = F.split(F.col("slug"), r"\.").getItem(0)
    updated = keyed.join(hit_keys, "_k", "left").select(
        "id", "name", "slug", "description",
        F.when(F.col("_hit"), module).otherwise(F.col("module")).alias("module"),
        "created_at",
    )
    new = _new_ids(params.join(keyed.select("_k"), "_k", "left_anti"), permissions).select(
        "id", F.col("slug").alias("name"), "slug", F.lit(None).cast("string").alias("description"),
        module.alias("module"), F.lit(as_of).cast("timestamp").alias("created_at"),
    )
    return updated.unionByName(new)


def staff_accounts(users: DataFrame, accounts=STAFF_ACCOUNTS, as_of: dt.datetime = AS_OF):
    """(result, new user rows): each account's position in the list and its existing or newly assigned id."""
    spark = users.sparkSession
    params = _with_order(spark, accounts, "email string, full_name string").withColumn("_k", F.lower("email"))
    owners = users.select(F.lower("email").alias("_k"), F.col("id").alias("_existing")) \
        .groupBy("_k").agg(F.min("_existing").alias("_existing"))
    joined = params.join(owners, "_k", "left")
    new = _new_ids(joined.filter(F.col("_existing").isNull()), users)
    result = joined.join(new.select("pos", F.col("id").alias("_new")), "pos", "left").select(
        "pos", "email",
        F.col("_existing").isNull().alias("inserted"),
        F.coalesce("_existing", "_new").alias("user_id"),
    )
    ts = F.lit(as_of).cast("timestamp")
    rows = new.select(
        "id", "full_name", "email", F.lit("").alias("phone"), F.lit("").alias("township"),
        F.lit("English").alias("language_pref"), F.lit("").alias("password_hash"),
        F.lit("verified").alias("verification_status"), F.lit("active").alias("account_status"),
        ts.alias("created_at"), ts.alias("updated_at"),
    )
    return result, rows


def insert_missing_users(users: DataFrame, accounts=STAFF_ACCOUNTS, as_of: dt.datetime = AS_OF):
    result, rows = staff_accounts(users, accounts, as_of)
    return result, users.unionByName(rows)


def grant_permissions(roles: DataFrame, permissions: DataFrame, role_permissions: DataFrame,
                      rules=None) -> DataFrame:
    """The role_permissions table plus every ruled (role, permission) pair not yet present."""
    rules = GRANT_RULES if rules is None else rules
    spark = roles.sparkSession
    pairs = _params(spark, [(r, p) for r, ps in rules.items() for p in ps],
                    "role_slug string, permission_slug string")
    ruled = (
        pairs.join(roles.select(F.col("slug").alias("role_slug"), F.col("id").alias("role_id")), "role_slug")
        .join(permissions.select(F.col("slug").alias("permission_slug"),
                                 F.col("id").alias("permission_id")), "permission_slug")
        .select("role_id", "permission_id")
        .distinct()
    )
    existing = role_permissions.select("role_id", "permission_id").distinct()
    missing = ruled.join(existing, ["role_id", "permission_id"], "left_anti")
    return existing.unionByName(missing)


def backfill_roles(users: DataFrame, user_roles: DataFrame, roles: DataFrame,
                   slugs=MEMBER_ROLES, except_emails=tuple(e for e, _ in STAFF_ACCOUNTS),
                   as_of: dt.datetime = AS_OF) -> DataFrame:
    """Added (user, member role) rows for users lacking them, except the listed emails.

    Every user pairs with each of the (at most two) member roles; the role
    side is a fixed, tiny parameter list, broadcast to each partition.
    """
    members = roles.filter(F.col("slug").isin(*slugs)).select(F.col("id").alias("role_id"))
    people = users.filter(~F.lower("email").isin(*[e.lower() for e in except_emails])) \
        .select(F.col("id").alias("user_id"))
    wanted = people.crossJoin(F.broadcast(members))
    added = wanted.join(user_roles.select("user_id", "role_id"), ["user_id", "role_id"], "left_anti")
    return added.select(
        "user_id", "role_id", F.lit(None).cast("bigint").alias("assigned_by_user_id"),
        F.lit(as_of).cast("timestamp").alias("assigned_at"),
    ).distinct()


def assign_staff_roles(users: DataFrame, user_roles: DataFrame, roles: DataFrame,
                       pairs=STAFF_ROLES, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Added (user, staff role) rows for listed pairs the user does not hold yet."""
    spark = users.sparkSession
    params = _params(spark, pairs, "email string, slug string").withColumn("_k", F.lower("email"))
    found = (
        params.join(users.select(F.lower("email").alias("_k"), F.col("id").alias("user_id")), "_k")
        .join(roles.select("slug", F.col("id").alias("role_id")), "slug")
        .select("user_id", "role_id").distinct()
    )
    added = found.join(user_roles.select("user_id", "role_id"), ["user_id", "role_id"], "left_anti")
    return added.select(
        "user_id", "role_id", F.lit(None).cast("bigint").alias("assigned_by_user_id"),
        F.lit(as_of).cast("timestamp").alias("assigned_at"),
    )


def rbac_migration(roles: DataFrame, permissions: DataFrame, role_permissions: DataFrame,
                   users: DataFrame, user_roles: DataFrame, as_of: dt.datetime = AS_OF,
                   checkpoint=None) -> dict[str, DataFrame]:
    """All steps in order, each on the previous step's result; returns the five tables.

    ``checkpoint`` (e.g. a reliable checkpoint) is applied after each step
    to keep the plan of later steps small.
    """
    cut = checkpoint or (lambda df: df)
    roles2 = cut(upsert_roles(roles, as_of=as_of))
    perms2 = cut(upsert_permissions(permissions, as_of=as_of))
    _, users2 = insert_missing_users(users, as_of=as_of)
    users2 = cut(users2)
    rp2 = cut(grant_permissions(roles2, perms2, role_permissions))
    ur2 = user_roles.unionByName(backfill_roles(users2, user_roles, roles2, as_of=as_of))
    ur2 = cut(ur2)
    ur3 = cut(ur2.unionByName(assign_staff_roles(users2, ur2, roles2, as_of=as_of)))
    return {"roles": roles2, "permissions": perms2, "users": users2,
            "role_permissions": rp2, "user_roles": ur3}


TABLE_SCHEMAS = {name: schemas.ALL[name].schema for name in
                 ("roles", "permissions", "users", "role_permissions", "user_roles")}
