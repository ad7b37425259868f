"""Batch table changes from form posts: accounts, roles, listings, reviews.

Each job takes the tables as they were before the batch and the batch of
posts, judges every post against the before-tables, orders the posts by
(ts, request_id) (the first valid insert and the last valid update win) and
returns the new tables plus one result row per post. Nothing is written in
place: callers publish the returned frames together.

"First" and "last" per key are aggregates of ``struct(ts, request_id)``
(partial aggregation per task), never a sort of a whole key group. New ids
follow request order after the table's largest id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import text
from marketlens.functions.ids import next_ids
from marketlens.operators import access
from marketlens.operators import requests as rq
from marketlens.sources import schemas
from marketlens.sources.sinks import checkpointed
from marketlens.sources.tables import Tables

NO_ADMIN = "Your account does not have admin access."
NO_PERMISSION = "You do not have permission to perform that action."
USER_NOT_FOUND = "User not found."
CANNOT_MANAGE = "You are not allowed to manage that user."
LISTING_NOT_FOUND = "Listing not found."
LISTING_SAVE_FAILED = "We could not save your listing right now. Please try again."
BAD_MODERATION = "Invalid listing moderation request."
BAD_REVIEW = "Invalid verification review request."
BAD_USER = "Invalid user selection."
DELETE_SELF = "You cannot delete your own admin account."
CANNOT_DELETE = "You are not allowed to delete that user."
HAS_SALES = ("This user could not be deleted because the account is linked to marketplace "
             "records. Suspend the account instead.")
ALL_UNKNOWN_ROLES = "None of the selected roles exist."

EMPTY_ERRORS = "array<string>"


def _order() -> Column:
    return F.struct("ts", "request_id")


def first_per(df: DataFrame, key: list[str]) -> DataFrame:
    """Rows of ``df`` that come first for their key by (ts, request_id)."""
    firsts = df.groupBy(*key).agg(F.min(_order()).alias("_o")).select(
        F.col("_o.request_id").alias("request_id")
    )
    return df.join(firsts, "request_id", "left_semi")


def last_per(df: DataFrame, key: list[str]) -> DataFrame:
    """Rows of ``df`` that come last for their key by (ts, request_id)."""
    lasts = df.groupBy(*key).agg(F.max(_order()).alias("_o")).select(
        F.col("_o.request_id").alias("request_id")
    )
    return df.join(lasts, "request_id", "left_semi")


def _max_id(df: DataFrame, col: str = "id") -> DataFrame:
    return df.agg(F.coalesce(F.max(col), F.lit(0)).alias("_base"))


def _with_new_ids(df: DataFrame, table: DataFrame, name: str) -> DataFrame:
    """``name`` = largest id of ``table`` + rank by (ts, request_id)."""
    based = df.crossJoin(F.broadcast(_max_id(table)))
    return next_ids(based, ["ts", "request_id"], F.col("_base"), name).drop("_base")


def _role_id(roles: DataFrame, slug: str) -> DataFrame:
    return roles.filter(F.col("slug") == slug).select(F.col("id").alias("role_id"))


def seller_profile_rows(people: DataFrame) -> DataFrame:
    """New seller profiles from (user_id, full_name, township) with the defaults."""
    return people.select(
        "user_id",
        F.col("full_name").alias("display_name"),
        F.col("township").alias("collection_area"),
        F.lit("bank_transfer").alias("preferred_payout_method"),
        F.lit("0.00").cast("decimal(3,2)").alias("rating_average"),
        F.lit(0).alias("rating_count"),
        F.lit(0).alias("completed_sales_count"),
        F.lit(24).alias("response_time_hours"),
    )


def ensure_seller_profiles(t: Tables, existing: DataFrame | None = None) -> DataFrame:
    """Profiles to append for users holding the seller role who have none yet."""
    sellers = access.holdings(t).filter(F.col("slug") == "seller").select("user_id").distinct()
    people = t.users.select(F.col("id").alias("user_id"), "full_name", "township") \
        .join(sellers, "user_id", "left_semi")
    if existing is not None:
        people = people.join(existing.select("user_id"), "user_id", "left_anti")
    return seller_profile_rows(people)


def register_users(t: Tables) -> dict[str, DataFrame]:
    """Sign-ups: valid posts become pending, active users with profile and roles."""
    v = checkpointed(rq.validate_registrations(t.form_posts, t.users).drop("user_id"))
    valid = v.filter("valid")
    accepted = first_per(valid, ["email"])
    accepted = checkpointed(_with_new_ids(accepted, t.users, "user_id"))
    ids = accepted.select("request_id", "user_id")
    result = v.join(ids, "request_id", "left").select(
        "request_id",
        F.when(F.col("user_id").isNotNull(), F.lit("created")).otherwise(F.lit("rejected")).alias("outcome"),
        "user_id",
        F.when(F.col("user_id").isNotNull(), F.array().cast(EMPTY_ERRORS))
        .when(F.col("valid"), F.array(F.lit(rq.EMAIL_TAKEN)))
        .otherwise(F.col("errors")).alias("errors"),
    )
    new_users = accepted.select(
        F.col("user_id").alias("id"), "full_name", "email", "phone", "township", "language_pref",
        "password_hash", F.lit("pending").alias("verification_status"),
        F.lit("active").alias("account_status"), F.col("ts").alias("created_at"),
        F.col("ts").alias("updated_at"),
    )
    roles = _role_id(t.roles, "buyer").unionByName(_role_id(t.roles, "seller"))
    new_roles = accepted.select("user_id", "ts").crossJoin(F.broadcast(roles)).select(
        "user_id", "role_id", F.col("user_id").alias("assigned_by_user_id"),
        F.col("ts").alias("assigned_at"),
    )
    return {
        "result": result,
        "users": t.users.unionByName(new_users),
        "new_users": new_users,
        "seller_profiles": seller_profile_rows(accepted.select("user_id", "full_name", "township")),
        "user_roles": t.user_roles.unionByName(new_roles),
        "rejects": result.filter(F.col("outcome") == "rejected").select("request_id", "errors"),
    }


def _replace_roles(user_roles: DataFrame, winners: DataFrame) -> DataFrame:
    """Users in ``winners`` (user_id, role_ids, actor_id, ts) hold exactly those roles."""
    new_rows = winners.select(
        "user_id", F.explode("role_ids").alias("role_id"),
        F.col("actor_id").alias("assigned_by_user_id"), F.col("ts").alias("assigned_at"),
    )
    kept = user_roles.join(winners.select("user_id"), "user_id", "left_anti")
    return kept.unionByName(new_rows)


def sync_user_roles(t: Tables) -> dict[str, DataFrame]:
    """Replace users' roles from role-change posts; the last accepted post per user wins."""
    req = rq.of_kind(t.form_posts, "role_sync").withColumn("role_list", rq.clean_roles("roles"))
    req = req.withColumn(
        "role_list",
        F.when(F.coalesce(F.size("role_list"), F.lit(0)) == 0, F.array(F.lit("buyer")))
        .otherwise(F.col("role_list")),
    )
    req = rq.resolve_roles(req, t.roles)
    known = t.users.select(F.col("id").alias("user_id")).withColumn("_known", F.lit(True))
    req = req.join(known, "user_id", "left").withColumn(
        "error",
        F.when(F.col("_known").isNull(), F.lit(USER_NOT_FOUND))
        .when(F.size("role_ids") == 0, F.lit(ALL_UNKNOWN_ROLES)),
    )
    accepted = req.filter(F.col("error").isNull())
    winners = last_per(accepted, ["user_id"])
    return {
        "user_roles": _replace_roles(t.user_roles, winners),
        "rejects": req.filter(F.col("error").isNotNull()).select("request_id", "user_id", "error"),
    }


def _guard(errors: Column, *checks: tuple[Column, str]) -> Column:
    """The first failing check's message as a one-element array, else ``errors``."""
    out = errors
    for cond, msg in reversed(checks):
        out = F.when(cond, F.array(F.lit(msg))).otherwise(out)
    return out


def save_users(t: Tables, existing_profiles: DataFrame | None = None,
               one_per_email: bool = False) -> dict[str, DataFrame]:
    """Staff create or edit users; roles replaced, old hash kept on a blank password.

    Sellers get a profile unless ``existing_profiles`` (user_id) has one. With
    ``one_per_email`` only the first valid creation for an email, ignoring
    case, is accepted, so that the new users can be stored together.
    """
    v = rq.validate_user_edits(t)
    existing = t.users.select(F.col("id").alias("user_id")).withColumn("_exists", F.lit(True))
    v = v.join(existing, "user_id", "left")
    perms = F.coalesce(F.col("actor_permissions"), F.array().cast(EMPTY_ERRORS))
    slugs = F.coalesce(F.col("actor_role_slugs"), F.array().cast(EMPTY_ERRORS))
    needed = F.when(F.col("editing"), F.lit("users.edit")).otherwise(F.lit("users.create"))
    errors = _guard(
        F.col("errors"),
        (~F.coalesce(F.col("actor_is_admin"), F.lit(False)), NO_ADMIN),
        (~F.array_contains(perms, needed), NO_PERMISSION),
        (F.col("editing") & F.col("_exists").isNull(), USER_NOT_FOUND),
        (F.col("editing") & ~access.manages_roles(slugs, perms, F.col("current_slugs")), CANNOT_MANAGE),
    )
    v = checkpointed(v.withColumn("errors", errors).withColumn("ok", F.size("errors") == 0))
    if one_per_email:
        creating = F.col("ok") & ~F.col("editing")
        first = first_per(v.filter(creating).withColumn("_email", F.lower("email")), ["_email"])
        v = v.join(first.select("request_id", F.lit(True).alias("_first")), "request_id", "left")
        taken = creating & F.col("_first").isNull()
        v = checkpointed(v.withColumns({
            "errors": F.when(taken, F.array(F.lit(rq.EMAIL_TAKEN))).otherwise(F.col("errors")), "ok": F.col("ok") & ~taken,
        }))
    creates = checkpointed(_with_new_ids(v.filter(F.col("ok") & ~F.col("editing")), t.users, "new_id"))
    updates = last_per(v.filter(F.col("ok") & F.col("editing")), ["user_id"])
    result = v.join(creates.select("request_id", "new_id"), "request_id", "left").select(
        "request_id",
        F.when(~F.col("ok"), F.lit("rejected")).when(F.col("editing"), F.lit("updated"))
        .otherwise(F.lit("created")).alias("outcome"),
        F.coalesce("new_id", "user_id").alias("user_id"),
        "errors",
    )
    form = ("full_name", "email", "phone", "township", "language_pref",
            "verification_status", "account_status")
    upd = updates.select(
        F.col("user_id").alias("id"), *[F.col(c).alias("_n_" + c) for c in form],
        F.col("password").alias("_pw"), F.col("password_hash").alias("_n_hash"),
        F.col("ts").alias("_ts"),
    )
    users = t.users.join(upd, "id", "left")
    changed = F.col("_ts").isNotNull()
    blank_pw = F.coalesce(F.col("_pw"), F.lit("")) == ""
    users = users.select(
        "id",
        *[F.when(changed, F.col("_n_" + c)).otherwise(F.col(c)).alias(c) for c in form[:5]],
        F.when(changed & ~blank_pw, F.col("_n_hash")).otherwise(F.col("password_hash")).alias("password_hash"),
        *[F.when(changed, F.col("_n_" + c)).otherwise(F.col(c)).alias(c) for c in form[5:]],
        "created_at",
        F.when(changed, F.col("_ts")).otherwise(F.col("updated_at")).alias("updated_at"),
    )
    new_users = creates.select(
        F.col("new_id").alias("id"), "full_name", "email", "phone", "township", "language_pref",
        "password_hash", "verification_status", "account_status",
        F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"),
    )
    saved = creates.select(F.col("new_id").alias("user_id"), "role_ids", "role_slugs", "actor_id", "ts",
                           "full_name", "township") \
        .unionByName(updates.select("user_id", "role_ids", "role_slugs", "actor_id", "ts",
                                    "full_name", "township"))
    sellers = saved.filter(F.array_contains("role_slugs", "seller")).select("user_id", "full_name", "township")
    if existing_profiles is not None:
        sellers = sellers.join(existing_profiles.select("user_id"), "user_id", "left_anti")
    profiles = seller_profile_rows(sellers)
    return {
        "result": result,
        "users": users.unionByName(new_users),
        "user_roles": _replace_roles(t.user_roles, saved),
        "seller_profiles": profiles,
        "rejects": result.filter(F.col("outcome") == "rejected").select("request_id", "errors"),
    }


def save_listings(t: Tables) -> dict[str, DataFrame]:
    """Sellers create listings or update eight fields of their own."""
    v = rq.validate_listings(t.form_posts)
    own = t.listings.select(F.col("id").alias("listing_id"), F.col("user_id").alias("actor_id")) \
        .withColumn("_owned", F.lit(True))
    cats = t.categories.select(F.col("id").alias("category_n")).withColumn("_cat", F.lit(True))
    v = v.join(own, ["listing_id", "actor_id"], "left").join(cats, "category_n", "left")
    v = v.withColumns({
        "item_condition": F.coalesce("item_condition", F.lit("used")),
        "status": F.coalesce("status", F.lit("active")),
    })
    db_fail = (
        F.col("_cat").isNull()
        | ~F.coalesce(F.col("item_condition").isin(*schemas.CONDITION), F.lit(False))
        | ~F.coalesce(F.col("status").isin(*schemas.LISTING_STATUS), F.lit(False))
    )
    errors = (
        F.when(F.col("listing_id").isNotNull() & F.col("_owned").isNull(), F.array(F.lit(LISTING_NOT_FOUND)))
        .when(F.size("errors") > 0, F.col("errors"))
        .when(db_fail, F.array(F.lit(LISTING_SAVE_FAILED)))
        .otherwise(F.array().cast(EMPTY_ERRORS))
    )
    v = checkpointed(v.withColumn("errors", errors).withColumn("ok", F.size("errors") == 0))
    editing = F.col("listing_id").isNotNull()
    creates = checkpointed(_with_new_ids(v.filter(F.col("ok") & ~editing), t.listings, "new_id"))
    updates = last_per(v.filter(F.col("ok") & editing), ["listing_id"])
    result = v.join(creates.select("request_id", "new_id"), "request_id", "left").select(
        "request_id",
        F.when(~F.col("ok"), F.lit("rejected")).when(editing, F.lit("updated"))
        .otherwise(F.lit("created")).alias("outcome"),
        F.coalesce("new_id", "listing_id").alias("listing_id"),
        "errors",
    )
    fields = {"category_id": "category_n", "title": "title", "description": "description",
              "price": "price_n", "stock_quantity": "stock_n", "item_condition": "item_condition",
              "image_url": "image_final", "status": "status"}
    upd = updates.select(
        F.col("listing_id").alias("id"), *[F.col(src).alias("_n_" + dst) for dst, src in fields.items()],
        F.col("ts").alias("_ts"),
    )
    changed = F.col("_ts").isNotNull()
    listings = t.listings.join(upd, "id", "left").select(*[
        (F.when(changed, F.col("_n_" + c)).otherwise(F.col(c)).alias(c) if c in fields
         else F.when(changed, F.col("_ts")).otherwise(F.col(c)).alias(c) if c == "updated_at"
         else F.col(c))
        for c in schemas.LISTINGS.columns
    ])
    new_listings = creates.select(
        F.col("new_id").alias("id"), F.col("actor_id").alias("user_id"),
        F.col("category_n").alias("category_id"), "title", "description",
        F.col("price_n").alias("price"), F.col("stock_n").alias("stock_quantity"),
        "item_condition", F.col("image_final").alias("image_url"),
        F.lit(True).alias("delivery_available"), F.lit(True).alias("pickup_available"),
        F.lit(None).cast("string").alias("pickup_township"), "status",
        F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"),
    )
    return {
        "result": result,
        "listings": listings.unionByName(new_listings),
        "rejects": result.filter(F.col("outcome") == "rejected").select("request_id", "errors"),
    }


def _staff_request_error(perms_col: str, permission: str, invalid: Column, invalid_msg: str) -> Column:
    perms = F.coalesce(F.col(perms_col), F.array().cast(EMPTY_ERRORS))
    return (
        F.when(~F.array_contains(perms, "admin.access"), F.lit(NO_ADMIN))
        .when(~F.array_contains(perms, permission), F.lit(NO_PERMISSION))
        .when(invalid, F.lit(invalid_msg))
    )


def moderate_listings(t: Tables) -> dict[str, DataFrame]:
    """Staff set listing status; the last accepted post per listing wins."""
    req = rq.of_kind(t.form_posts, "moderate").withColumn("status", text.clean("status"))
    req = req.join(access.actor_profiles(t), "actor_id", "left")
    invalid = (
        ~F.coalesce(F.col("status").isin(*schemas.LISTING_STATUS), F.lit(False))
        | F.col("listing_id").isNull() | (F.col("listing_id") <= 0)
    )
    req = req.withColumn(
        "error", _staff_request_error("actor_permissions", "listings.moderate", invalid, BAD_MODERATION)
    )
    winners = last_per(req.filter(F.col("error").isNull()), ["listing_id"]).select(
        F.col("listing_id").alias("id"), F.col("status").alias("_status"), F.col("ts").alias("_ts")
    )
    listings = t.listings.join(winners, "id", "left").withColumns({
        "status": F.coalesce("_status", "status"),
        "updated_at": F.coalesce("_ts", "updated_at"),
    }).drop("_status", "_ts")
    return {
        "listings": listings,
        "rejects": req.filter(F.col("error").isNotNull()).select("request_id", "listing_id", "error"),
    }


def review_verifications(t: Tables) -> dict[str, DataFrame]:
    """Staff approve, reject or reset verification submissions with notes."""
    req = rq.of_kind(t.form_posts, "review").withColumns({
        "status": text.clean("status"),
        "reviewer_notes": text.blank_to_null("reviewer_notes"),
    })
    req = req.join(access.actor_profiles(t), "actor_id", "left")
    invalid = (
        ~F.coalesce(F.col("status").isin(*schemas.REVIEW), F.lit(False))
        | F.col("verification_id").isNull() | (F.col("verification_id") <= 0)
    )
    req = req.withColumn(
        "error", _staff_request_error("actor_permissions", "verifications.review", invalid, BAD_REVIEW)
    )
    winners = last_per(req.filter(F.col("error").isNull()), ["verification_id"]).select(
        F.col("verification_id").alias("id"), F.col("status").alias("_status"),
        F.col("reviewer_notes").alias("_notes"), F.col("ts").alias("_ts"),
    )
    changed = F.col("_ts").isNotNull()
    sv = t.seller_verifications.join(winners, "id", "left").select(
        "id", "user_id", "document_type", "document_number",
        F.when(changed, F.col("_status")).otherwise(F.col("status")).alias("status"),
        F.when(changed, F.col("_notes")).otherwise(F.col("reviewer_notes")).alias("reviewer_notes"),
        "submitted_at",
        F.when(changed, F.when(F.col("_status").isin("approved", "rejected"), F.col("_ts")))
        .otherwise(F.col("verified_at")).alias("verified_at"),
    )
    return {
        "seller_verifications": sv,
        "rejects": req.filter(F.col("error").isNotNull()).select("request_id", "verification_id", "error"),
    }


def delete_users(t: Tables) -> dict[str, DataFrame]:
    """Staff delete users unless refused, cascading to owned rows.

    Checks run against the tables before the batch; within the batch only
    the first deletion of a user counts, and later requests for that user
    find no user.
    """
    req = rq.of_kind(t.form_posts, "delete_user").join(access.actor_profiles(t), "actor_id", "left")
    prof = access.access_profiles(t).select(F.col("user_id"), F.col("role_slugs").alias("u_slugs"))
    sellers = t.order_items.select(F.col("seller_id").alias("user_id")).distinct() \
        .withColumn("_sold", F.lit(True))
    req = req.join(prof.withColumn("_exists", F.lit(True)), "user_id", "left").join(sellers, "user_id", "left")
    perms = F.coalesce(F.col("actor_permissions"), F.array().cast(EMPTY_ERRORS))
    slugs = F.coalesce(F.col("actor_role_slugs"), F.array().cast(EMPTY_ERRORS))
    before_lookup = (
        F.when(~F.array_contains(perms, "admin.access"), F.lit(NO_ADMIN))
        .when(~F.array_contains(perms, "users.delete"), F.lit(NO_PERMISSION))
        .when(F.col("user_id").isNull() | (F.col("user_id") <= 0), F.lit(BAD_USER))
        .when(F.col("user_id") == F.col("actor_id"), F.lit(DELETE_SELF))
        .when(F.col("_exists").isNull(), F.lit(USER_NOT_FOUND))
    )
    after_lookup = (
        F.when(~access.manages_roles(slugs, perms, F.col("u_slugs")), F.lit(CANNOT_DELETE))
        .when(F.col("_sold").isNotNull(), F.lit(HAS_SALES))
    )
    req = req.withColumns({"_pre": before_lookup, "_post": after_lookup})
    passing = req.filter(F.col("_pre").isNull() & F.col("_post").isNull())
    first_delete = passing.groupBy("user_id").agg(F.min(_order()).alias("_first"))
    req = req.join(first_delete, "user_id", "left")
    deleted_earlier = F.col("_first").isNotNull() & (_order() > F.col("_first"))
    error = F.coalesce(
        F.col("_pre"), F.when(deleted_earlier, F.lit(USER_NOT_FOUND)), F.col("_post")
    )
    result = checkpointed(req.select(
        "request_id", "user_id",
        F.when(error.isNull(), F.lit("deleted")).otherwise(F.lit("refused")).alias("outcome"),
        error.alias("error"),
    ))
    gone = result.filter(F.col("outcome") == "deleted").select(F.col("user_id").alias("_uid")).distinct()
    gone_ids = gone.select(F.col("_uid").alias("id"))
    users = t.users.join(gone_ids, "id", "left_anti")
    user_roles = t.user_roles.join(gone.withColumnRenamed("_uid", "user_id"), "user_id", "left_anti") \
        .join(gone.withColumn("_null", F.lit(True)), F.col("assigned_by_user_id") == F.col("_uid"), "left") \
        .withColumn("assigned_by_user_id",
                    F.when(F.col("_null").isNull(), F.col("assigned_by_user_id"))) \
        .drop("_uid", "_null")
    verifications = t.seller_verifications.join(gone.withColumnRenamed("_uid", "user_id"), "user_id", "left_anti")
    removed_listings = t.listings.join(gone.withColumnRenamed("_uid", "user_id"), "user_id", "left_semi") \
        .select(F.col("id").alias("listing_id")).withColumn("_removed", F.lit(True))
    listings = t.listings.join(gone.withColumnRenamed("_uid", "user_id"), "user_id", "left_anti")
    removed_orders = t.shop_orders.join(gone.withColumnRenamed("_uid", "buyer_id"), "buyer_id", "left_semi") \
        .select(F.col("id").alias("order_id"))
    orders = t.shop_orders.join(gone.withColumnRenamed("_uid", "buyer_id"), "buyer_id", "left_anti")
    items = t.order_items.join(removed_orders, "order_id", "left_anti") \
        .join(removed_listings, "listing_id", "left") \
        .withColumn("listing_id", F.when(F.col("_removed").isNull(), F.col("listing_id"))) \
        .drop("_removed").select(*schemas.ORDER_ITEMS.columns)
    return {
        "result": result,
        "users": users,
        "user_roles": user_roles.select(*schemas.USER_ROLES.columns),
        "seller_verifications": verifications,
        "listings": listings,
        "shop_orders": orders,
        "order_items": items,
        "rejects": result.filter(F.col("outcome") == "refused"),
    }
