"""Roles, permissions and who may do what.

Access is two hops, user -> role -> permission, with no inheritance. The
roles, permissions and grant tables are small and fixed, so every join to
them is left to Spark's size-based broadcast; the user side is only ever
grouped by user, and each user holds a handful of roles, so no group is
large.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import text
from marketlens.sources.tables import Tables, only

ROLE_ORDER = ("admin_area_access", "sort_order", "name", "id")


def role_catalog(t: Tables, admin_only: bool | None = None) -> DataFrame:
    """All roles, staff roles only (True) or marketplace roles only (False), in display order."""
    roles = t.roles
    if admin_only is not None:
        roles = roles.filter(F.col("admin_area_access") == F.lit(bool(admin_only)))
    return roles.select(
        "id", "name", "slug", "description", "admin_area_access", "sort_order"
    ).orderBy(*ROLE_ORDER)


def holdings(t: Tables) -> DataFrame:
    """Distinct (user_id, role_id) holdings of existing roles, with role columns."""
    roles = t.roles.select(
        F.col("id").alias("role_id"), "name", "slug", "admin_area_access", "sort_order"
    )
    return t.user_roles.select("user_id", "role_id").distinct().join(roles, "role_id")


def user_role_rows(t: Tables, user_ids: Iterable[int] | None = None) -> DataFrame:
    """One row per holding of an existing role, in role catalogue order per user; all users or some."""
    roles = t.roles.select(
        F.col("id").alias("role_id"), "name", "slug", "admin_area_access", "sort_order"
    )
    return (
        only(t.user_roles, "user_id", user_ids).dropDuplicates(["user_id", "role_id"])
        .join(roles, "role_id")
        .select("user_id", "role_id", "name", "slug", "admin_area_access", "sort_order",
                "assigned_by_user_id", "assigned_at")
        .orderBy("user_id", "admin_area_access", "sort_order", "name", "role_id")
    )


def _role_grants(t: Tables) -> DataFrame:
    """Per role id: the slugs of its existing permissions (a tiny table)."""
    perms = t.permissions.select(F.col("id").alias("permission_id"), F.col("slug").alias("pslug"))
    return (
        t.role_permissions.join(perms, "permission_id")
        .groupBy("role_id")
        .agg(F.collect_set("pslug").alias("grants"))
    )


def effective_permissions(t: Tables, user_ids: Iterable[int] | None = None) -> DataFrame:
    """Distinct (user_id, permission slug) over the roles each user holds; all users or some.

    Counts user_roles rows for any user id, existing or not, and grants of
    any role id listed in role_permissions.
    """
    perms = t.permissions.select(
        F.col("id").alias("permission_id"), F.col("slug").alias("permission_slug")
    )
    grants = t.role_permissions.join(perms, "permission_id").select("role_id", "permission_slug")
    return (
        only(t.user_roles, "user_id", user_ids).select("user_id", "role_id")
        .join(grants, "role_id")
        .select("user_id", "permission_slug")
        .distinct()
        .orderBy("user_id", "permission_slug")
    )


def user_grants(t: Tables) -> DataFrame:
    """Per user id holding at least one existing role: ordered roles and permissions."""
    role_struct = F.struct(*[F.col(c) for c in ROLE_ORDER], F.col("slug"))
    held = (
        holdings(t)
        .withColumnRenamed("role_id", "id")
        .join(_role_grants(t).withColumnRenamed("role_id", "id"), "id", "left")
    )
    agg = held.groupBy("user_id").agg(
        F.array_sort(F.collect_set(role_struct)).alias("_roles"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(
            F.coalesce(F.col("grants"), F.array().cast("array<string>"))
        )))).alias("permission_slugs"),
    )
    return agg.select(
        "user_id",
        F.transform("_roles", lambda r: r["slug"]).alias("role_slugs"),
        F.transform("_roles", lambda r: r["name"]).alias("role_names"),
        "permission_slugs",
        F.array_join(
            F.transform(F.filter("_roles", lambda r: r["admin_area_access"]), lambda r: r["name"]),
            ", ",
        ).alias("staff_label"),
    )


def access_profiles(t: Tables) -> DataFrame:
    """One access profile per user; empty arrays and an empty label when nothing is held."""
    empty = F.array().cast("array<string>")
    users = t.users.select(F.col("id").alias("user_id"), "full_name")
    prof = users.join(user_grants(t), "user_id", "left")
    return prof.select(
        "user_id",
        "full_name",
        F.coalesce("role_slugs", empty).alias("role_slugs"),
        F.coalesce("role_names", empty).alias("role_names"),
        F.coalesce("permission_slugs", empty).alias("permission_slugs"),
        F.coalesce("staff_label", F.lit("")).alias("staff_label"),
        F.coalesce(F.array_contains("permission_slugs", "admin.access"), F.lit(False)).alias("is_admin"),
        F.coalesce(F.array_contains("role_slugs", "super_admin"), F.lit(False)).alias("is_super_admin"),
    )


def actor_profiles(t: Tables) -> DataFrame:
    """Access profiles keyed by ``actor_id`` for joining onto requests."""
    return access_profiles(t).select(
        F.col("user_id").alias("actor_id"),
        F.col("role_slugs").alias("actor_role_slugs"),
        F.col("permission_slugs").alias("actor_permissions"),
        F.col("is_admin").alias("actor_is_admin"),
        F.col("is_super_admin").alias("actor_is_super_admin"),
    )


def access_decisions(t: Tables, requests: DataFrame) -> DataFrame:
    """Answer access-check requests against the actor's profile.

    An unknown or null actor is denied everything. Slugs compare exactly.
    """
    req = requests.select("request_id", "actor_id", "permission", "roles")
    joined = req.join(actor_profiles(t), "actor_id", "left")
    perms = F.col("actor_permissions")
    has_permission = F.coalesce(
        F.when(F.col("permission").isNotNull(), F.array_contains(perms, F.col("permission"))),
        F.lit(False),
    )
    has_any_role = F.coalesce(
        F.exists(
            F.coalesce(F.col("roles"), F.array().cast("array<string>")),
            lambda r: F.coalesce(F.array_contains(F.col("actor_role_slugs"), r), F.lit(False)),
        ),
        F.lit(False),
    )
    is_admin = F.coalesce(F.col("actor_is_admin"), F.lit(False))
    return joined.select(
        "request_id",
        "actor_id",
        has_permission.alias("has_permission"),
        has_any_role.alias("has_any_role"),
        is_admin.alias("is_admin"),
        F.coalesce(F.col("actor_is_super_admin"), F.lit(False)).alias("is_super_admin"),
        (is_admin & has_permission).alias("admin_allowed"),
    )


def manages_roles(actor_slugs: F.Column, actor_perms: F.Column, slugs: F.Column) -> F.Column:
    """May an actor manage a user holding ``slugs``?

    ``super_admin`` needs the actor to hold super_admin; any other slug needs
    permission roles.assign or role super_admin. No roles passes.
    """
    is_super = F.coalesce(F.array_contains(actor_slugs, F.lit("super_admin")), F.lit(False))
    can_assign = F.coalesce(F.array_contains(actor_perms, F.lit("roles.assign")), F.lit(False))
    return F.forall(
        F.coalesce(slugs, F.array().cast("array<string>")),
        lambda s: F.when(s == "super_admin", is_super).otherwise(can_assign | is_super),
    )


def manageable_users(t: Tables, actor_ids: Iterable[int] | None = None) -> DataFrame:
    """``can_edit`` and ``can_delete`` for every (staff actor, user) pair, of all actors or some.

    The rule looks at nothing but the roles of both, so it is decided once for each
    pair of role sets that occur; users then find their set's decisions.
    """
    staff = t.replace(users=only(t.users, "id", actor_ids), user_roles=only(t.user_roles, "user_id", actor_ids))
    actors = access_profiles(staff).filter("is_admin").select(
        F.col("user_id").alias("actor_id"), F.struct("role_slugs", "permission_slugs").alias("rights")
    )
    users = access_profiles(t).select("user_id", "role_slugs")
    sets = users.select("role_slugs").distinct().crossJoin(actors.select("rights").distinct())
    perms = F.col("rights.permission_slugs")
    manages = manages_roles(F.col("rights.role_slugs"), perms, F.col("role_slugs"))
    decided = sets.select(
        "role_slugs", "rights", (manages & F.array_contains(perms, "users.edit")).alias("can_edit"),
        (manages & F.array_contains(perms, "users.delete")).alias("_delete"),
    )
    return users.join(decided.join(actors, "rights"), "role_slugs").select(
        "actor_id", "user_id", "can_edit", (F.col("_delete") & (F.col("actor_id") != F.col("user_id"))).alias("can_delete")
    )


def _directory_roles(t: Tables) -> DataFrame:
    """Per user id: role names (', ') and slugs (',') ordered by sort_order, name."""
    st = F.struct("sort_order", "name", "slug", F.col("role_id").alias("rid"))
    agg = holdings(t).groupBy("user_id").agg(F.array_sort(F.collect_set(st)).alias("_r"))
    return agg.select(
        "user_id",
        F.array_join(F.array_distinct(F.transform("_r", lambda r: r["name"])), ", ").alias("role_names"),
        F.array_join(F.transform("_r", lambda r: r["slug"]), ",").alias("role_slugs"),
    )


USER_OUT = ("id", "full_name", "email", "phone", "township", "language_pref",
            "verification_status", "account_status", "created_at")


def user_directory(t: Tables, search: str = "", role: str = "", status: str = "") -> DataFrame:
    """Staff user directory, newest first; never shows password hashes.

    ``search`` matches name, email or township ignoring case and accents;
    ``status`` is the account status; ``role`` keeps holders of that slug,
    while still showing all their roles.
    """
    search = (search or "").strip(text.TRIM_CHARS)
    role = (role or "").strip(text.TRIM_CHARS)
    status = (status or "").strip(text.TRIM_CHARS)
    users = t.users.select(*USER_OUT)
    if search:
        users = users.filter(
            text.matches("full_name", search) | text.matches("email", search)
            | text.matches("township", search)
        )
    if status:
        users = users.filter(F.col("account_status") == status)
    if role:
        holders = holdings(t).filter(F.col("slug") == role).select(F.col("user_id").alias("id"))
        users = users.join(holders, "id", "left_semi")
    roles = _directory_roles(t).withColumnRenamed("user_id", "id")
    return users.join(roles, "id", "left").select(*USER_OUT, "role_names", "role_slugs").orderBy(
        F.col("created_at").desc(), F.col("id").desc()
    )


def recent_users(t: Tables, k: int = 5) -> DataFrame:
    """The k newest users with their role names; only the roles of those k are grouped."""
    order = (F.col("created_at").desc(), F.col("id").desc())
    top = t.users.select("id", "full_name", "email", "account_status", "created_at") \
        .orderBy(*order).limit(k)
    top = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    of_top = t.user_roles.join(F.broadcast(top.select(F.col("id").alias("user_id"))), "user_id", "left_semi")
    roles = _directory_roles(t.replace(user_roles=of_top)).withColumnRenamed("user_id", "id")
    return top.join(roles, "id", "left").select(
        "rank", "id", "full_name", "email", "account_status", "created_at", "role_names"
    ).orderBy("rank")


def role_matrix(t: Tables) -> DataFrame:
    """Per role: distinct holders and its permission names, in catalogue order.

    Each side is aggregated on its own before joining, so users never fan
    out against permissions.
    """
    holders = t.user_roles.groupBy("role_id").agg(
        F.count_distinct("user_id").alias("users_count")
    )
    perms = t.permissions.select(F.col("id").alias("permission_id"), "module",
                                 F.col("name").alias("pname"))
    names = (
        t.role_permissions.join(perms, "permission_id")
        .groupBy("role_id")
        .agg(F.array_sort(F.collect_set(F.struct("module", "pname"))).alias("_p"))
        .select("role_id", F.array_join(
            F.array_distinct(F.transform("_p", lambda p: p["pname"])), ", "
        ).alias("permission_names"))
    )
    roles = t.roles.select("id", "name", "slug", "description", "admin_area_access", "sort_order")
    return (
        roles.join(holders.withColumnRenamed("role_id", "id"), "id", "left")
        .join(names.withColumnRenamed("role_id", "id"), "id", "left")
        .select("id", "name", "slug", "description", "admin_area_access", "sort_order",
                F.coalesce("users_count", F.lit(0)).cast("bigint").alias("users_count"),
                "permission_names")
        .orderBy(*ROLE_ORDER)
    )


def staff_stats(t: Tables) -> DataFrame:
    """Staff role assignments by slug (assignments, not people) and their total."""
    staff = t.roles.filter("admin_area_access").select(F.col("id").alias("role_id"), "slug")
    rows = t.user_roles.select("user_id", "role_id").distinct().join(staff, "role_id")
    agg = rows.agg(
        F.count_if(F.col("slug") == "super_admin").alias("super_admins"),
        F.count_if(F.col("slug") == "admin").alias("admins"),
        F.count_if(F.col("slug") == "moderator").alias("moderators"),
    )
    return agg.select(
        F.col("super_admins").cast("bigint"), F.col("admins").cast("bigint"),
        F.col("moderators").cast("bigint"),
        (F.col("super_admins") + F.col("admins") + F.col("moderators")).cast("bigint").alias("staff_total"),
    )


def user_report(t: Tables) -> DataFrame:
    """Display-ready user report over the unfiltered directory."""
    d = user_directory(t)
    return d.select(
        "id", "full_name", "email", "township",
        F.when(F.coalesce(F.col("role_names"), F.lit("")) == "", F.lit("No roles assigned"))
        .otherwise(F.col("role_names")).alias("roles_text"),
        text.first_upper("verification_status").alias("verification_label"),
        text.first_upper("account_status").alias("account_label"),
        text.day_text("created_at").alias("joined"),
        F.filter(F.split(F.coalesce(F.col("role_slugs"), F.lit("")), ","),
                 lambda s: s != "").alias("role_slug_list"),
    )


def role_report(t: Tables) -> DataFrame:
    """Display-ready role report over the role matrix."""
    m = role_matrix(t)
    return m.select(
        "id", "name", "slug",
        F.when(F.col("admin_area_access"), F.lit("Admin portal")).otherwise(F.lit("Marketplace")).alias("area"),
        "users_count",
        F.when(F.col("permission_names").isNull(), F.array().cast("array<string>"))
        .otherwise(F.split(F.col("permission_names"), ", ")).alias("permission_list"),
        F.coalesce(F.col("description"), F.lit("No description provided.")).alias("description_text"),
    )


def lookup_users(t: Tables, keys: DataFrame, by: str = "id") -> DataFrame:
    """Resolve ``keys`` (a ``key`` column) to users by id or by email.

    Emails are trimmed and lower-cased on both sides. Every key keeps one
    row (user columns null when unknown); ``may_sign_in`` is true only for an
    existing, active account.
    """
    if by == "id":
        users = t.users.withColumn("_k", F.col("id"))
        k = F.col("key").cast("bigint")
    elif by == "email":
        users = t.users.withColumn("_k", F.lower(text.clean("email")))
        k = F.lower(text.clean(F.col("key")))
    else:
        raise ValueError("by must be 'id' or 'email'")
    found = keys.withColumn("_k", k).join(
        users.select("_k", F.col("id").alias("user_id"), "full_name", "account_status"), "_k", "left"
    )
    return found.drop("_k").withColumn(
        "may_sign_in", F.coalesce(F.col("account_status") == "active", F.lit(False))
    )
