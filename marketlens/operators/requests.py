"""Raw form posts: cleaning and validation, one row per request.

Form posts arrive as typed text. ``normalize`` cleans them the way the site
does (trim, fold emails, defaults, strict number parsing, role lists) and
each validator lists every error of a request in the site's order and
wording. Validators read the tables as they were before the batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import text
from marketlens.operators import access

COMPLETE_ALL = "Please complete all fields."
BAD_EMAIL = "Please provide a valid email address."
WEAK_PASSWORD = "Password must be at least 8 characters and include uppercase, lowercase, and a number."
WEAK_RESET = ("Password resets must be at least 8 characters and include uppercase, "
              "lowercase, and a number.")
EMAIL_TAKEN = "That email address is already registered."
COMPLETE_USER = "Please complete all required user fields."
NEED_ROLE = "Please assign at least one role."
ROLE_NOT_ALLOWED = "You selected a role that your account is not allowed to assign."
KEEP_SUPER = "You cannot remove the Super Admin role from your own account."
BAD_IMAGE = "Please enter a valid image URL (must start with http:// or https://)."
COMPLETE_LISTING = "Please complete all required fields including an image URL."
LOW_STOCK = "Stock quantity must be at least 1."

# Email shape: a local part of letters, digits and !#$%&'*+/=?^_`{|}~.- with
# no leading, trailing or double dot, then '@' and two or more dot-separated
# labels of letters and digits with inner hyphens.
_LOCAL_ATOM = r"[A-Za-z0-9!#$%&'*+/=?^_`{|}~-]+"
_LABEL = r"[A-Za-z0-9](?:[A-Za-z0-9-]*[A-Za-z0-9])?"
EMAIL_PATTERN = rf"^{_LOCAL_ATOM}(?:\.{_LOCAL_ATOM})*@{_LABEL}(?:\.{_LABEL})+$"
# An absolute http(s) URL with a host and no white space.
URL_PATTERN = r"^(?i)https?://[A-Za-z0-9](?:[A-Za-z0-9._~%-]*[A-Za-z0-9])?(?::[0-9]+)?(?:[/?#]\S*)?$"
INT_PATTERN = r"^-?[0-9]+$"
PRICE_PATTERN = r"^[0-9]+(?:\.[0-9]{1,2})?$"


def of_kind(form_posts: DataFrame, *kinds: str) -> DataFrame:
    """Distinct requests of the given kinds (repeated request ids are copies)."""
    return form_posts.filter(F.col("kind").isin(*kinds)).dropDuplicates(["request_id"])


def clean_roles(c: str | Column) -> Column:
    """Role slugs trimmed, empty ones dropped, first occurrences kept in order."""
    roles = text.col(c)
    trimmed = F.transform(roles, lambda r: text.clean(r))
    return F.when(
        roles.isNotNull(),
        F.array_distinct(F.filter(trimmed, lambda r: r.isNotNull() & (r != ""))),
    )


def parse_int(c: str | Column, type_: str = "bigint") -> Column:
    v = text.clean(c)
    return F.when(v.rlike(INT_PATTERN), v.try_cast(type_))


def parse_price(c: str | Column) -> Column:
    v = text.clean(c)
    return F.when(v.rlike(PRICE_PATTERN), v.try_cast("decimal(10,2)"))


def normalize(form_posts: DataFrame) -> DataFrame:
    """Cleaned form posts, one row per request id, all other columns kept."""
    posts = form_posts.dropDuplicates(["request_id"])
    trimmed = {c: text.clean(c) for c in (
        "full_name", "phone", "township", "title", "description", "image_url",
        "delivery_address", "reviewer_notes", "status",
    )}
    return posts.withColumns({
        **trimmed,
        "email": F.lower(text.clean("email")),
        "language_pref": F.coalesce(text.clean("language_pref"), F.lit("English")),
        "category_n": parse_int("category_id", "bigint"),
        "stock_n": parse_int("stock_quantity", "int"),
        "price_n": parse_price("price"),
        "role_list": clean_roles("roles"),
    })


NORMALIZED_COLUMNS = (
    "request_id", "ts", "kind", "actor_id", "full_name", "email", "phone", "township",
    "language_pref", "title", "description", "image_url", "delivery_address",
    "reviewer_notes", "status", "category_n", "stock_n", "price_n", "role_list",
)


def _blank(c: str) -> Column:
    return F.col(c).isNull() | (F.col(c) == "")


def weak_password(c: str | Column) -> Column:
    """Under 8 UTF-8 bytes, or missing an ASCII upper-case letter, lower-case letter or digit."""
    p = F.coalesce(text.col(c), F.lit(""))
    return (F.octet_length(p) < 8) | ~p.rlike("[A-Z]") | ~p.rlike("[a-z]") | ~p.rlike("[0-9]")


def bad_email(c: str | Column) -> Column:
    return ~F.coalesce(text.col(c).rlike(EMAIL_PATTERN), F.lit(False))


def email_owners(users: DataFrame) -> DataFrame:
    """Existing users by lower-cased email."""
    return users.select(F.lower("email").alias("_owner_email"), F.col("id").alias("_owner_id"))


def with_email_owner(req: DataFrame, users: DataFrame) -> DataFrame:
    """Join the id of the existing user holding the request's email (ignoring case)."""
    owners = email_owners(users)
    return req.join(owners, (F.col("email") == F.col("_owner_email")) & (F.col("email") != ""), "left") \
        .drop("_owner_email")


def validate_registrations(form_posts: DataFrame, users: DataFrame) -> DataFrame:
    """Errors of each registration post, in the site's order."""
    req = with_email_owner(normalize(of_kind(form_posts, "register")), users)
    incomplete = _blank("full_name") | _blank("email") | _blank("phone") | _blank("township") \
        | _blank("language_pref")
    errors = F.array_compact(F.array(
        F.when(incomplete, F.lit(COMPLETE_ALL)),
        F.when(bad_email("email"), F.lit(BAD_EMAIL)),
        F.when(weak_password("password"), F.lit(WEAK_PASSWORD)),
        F.when(F.col("_owner_id").isNotNull(), F.lit(EMAIL_TAKEN)),
    ))
    return req.withColumn("errors", errors).withColumn("valid", F.size("errors") == 0)


def resolve_roles(req: DataFrame, roles: DataFrame, list_col: str = "role_list") -> DataFrame:
    """Add ``role_slugs``: the request's slugs resolved to existing roles ignoring
    case, unknown ones dropped, first occurrences kept in order; and
    ``role_ids`` in the same order.

    The roles table is small and fixed, so its (lower-cased slug -> role)
    map is built as one row and broadcast; request rows are never exploded.
    """
    by_key = roles.groupBy(F.lower("slug").alias("_k")).agg(
        F.min_by(F.struct(F.col("slug").alias("slug"), F.col("id").alias("id")), "id").alias("_v")
    )
    role_map = by_key.agg(
        F.map_from_entries(F.collect_list(F.struct("_k", "_v"))).alias("_role_map")
    )
    with_map = req.crossJoin(F.broadcast(role_map))
    resolved = F.filter(
        F.transform(F.coalesce(F.col(list_col), F.array().cast("array<string>")),
                    lambda s: F.try_element_at(F.col("_role_map"), F.lower(s))),
        lambda r: r.isNotNull(),
    )
    return with_map.withColumn("_resolved", F.array_distinct(resolved)).withColumns({
        "role_slugs": F.transform("_resolved", lambda r: r["slug"]),
        "role_ids": F.transform("_resolved", lambda r: r["id"]),
    }).drop("_role_map", "_resolved")


def current_role_slugs(t) -> DataFrame:
    """Per user id: slugs of existing roles held (unordered, distinct)."""
    return access.holdings(t).groupBy("user_id").agg(F.collect_set("slug").alias("current_slugs"))


def validate_user_edits(t, form_posts: DataFrame | None = None) -> DataFrame:
    """Errors of each staff create or edit post of a user, including role guards."""
    posts = t.form_posts if form_posts is None else form_posts
    req = normalize(of_kind(posts, "user_save")).withColumns({
        "verification_status": F.coalesce(text.clean("verification_status"), F.lit("pending")),
        "account_status": F.coalesce(text.clean("account_status"), F.lit("active")),
        "editing": F.col("user_id").isNotNull(),
    })
    req = resolve_roles(req, t.roles)
    req = req.join(access.actor_profiles(t), "actor_id", "left")
    req = req.join(current_role_slugs(t), "user_id", "left")
    actor_super = F.coalesce(F.col("actor_is_super_admin"), F.lit(False))
    req = req.withColumns({
        "role_slugs": F.filter("role_slugs", lambda s: actor_super | (s != "super_admin")),
        "role_ids": F.filter("role_ids", lambda _, i: actor_super | (F.get("role_slugs", i) != "super_admin")),
    })
    owners = email_owners(t.users)
    req = req.join(
        owners,
        (F.col("email") == F.col("_owner_email")) & (F.col("email") != "")
        & (F.col("user_id").isNull() | (F.col("_owner_id") != F.col("user_id"))),
        "left",
    ).drop("_owner_email")
    incomplete = F.lit(False)
    for c in ("full_name", "email", "phone", "township", "language_pref",
              "verification_status", "account_status"):
        incomplete = incomplete | _blank(c)
    pw = F.coalesce(F.col("password"), F.lit(""))
    slugs = F.coalesce(F.col("actor_role_slugs"), F.array().cast("array<string>"))
    perms = F.coalesce(F.col("actor_permissions"), F.array().cast("array<string>"))
    not_allowed = ~access.manages_roles(slugs, perms, F.col("role_slugs")) | (
        F.col("editing") & ~access.manages_roles(slugs, perms, F.col("current_slugs"))
    )
    drops_own_super = (
        F.col("editing") & (F.col("user_id") == F.col("actor_id"))
        & F.coalesce(F.array_contains("current_slugs", "super_admin"), F.lit(False))
        & ~F.array_contains("role_slugs", "super_admin")
    )
    errors = F.array_compact(F.array(
        F.when(incomplete, F.lit(COMPLETE_USER)),
        F.when(bad_email("email"), F.lit(BAD_EMAIL)),
        F.when(F.col("editing") & (pw != "") & weak_password(pw), F.lit(WEAK_RESET))
        .when(~F.col("editing") & weak_password(pw), F.lit(WEAK_PASSWORD)),
        F.when(F.size("role_slugs") == 0, F.lit(NEED_ROLE)),
        F.when(not_allowed, F.lit(ROLE_NOT_ALLOWED)),
        F.when(drops_own_super, F.lit(KEEP_SUPER)),
        F.when(F.col("_owner_id").isNotNull(), F.lit(EMAIL_TAKEN)),
    ))
    return req.withColumn("errors", errors).withColumn("valid", F.size("errors") == 0)


def validate_listings(form_posts: DataFrame) -> DataFrame:
    """Errors of each listing post; a blank or bad image URL falls back to the current one."""
    req = normalize(of_kind(form_posts, "listing_save"))
    url = F.col("image_url")
    url_ok = F.coalesce(url.rlike(URL_PATTERN), F.lit(False))
    current = F.coalesce(text.clean("current_image_url"), F.lit(""))
    req = req.withColumn(
        "image_final", F.when((F.coalesce(url, F.lit("")) != "") & url_ok, url).otherwise(current)
    )
    errors = F.array_compact(F.array(
        F.when((F.coalesce(url, F.lit("")) != "") & ~url_ok, F.lit(BAD_IMAGE)),
        F.when(
            _blank("title") | F.col("category_n").isNull() | (F.col("category_n") == 0)
            | F.col("price_n").isNull() | (F.col("image_final") == "") | _blank("description"),
            F.lit(COMPLETE_LISTING),
        ),
        F.when(F.col("stock_n").isNull() | (F.col("stock_n") < 1), F.lit(LOW_STOCK)),
    ))
    return req.withColumn("errors", errors).withColumn("valid", F.size("errors") == 0)


def email_conflicts(form_posts: DataFrame, users: DataFrame) -> DataFrame:
    """Requests whose email already belongs to a different user."""
    req = normalize(of_kind(form_posts, "register", "user_save"))
    target = F.when(F.col("kind") == "user_save", F.col("user_id"))
    owners = email_owners(users)
    return req.withColumn("_target", target).join(
        owners,
        (F.col("email") == F.col("_owner_email")) & (F.col("email") != "")
        & (F.col("_target").isNull() | (F.col("_owner_id") != F.col("_target"))),
    ).select("request_id", "email", F.col("_owner_id").alias("conflicting_user_id"))


def owned_listings(form_posts: DataFrame, listings: DataFrame) -> DataFrame:
    """Listing edit posts with the listing when the requester owns it."""
    req = of_kind(form_posts, "listing_save").filter(F.col("listing_id").isNotNull())
    own = listings.select(
        F.col("id").alias("listing_id"), F.col("user_id").alias("actor_id"),
        F.col("title").alias("_title"), F.col("price").alias("_price"),
        F.col("status").alias("_status"), F.col("image_url").alias("_image_url"),
        F.lit(True).alias("found"),
    )
    return req.select("request_id", "listing_id", "actor_id").join(
        own, ["listing_id", "actor_id"], "left"
    ).select(
        "request_id", "listing_id",
        F.coalesce("found", F.lit(False)).alias("found"),
        F.col("_title").alias("title"), F.col("_price").alias("price"),
        F.col("_status").alias("status"), F.col("_image_url").alias("image_url"),
        F.when(F.col("found").isNull(), F.lit("Listing not found.")).alias("error"),
    )
