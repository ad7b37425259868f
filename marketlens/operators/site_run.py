"""All form posts of a batch, applied to the whole marketplace.

The table-change jobs run one after the other. Each writes the tables it
changes into the run's folder and the next job reads them back with their
declared schemas, so a job plans over stored tables only. The run is committed
after the last job; one that fails before leaves the published state as it was.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.ids import next_ids
from marketlens.operators import access, accounts, checkout
from marketlens.operators import requests as rq
from marketlens.sources import schemas
from marketlens.sources.sinks import Run, checkpointed
from marketlens.sources.tables import Tables

CHANGED = ("users", "user_roles", "seller_profiles", "listings", "seller_verifications", "shop_orders",
           "order_items", "payments", "order_status_history")


def conform(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` with the columns and types of table ``name``."""
    return rows.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.ALL[name].schema))


def completed_profiles(new: DataFrame, users: DataFrame) -> DataFrame:
    """New seller profiles with all stored columns, dated by their user's last change."""
    changed = users.select(F.col("id").alias("user_id"), "updated_at", F.col("updated_at").alias("created_at"))
    empty = {name: F.lit(None).cast("string") for name in ("short_bio", "payout_reference")}
    return conform(new.join(changed, "user_id").withColumns(empty), "seller_profiles")


class SiteRun:
    """The marketplace between the jobs of one run, and what became of each request."""

    def __init__(self, t: Tables, run: Run):
        self.before, self.t, self.run = t, t, run
        self.requests: list[DataFrame] = []

    def store(self, **tables: DataFrame) -> None:
        """Write changed tables and go on with them as written."""
        for name, rows in tables.items():
            self.run.write(name, conform(rows, name))
        self.t = self.t.replace(**{name: self.run.read(name) for name in tables})

    def record(self, kind: str, rejects: DataFrame, created: DataFrame | None = None) -> None:
        """Note each request of ``kind``: ``rejects`` (request_id, reasons), ``created`` (request_id, created_id)."""
        if created is None:
            created = rejects.select("request_id", F.lit(None).cast("bigint").alias("created_id")).limit(0)
        self.requests.append(checkpointed(
            rq.of_kind(self.t.form_posts, kind).select("request_id", "kind")
            .join(rejects, "request_id", "left").join(created, "request_id", "left")
        ))

    def record_result(self, kind: str, result: DataFrame, id_column: str, created: str = "created") -> None:
        rejects = result.filter(F.col("outcome") == "rejected").select("request_id", F.col("errors").alias("reasons"))
        new = result.filter(F.col("outcome") == created).select("request_id", F.col(id_column).alias("created_id"))
        self.record(kind, rejects, new)

    def save_users(self) -> None:
        out = accounts.save_users(self.t, self.t.seller_profiles, one_per_email=True)
        self.record_result("user_save", out["result"], "user_id")
        self._store_people(out)

    def register_users(self) -> None:
        out = accounts.register_users(self.t)
        self.record_result("register", out["result"], "user_id")
        self._store_people(out)

    def _store_people(self, out: dict[str, DataFrame]) -> None:
        profiles = completed_profiles(out["seller_profiles"], out["users"])
        self.store(users=out["users"], user_roles=out["user_roles"],
                   seller_profiles=self.t.seller_profiles.unionByName(profiles))

    def ensure_seller_profiles(self) -> None:
        new = accounts.ensure_seller_profiles(self.t, self.t.seller_profiles)
        self.store(seller_profiles=self.t.seller_profiles.unionByName(completed_profiles(new, self.t.users)))

    def _change(self, kind: str, table: str, out: dict[str, DataFrame]) -> None:
        self.record(kind, out["rejects"].select("request_id", F.array("error").alias("reasons")))
        self.store(**{table: out[table]})

    def sync_user_roles(self) -> None:
        self._change("role_sync", "user_roles", accounts.sync_user_roles(self.t))

    def save_listings(self) -> None:
        out = accounts.save_listings(self.t)
        self.record_result("listing_save", out["result"], "listing_id")
        self.store(listings=out["listings"])

    def moderate_listings(self) -> None:
        self._change("moderate", "listings", accounts.moderate_listings(self.t))

    def review_verifications(self) -> None:
        self._change("review", "seller_verifications", accounts.review_verifications(self.t))

    def place_orders(self) -> None:
        out = checkout.place_orders(self.t, sold_rule="reference")
        self.record_result("checkout", out["result"], "order_id", "placed")
        ledger = next_ids(
            out["payments"].join(out["orders"].select(F.col("id").alias("order_id"), "created_at"), "order_id"),
            ["order_id"], F.lit(0),
        )
        ledger = checkpointed(ledger)
        self.store(
            shop_orders=self.t.shop_orders.unionByName(out["orders"]),
            order_items=self.t.order_items.unionByName(out["order_items"]),
            listings=out["listings"],
            payments=ledger.withColumn("status", F.col("payment_status")),
            order_status_history=ledger.withColumn("status", F.col("history_status")),
        )

    def delete_users(self) -> None:
        out = accounts.delete_users(self.t)
        refused = out["result"].filter(F.col("outcome") == "refused")
        self.record("delete_user", refused.select("request_id", F.array("error").alias("reasons")))
        users = out["users"].select(F.col("id").alias("user_id"))
        orders = out["shop_orders"].select(F.col("id").alias("order_id"))
        left = self.t.order_status_history.join(orders, "order_id", "left_semi")
        staying = users.select(F.col("user_id").alias("changed_by_user_id"), F.lit(True).alias("_stays"))
        left = left.join(staying, "changed_by_user_id", "left").withColumn(
            "changed_by_user_id", F.when(F.col("_stays"), F.col("changed_by_user_id"))
        )
        self.store(
            **{name: out[name] for name in ("users", "user_roles", "seller_verifications", "listings", "shop_orders", "order_items")},
            seller_profiles=self.t.seller_profiles.join(users, "user_id", "left_semi"),
            payments=self.t.payments.join(orders, "order_id", "left_semi"),
            order_status_history=left,
        )

    def balance(self, name: str) -> DataFrame:
        """Rows of a table before and after the run, and how many were added and removed, by its key."""
        key = schemas.ALL[name].key
        sides = [self.t] if name in ("payments", "order_status_history") else [self.before, self.t]
        rows = [
            getattr(side, name).select(*key, F.lit(int(side is self.before)).alias("old"), F.lit(int(side is self.t)).alias("new"))
            for side in sides
        ]
        per_key = reduce(DataFrame.unionByName, rows).groupBy(*key).agg(F.sum("old").alias("old"), F.sum("new").alias("new"))

        def total(rows: F.Column) -> F.Column:
            return F.coalesce(F.sum(rows), F.lit(0)).cast("bigint")

        return per_key.agg(
            total(F.col("old")).alias("rows_before"), total(F.greatest(F.col("new") - F.col("old"), F.lit(0))).alias("rows_added"),
            total(F.greatest(F.col("old") - F.col("new"), F.lit(0))).alias("rows_removed"), total(F.col("new")).alias("rows_after"),
        ).select(F.lit(name).alias("table_name"), "*")


def apply_form_posts(t: Tables, run: Run) -> None:
    """Run every table-change job over ``t`` and write the marketplace's next state into ``run``.

    Besides the changed tables (``CHANGED``) the run gets ``requests`` (request_id,
    kind, accepted, created_id), ``rejects`` with the reasons, and
    ``balance`` with each table's rows before and after. The caller commits.
    """
    site = SiteRun(t, run)
    site.save_users()
    site.register_users()
    site.sync_user_roles()
    site.save_listings()
    site.moderate_listings()
    site.review_verifications()
    site.place_orders()
    site.delete_users()
    requests = reduce(DataFrame.unionByName, site.requests)
    accepted = F.col("reasons").isNull()
    run.write("requests", requests.select("request_id", "kind", accepted.alias("accepted"), "created_id"))
    run.write("rejects", requests.filter(~accepted).select("request_id", "kind", "reasons"))
    run.write("balance", reduce(DataFrame.unionByName, map(site.balance, CHANGED)))


def seller_profile_table(t: Tables, run: Run) -> DataFrame:
    """Write the seller profiles after staff saves, sign-ups and a pass over all sellers.

    Returns the written table with ``added``: whether the profile is new. Stored profiles stay as they are.
    """
    site = SiteRun(t, run)
    site.save_users()
    site.register_users()
    site.ensure_seller_profiles()
    stored = t.seller_profiles.select("user_id", F.lit(False).alias("_added")).distinct()
    return site.t.seller_profiles.join(stored, "user_id", "left").withColumn("added", F.coalesce("_added", F.lit(True))).drop("_added")
