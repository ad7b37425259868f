"""Laws of the whole jobs on real tables: counts add up, reruns change nothing."""

import tempfile

from pyspark.sql import functions as F

from table_folders import data_dir
from marketlens.operators import accounts, migration
from marketlens.plans import migration as migration_jobs
from marketlens.plans import quality
from marketlens.sources import sinks
from marketlens.sources.tables import Tables, load


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_ingest_counts_add_up_and_rerun_is_identical(spark):
    src = data_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = _rows(quality.ingest_tables(spark, src, f"{root}/a"))
    second = _rows(quality.ingest_tables(spark, src, f"{root}/b"))
    assert first == second
    assert all(read == kept + bad for _, read, kept, bad in first)
    read = {name: rows for name, rows, _, _ in first}
    assert read["seller_profiles"] == spark.read.parquet(f"{src}/seller_profiles.parquet").count()
    listings = sinks.read_published(spark, f"{root}/a", "listings")
    assert "status" in listings.columns
    assert listings.count() == load(spark, src).listings.count()


def test_migration_rerun_changes_nothing(spark):
    t = load(spark, data_dir("sf0.01"))
    names = ("roles", "permissions", "role_permissions", "users", "user_roles")
    once = migration.rbac_migration(*[getattr(t, n) for n in names])
    twice = migration.rbac_migration(*[once[n] for n in names])
    for n in names:
        assert once[n].count() == twice[n].count(), n
        assert _rows(once[n]) == _rows(twice[n]), n
    staff = once["users"].filter(F.col("email").startswith("staff.")).count()
    assert staff == 3


def test_sign_up_rerun_creates_nobody(spark):
    t = load(spark, data_dir("sf0.01"))
    out = accounts.register_users(t)
    created = out["result"].filter(F.col("outcome") == "created").count()
    assert created > 0
    again = accounts.register_users(Tables(spark, None, **{
        "users": out["users"], "form_posts": t.form_posts, "roles": t.roles,
        "user_roles": out["user_roles"],
    }))
    assert again["result"].filter(F.col("outcome") == "created").count() == 0
    ids = out["users"].select("id")
    assert ids.count() == ids.distinct().count()


def test_staff_accounts_come_in_their_listed_order(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = migration_jobs.insert_missing_users(spark, data_dir("sf0.001"), root).collect()
    assert [r.email for r in rows] == [email for email, _ in migration.STAFF_ACCOUNTS]
    assert [r.user_id - rows[0].user_id for r in rows] == [0, 1, 2]
