"""Jobs that carry the marketplace through several table changes at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import site_run
from marketlens.sources import sinks
from marketlens.sources.tables import load


def apply_form_posts(spark: SparkSession, source: str, out_root: str | None = None) -> DataFrame:
    """Apply every form post, publish the next state of all tables together, and report each request."""
    run = sinks.Run(spark, out_root or sinks.job_root(spark, "apply_form_posts"))
    site_run.apply_form_posts(load(spark, source), run)
    run.commit()
    return run.read("requests")


def seller_profile_table(spark: SparkSession, source: str, out_root: str | None = None) -> DataFrame:
    """The seller profiles after staff saves, sign-ups and the creation of missing ones."""
    run = sinks.Run(spark, out_root or sinks.job_root(spark, "seller_profile_table"))
    profiles = site_run.seller_profile_table(load(spark, source), run)
    run.commit()
    return profiles.drop("created_at", "updated_at")
