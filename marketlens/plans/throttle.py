"""Sign-in throttle jobs over a folder of marketplace tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import risk, throttle
from marketlens.sources import sinks
from marketlens.sources.tables import load

STATE_COLUMNS = ("email", "ip_address", "failed_attempts", "last_attempt_at", "locked_until")


def login_outcomes(spark: SparkSession, source: str) -> DataFrame:
    return throttle.login_outcomes(load(spark, source).web_events)


def throttle_rows(spark: SparkSession, source: str) -> DataFrame:
    """The login_attempts table after replaying every sign-in attempt."""
    outcomes = throttle.login_outcomes(load(spark, source).web_events)
    return throttle.login_attempts_table(outcomes)


def login_throttle_batch(spark: SparkSession, source: str, out_root: str | None = None) -> DataFrame:
    """Whole throttle job: publish per-attempt outcomes and the login_attempts table."""
    outcomes = sinks.checkpointed(throttle.login_outcomes(load(spark, source).web_events))
    rows = throttle.login_attempts_table(outcomes)
    root = out_root or sinks.job_root(spark, "login_throttle_batch")
    paths = sinks.publish(spark, root, {"login_outcomes": outcomes, "login_attempts": rows})
    return spark.read.parquet(paths["login_attempts"])


def lockout_status(spark: SparkSession, source: str) -> DataFrame:
    """Lock state of every stored row as of the last sign-in attempt."""
    t = load(spark, source)
    rows = throttle.login_attempts_table(throttle.login_outcomes(t.web_events))
    as_of = throttle.as_of_last_login(t.web_events)
    return throttle.lockout_status(rows.crossJoin(F.broadcast(as_of)), F.col("as_of"))


def purge_login_attempts(spark: SparkSession, source: str) -> DataFrame:
    """Stored rows kept by a purge 12 hours after the last sign-in attempt."""
    t = load(spark, source)
    rows = throttle.login_attempts_table(throttle.login_outcomes(t.web_events))
    as_of = throttle.as_of_last_login(t.web_events, plus_s=12 * 3600)
    kept = throttle.purge(rows.crossJoin(F.broadcast(as_of)), F.col("as_of"))
    return kept.select(*STATE_COLUMNS)


def accounts_at_risk(spark: SparkSession, source: str) -> DataFrame:
    """Successful sign-ins from an address that had just failed to sign in to other accounts."""
    t = load(spark, source)
    return risk.accounts_at_risk(sinks.checkpointed(throttle.login_outcomes(t.web_events)), t.users)


def sign_in_eligibility(spark: SparkSession, source: str) -> DataFrame:
    t = load(spark, source)
    return throttle.sign_in_eligibility(t.web_events, t.users)


# Reference SQL (DuckDB), over views named like the tables.
SIGN_IN_ELIGIBILITY_SQL = """
WITH keys AS (
  SELECT DISTINCT lower(trim(email, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(0))) AS email
  FROM web_events WHERE event_type = 'login'
)
SELECT k.email, u.id AS user_id, u.account_status,
       coalesce(u.account_status = 'active', false) AS may_sign_in
FROM keys k LEFT JOIN users u ON lower(u.email) = k.email
WHERE k.email IS NOT NULL AND k.email <> ''
"""
