"""Sign-in throttling: per (email, IP) failure counters and locks.

Per key, in (ts, event_id) order, with state (count, last failure, lock):

- a blank email or a missing password is 'invalid' and changes nothing;
- ``lock > ts`` is 'blocked', even with the right password;
- right credentials are 'success' and remove the state;
- otherwise 'failed': count 1 when there is no state or the last failure is
  over 900 s ago, else count + 1, locking until ts + 900 from 5 failures.

The fold is sequential, but what happened before a quiet gap or a success that
no lock can have blocked does not matter afterwards. A key's history is cut
there, and the stretches are folded in parallel, each in one streaming pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import text

WINDOW_S = 900
MAX_FAILURES = 5
DAY_S = 86_400

KEY = ("email", "ip_address")

_FOLD_SCHEMA = ("event_id long, email string, ip_address string, ts timestamp, outcome string, "
                "failed_attempts int, last_s long, lock_s long")


def login_attempts(web_events: DataFrame) -> DataFrame:
    """Login events, keyed by (trimmed lower-case email, IP); copies of an event stay."""
    email = F.lower(text.clean("email"))
    return web_events.filter(F.col("event_type") == "login").select(
        "event_id", "ts",
        email.alias("email"),
        "ip_address",
        F.unix_seconds("ts").alias("ts_s"),
        ((F.coalesce(email, F.lit("")) == "")
         | ~F.coalesce(F.col("has_password"), F.lit(False))).alias("invalid"),
        F.coalesce(F.col("credentials_ok"), F.lit(False)).alias("ok"),
    )


def with_stretches(attempts: DataFrame, window_s: int = WINDOW_S) -> DataFrame:
    """Attempts once per event_id, each with the ``stretch`` of its key's history it belongs to.

    A stretch begins at a valid attempt that comes over ``window_s`` after the
    valid one before it, or at a success without a failure in the ``window_s``
    before it, which no lock can have blocked. Both are looked for within one
    day of a key, so a busy key is spread over its days. The first stretch of a
    day then continues the last one of an earlier day, which takes a row for
    each key and day.
    """
    day_of_key = [*KEY, "day"]
    order = Window.partitionBy(*day_of_key).orderBy("ts", "event_id")
    before, so_far = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(Window.unboundedPreceding, 0)
    valid_s = F.when(~F.col("invalid"), F.col("ts_s"))
    gap = valid_s - F.col("previous_s") > window_s
    unblocked = F.col("ok") & (valid_s - F.coalesce("failure_s", F.col("day") * DAY_S) >= window_s)
    marked = (
        attempts.withColumn("day", F.floor(F.col("ts_s") / DAY_S))
        .withColumn("earlier_id", F.lag("event_id").over(order))
        .withColumn("previous_s", F.max(valid_s).over(before))
        .withColumn("failure_s", F.max(F.when(~F.col("ok"), valid_s)).over(before))
        .withColumn("start", F.max(F.when(gap | unblocked, F.col("ts_s"))).over(so_far))
        .withColumn("headed", valid_s.isNotNull() | F.col("previous_s").isNotNull())
        .filter(~F.col("earlier_id").eqNullSafe(F.col("event_id")))
    )
    days = marked.groupBy(*day_of_key).agg(
        F.min(valid_s).alias("first_s"), F.max(valid_s).alias("last_s"), F.max("start").alias("last_start")
    )
    earlier = Window.partitionBy(*KEY).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (
        days.withColumn("previous_s", F.max("last_s").over(earlier))
        .withColumn("opening", F.when(F.col("previous_s").isNull() | (F.col("first_s") - F.col("previous_s") > window_s), F.col("first_s")))
        .withColumn("carried", F.max(F.coalesce("last_start", "opening")).over(earlier))
        .select(*(F.col(c).alias(f"of_{c}") for c in day_of_key), "opening", "carried")
    )
    same_day = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in day_of_key]
    opening = F.when(F.col("headed"), F.coalesce("opening", "carried")).otherwise(F.col("carried"))
    nothing_before = -F.col("day")  # only invalid attempts so far: there is no state to share
    return marked.join(days, same_day).select(
        *attempts.columns, F.coalesce("start", opening, nothing_before).alias("stretch")
    )


def _fold(max_failures: int, window_s: int):
    """Fold over attempts sorted by (key, stretch, ts, event_id), one partition at a time.

    The state of the current stretch is carried from one Arrow batch to the
    next, so a stretch may span batches; memory stays at one batch.
    """
    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, count, last, lock = None, None, None, None
        for batch in batches:
            rows = []
            columns = ("email", "ip_address", "stretch", "ts_s", "ok", "invalid")
            for email, ip, stretch, ts, ok, invalid in zip(*(batch.column(c).to_pylist() for c in columns)):
                if (email, ip, stretch) != current:
                    current, count, last, lock = (email, ip, stretch), None, None, None
                if invalid:
                    outcome = "invalid"
                elif lock is not None and lock > ts:
                    outcome = "blocked"
                elif ok:
                    outcome = "success"
                    count, last, lock = None, None, None
                else:
                    outcome = "failed"
                    if count is None or ts - last > window_s:
                        count, lock = 1, None
                    else:
                        count += 1
                        if count >= max_failures:
                            lock = ts + window_s
                    last = ts
                rows.append((outcome, count, last, lock))
            states = zip(*rows) if rows else [()] * 4
            types = (pa.string(), pa.int32(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("event_id", *KEY, "ts")), *map(pa.array, states, types)],
                names=["event_id", *KEY, "ts", "outcome", "failed_attempts", "last_s", "lock_s"],
            )
    return fold


def login_outcomes(web_events: DataFrame, max_failures: int = MAX_FAILURES,
                   window_s: int = WINDOW_S) -> DataFrame:
    """Label every sign-in attempt with its outcome and the key's state after it.

    Stretches of a key's history that do not depend on each other (see
    ``with_stretches``) are spread over all tasks. One key attacked without a
    pause, and without a success, is one stretch; it streams through one task.
    """
    attempts = with_stretches(login_attempts(web_events), window_s)
    ordered = attempts.repartition(*KEY, "stretch").sortWithinPartitions(*KEY, "stretch", "ts", "event_id")
    return ordered.mapInArrow(_fold(max_failures, window_s), _FOLD_SCHEMA).select(
        "event_id", "email", "ip_address", "ts", "outcome", "failed_attempts",
        F.timestamp_seconds("last_s").alias("last_attempt_at"),
        F.timestamp_seconds("lock_s").alias("locked_until"),
    )


def login_attempts_table(outcomes: DataFrame, day_s: int = DAY_S) -> DataFrame:
    """The stored throttle rows after replaying ``outcomes`` with the site's purge.

    A failed attempt inserts a row when none is stored (created_at = ts) and
    updates it otherwise; a success deletes it. Before every non-invalid
    attempt of any key, rows whose lock time, or else last failure, is over a
    day older than that attempt are deleted. Since attempt times only grow,
    the state a key is left in is purged exactly when the key's next valid
    attempt (or, after its last one, the last valid attempt of all keys) is
    over a day past it; that needs one lead window per key and one global
    maximum, not a replay across keys.
    """
    valid = outcomes.filter(F.col("outcome") != "invalid")
    key = ["email", "ip_address"]
    w = Window.partitionBy(*key).orderBy("ts", "event_id")
    latest = valid.agg(F.max("ts").alias("_global_last"))
    c = F.coalesce("locked_until", "last_attempt_at")
    present = F.col("failed_attempts").isNotNull()
    rows = (
        valid.crossJoin(F.broadcast(latest))
        .withColumn("_next_ts", F.lead("ts").over(w))
        .withColumn("_horizon", F.coalesce("_next_ts", "_global_last"))
        .withColumn("_kept", present & ~(
            F.unix_seconds(c) < F.unix_seconds("_horizon") - F.lit(day_s)))
        .withColumn("_stored_before", F.coalesce(F.lag("_kept").over(w), F.lit(False)))
        .withColumn("_insert", (F.col("outcome") == "failed") & ~F.col("_stored_before"))
        .withColumn("_created", F.last(F.when(F.col("_insert"), F.col("ts")), ignorenulls=True)
                    .over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_is_last", F.col("_next_ts").isNull())
    )
    return rows.filter(F.col("_is_last") & F.col("_kept")).select(
        "email", "ip_address", "failed_attempts", "last_attempt_at", "locked_until",
        F.col("_created").alias("created_at"),
        F.col("last_attempt_at").alias("updated_at"),
    )


def lockout_status(rows: DataFrame, as_of: F.Column) -> DataFrame:
    """Locked or not at ``as_of``, seconds left and minutes to wait, per stored row."""
    left = F.unix_seconds("locked_until") - F.unix_seconds(as_of)
    locked = F.col("locked_until").isNotNull() & (F.col("locked_until") > as_of)
    seconds = F.when(F.col("locked_until").isNull(), F.lit(0)).otherwise(F.greatest(left, F.lit(0)))
    return rows.select(
        "email", "ip_address",
        locked.alias("locked"),
        seconds.cast("bigint").alias("seconds_left"),
        F.when(locked, F.greatest(F.lit(1), F.ceil(seconds / 60))).cast("int").alias("wait_minutes"),
    )


def purge(rows: DataFrame, as_of: F.Column, day_s: int = DAY_S) -> DataFrame:
    """Keep rows whose lock time, or else last attempt, is at most a day before ``as_of``."""
    c = F.coalesce("locked_until", "last_attempt_at")
    return rows.filter(F.unix_seconds(c) >= F.unix_seconds(as_of) - F.lit(day_s))


def sign_in_eligibility(web_events: DataFrame, users: DataFrame) -> DataFrame:
    """Resolve each distinct sign-in email to its account and whether it may sign in."""
    keys = (
        web_events.filter(F.col("event_type") == "login")
        .select(F.lower(text.clean("email")).alias("email"))
        .filter(F.col("email").isNotNull() & (F.col("email") != ""))
        .distinct()
    )
    accounts = users.select(
        F.lower("email").alias("email"), F.col("id").alias("user_id"), "account_status"
    )
    return keys.join(accounts, "email", "left").select(
        "email", "user_id", "account_status",
        F.coalesce(F.col("account_status") == "active", F.lit(False)).alias("may_sign_in"),
    )


def as_of_last_login(web_events: DataFrame, plus_s: int = 0) -> DataFrame:
    """One-row frame: the largest ts of any login event, plus ``plus_s`` seconds."""
    last = web_events.filter(F.col("event_type") == "login").agg(F.max("ts").alias("as_of"))
    if plus_s:
        last = last.select(F.timestamp_seconds(F.unix_seconds("as_of") + plus_s).alias("as_of"))
    return last
