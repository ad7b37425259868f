"""Sign-in throttling on the live event stream.

Kept login events (see ``arrivals``) are folded per (email, IP) with
``applyInPandasWithState``. Attempts wait in state until the event-time
watermark passes them, and are then applied in (ts, event_id) order with the
same rules as the batch fold, so the outcomes equal the batch job over the kept
events. Many keys share one group of state (``arrivals.key_group``), because a
call for each key costs far more than the few attempts that a key has.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from marketlens.functions import text
from marketlens.operators.throttle import MAX_FAILURES, WINDOW_S
from marketlens.streaming import arrivals
from marketlens.streaming.commits import read_committed

OUT_SCHEMA = ("event_id long, email string, ip_address string, ts_ms long, outcome string, "
              "failed_attempts int, last_ms long, lock_ms long")
#: Of a group of keys: [email, IP, count, last, lock] of each counter, and the attempts that wait.
STATE_SCHEMA = "counters string, pending string"


def _step(count, last, lock, ts, ok, invalid, window_ms, max_failures):
    if invalid:
        return "invalid", count, last, lock
    if lock is not None and lock > ts:
        return "blocked", count, last, lock
    if ok:
        return "success", None, None, None
    if count is None or ts - last > window_ms:
        return "failed", 1, ts, None
    count += 1
    return "failed", count, ts, (ts + window_ms if count >= max_failures else lock)


def make_throttle_fn(window_s: int = WINDOW_S, max_failures: int = MAX_FAILURES):
    window_ms = window_s * 1000

    def fn(key, pdfs, state):
        counters_js, pending_js = state.get if state.exists else ("[]", "[]")
        counters = {(email, ip): counter for email, ip, *counter in json.loads(counters_js)}
        pending = json.loads(pending_js)
        known = {p[1] for p in pending}
        for pdf in pdfs:
            for attempt in zip(*(pdf[c].tolist() for c in ("ts_ms", "event_id", "email", "ip_address", "ok", "invalid"))):
                if attempt[1] not in known:
                    known.add(attempt[1])
                    pending.append(attempt)
        wm = state.getCurrentWatermarkMs()
        due = sorted((p for p in pending if p[0] < wm), key=lambda p: (p[0], p[1]))
        rest = [p for p in pending if p[0] >= wm]
        rows = []
        for ts, eid, email, ip, ok, invalid in due:
            outcome, *counter = _step(*counters.get((email, ip), (None, None, None)), ts, ok, invalid, window_ms, max_failures)
            if counter[0] is None:
                counters.pop((email, ip), None)
            else:
                counters[email, ip] = counter
            rows.append((eid, email, ip, ts, outcome, *counter))
        if not rest and not counters:
            state.remove()
        else:
            state.update((json.dumps([[*k, *counter] for k, counter in counters.items()]), json.dumps(rest)))
            if rest:
                state.setTimeoutTimestamp(max(min(p[0] for p in rest), wm + 1))
        if rows:
            yield pd.DataFrame(rows, columns=["event_id", "email", "ip_address", "ts_ms", "outcome",
                                              "failed_attempts", "last_ms", "lock_ms"]).astype(
                {"failed_attempts": "Int32", "last_ms": "Int64", "lock_ms": "Int64"})
    return fn


def login_attempts_stream(kept: DataFrame) -> DataFrame:
    """Kept login events keyed and scored, ready for the stateful fold."""
    email = F.lower(text.clean("email"))
    return kept.filter(F.col("event_type") == "login").select(
        "event_id", "ts",
        email.alias("email"), "ip_address",
        F.unix_millis("ts").alias("ts_ms"),
        F.coalesce(F.col("credentials_ok"), F.lit(False)).alias("ok"),
        ((F.coalesce(email, F.lit("")) == "")
         | ~F.coalesce(F.col("has_password"), F.lit(False))).alias("invalid"),
    )


def throttle_outcomes_stream(kept: DataFrame, delay: str = "3 days 1 second") -> DataFrame:
    attempts = login_attempts_stream(kept).withWatermark("ts", delay)
    out = attempts.withColumn("key_group", arrivals.key_group("email", "ip_address")).groupBy("key_group").applyInPandasWithState(
        make_throttle_fn(), OUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout
    )
    return out.select(
        "event_id", "email", "ip_address", F.timestamp_millis("ts_ms").alias("ts"), "outcome",
        "failed_attempts", F.timestamp_millis("last_ms").alias("last_attempt_at"),
        F.timestamp_millis("lock_ms").alias("locked_until"),
    )


def login_throttle_stream(spark: SparkSession, events_dir: str, root: str,
                          max_files_per_trigger: int = 16) -> DataFrame:
    """Run both stages over every available event file; return all outcomes so far.

    Outcomes are appended to ``root/outcomes`` by Spark's exactly-once file
    sink; late events are set aside under ``root/late``.
    """
    arrivals.run_arrivals(spark, events_dir, root, ("login",), max_files_per_trigger=max_files_per_trigger)
    query = (
        throttle_outcomes_stream(arrivals.kept_stream(spark, root)).writeStream
        .format("parquet").outputMode("append")
        .option("path", f"{root}/outcomes")
        .option("checkpointLocation", f"{root}/_checkpoint_outcomes")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return outcomes(spark, root)


def outcomes(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/outcomes")


def late_events(spark: SparkSession, root: str) -> DataFrame:
    return read_committed(spark, root, "late", arrivals.DATED).drop("epoch")
