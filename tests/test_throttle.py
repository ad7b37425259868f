"""Sign-in throttle against a serial replay, plus hand-worked lock cases."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from marketlens.operators import throttle
from marketlens.sources import schemas
from marketlens.sources.tables import load
from serial_models import throttle_serial
from table_folders import data_dir

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def _secs(c):
    return None if c is None else int(c.replace(tzinfo=dt.timezone.utc).timestamp())


def _events(spark, rows):
    """Login events (event_id, seconds after T0, email, has_password, credentials_ok); made up for the test."""
    full = [(eid, T0 + dt.timedelta(seconds=s), T0 + dt.timedelta(seconds=s), "login", None, None,
             None, email, "203.0.113.9", hp, ok) for eid, s, email, hp, ok in rows]
    return spark.createDataFrame(full, schemas.WEB_EVENTS.schema)


def _check_against_serial(spark, events_df):
    got = throttle.login_outcomes(events_df).collect()
    got_map = {r.event_id: (r.outcome, r.failed_attempts, _secs(r.last_attempt_at),
                            _secs(r.locked_until)) for r in got}
    want, stored = throttle_serial(events_df.toPandas())
    assert got_map == want
    table = throttle.login_attempts_table(throttle.login_outcomes(events_df)).collect()
    got_rows = {(r.email, r.ip_address): (r.failed_attempts, _secs(r.last_attempt_at),
                                          _secs(r.locked_until), _secs(r.created_at)) for r in table}
    want_rows = {k: (v["count"], v["last"], v["lock"], v["created"]) for k, v in stored.items()}
    assert got_rows == want_rows
    assert all(r.failed_attempts >= 1 for r in table)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_matches_serial_replay(spark, scale):
    _check_against_serial(spark, load(spark, data_dir(scale)).web_events)


def test_lock_after_five_spread_failures(spark):
    base = [(i + 1, s, "a@x.test", True, False) for i, s in enumerate([0, 800, 1600, 2400, 3200])]
    for extra, want in [
        ((9, 4099, "a@x.test", True, True), ("blocked", 5, 3200, 4100)),
        ((9, 4100, "a@x.test", True, False), ("failed", 6, 4100, 5000)),
        ((9, 4101, "a@x.test", True, False), ("failed", 1, 4101, None)),
    ]:
        ev = _events(spark, base + [extra])
        out = {r.event_id: r for r in throttle.login_outcomes(ev).collect()}
        assert _secs(out[5].locked_until) - _secs(T0) == 4100
        r = out[9]
        got = (r.outcome, r.failed_attempts, _secs(r.last_attempt_at) - _secs(T0),
               None if r.locked_until is None else _secs(r.locked_until) - _secs(T0))
        assert got == want


def test_invalid_blank_and_case_folding(spark):
    # made-up sign-in attempts: blank email, no password, mixed case and spaces
    rows = [(1, 0, "  ", True, False), (2, 10, "B@X.test ", True, False),
            (3, 20, "b@x.test", False, True), (4, 30, "b@x.test", True, True),
            (5, 30, None, True, True)]
    ev = _events(spark, rows)
    out = {r.event_id: r for r in throttle.login_outcomes(ev).collect()}
    assert [out[i].outcome for i in (1, 2, 3, 4, 5)] == ["invalid", "failed", "invalid", "success", "invalid"]
    assert out[3].failed_attempts == 1 and out[2].email == "b@x.test"
    assert out[4].failed_attempts is None
    _check_against_serial(spark, ev)


def test_purge_recreates_row(spark):
    day = 86_400
    rows = [(1, 0, "a@x.test", True, False), (2, 10, "c@x.test", True, False),
            (3, 2 * day, "c@x.test", True, False), (4, 2 * day + 5, "a@x.test", True, False)]
    ev = _events(spark, rows)
    _check_against_serial(spark, ev)
    table = {r.email: r for r in throttle.login_attempts_table(throttle.login_outcomes(ev)).collect()}
    assert _secs(table["a@x.test"].created_at) - _secs(T0) == 2 * day + 5


def _busy_key(seed, n, pause, share_ok):
    """One key's attempts over several days (made up), some delivered twice, with ties and missing passwords."""
    rng, s, rows = random.Random(seed), 80_000, []
    for eid in range(n):
        s += rng.choice(pause)
        rows.append((seed * n + eid, s, f"busy{seed}@x.test", rng.random() > 0.1, rng.random() < share_ok))
    return rows + rng.sample(rows, n // 20)


def test_busy_keys_match_serial_replay(spark):
    habits = [((0, 1, 60, 300), 0.3), ((0, 100, 899, 900, 901), 0.1), ((20, 40), 0.02), ((200, 3000, 90_000), 0.2),
              ((0, 5), 0.6), ((1, 2), 0.8), ((450,), 0.2), ((300, 600), 0.3)]
    rows = [row for seed, habit in enumerate(habits) for row in _busy_key(seed, 3000, *habit)]
    _check_against_serial(spark, _events(spark, rows))


def test_busy_key_is_folded_in_many_tasks(spark):
    ev = _events(spark, _busy_key(3, 4000, (1, 30, 60, 1000), 0.3))
    attempts = throttle.with_stretches(throttle.login_attempts(ev))
    sizes = [r["count"] for r in attempts.groupBy("email", "ip_address", "stretch").count().collect()]
    assert sum(sizes) == 4000 and max(sizes) < 100
    spread = attempts.repartition(8, "email", "ip_address", "stretch").groupBy(F.spark_partition_id()).count()
    assert spread.count() == 8
