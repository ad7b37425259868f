"""Sales and security reports against plain Python."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from marketlens.operators import risk, throttle
from marketlens.sources.tables import load
from table_folders import data_dir

T0 = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
DAY = 86_400


def at_risk(outcomes, users):
    """For each success, every earlier failure at its address is looked at."""
    owner = {}
    for user_id, email in users:
        owner[email.lower()] = min(user_id, owner.get(email.lower(), user_id))
    failed, want = defaultdict(list), set()
    for event_id, ts, ip, email, outcome in outcomes:
        if outcome == "failed":
            failed[ip].append((ts, event_id, email))
    for event_id, ts, ip, email, outcome in outcomes:
        others = [e for t, i, e in failed[ip] if outcome == "success" and e != email and (t, i) < (ts, event_id) and (ts - t).total_seconds() <= DAY]
        if others:
            want.add((event_id, ts, ip, email, owner.get(email), len(set(others)), len(others)))
    return want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_accounts_at_risk_in_the_event_log(spark, scale):
    t = load(spark, data_dir(scale))
    outcomes = throttle.login_outcomes(t.web_events).select("event_id", "ts", "ip_address", "email", "outcome")
    rows, users = list(map(tuple, outcomes.collect())), [tuple(r) for r in t.users.select("id", "email").collect() if r.email]
    want = at_risk(rows, users)
    assert want and set(map(tuple, risk.accounts_at_risk(outcomes, t.users).collect())) == want


def test_accounts_at_risk_at_the_edges_of_a_day(spark):
    # made-up outcomes at times that lie exactly a day apart, with ties
    rng = random.Random(6)
    rows = [(i, T0 + dt.timedelta(seconds=rng.choice([0, 1, DAY - 1, DAY // 2, 7]) + DAY * rng.randint(0, 4)), rng.choice("xy"),
             f"{rng.choice('abcde')}@x.test", rng.choice(["failed", "failed", "success", "blocked", "invalid"])) for i in range(600)]
    outcomes = spark.createDataFrame(rows, "event_id long, ts timestamp, ip_address string, email string, outcome string")
    users = [(3, "A@x.test"), (2, "a@x.test"), (4, "b@x.test")]
    got = risk.accounts_at_risk(outcomes, spark.createDataFrame(users, "id long, email string")).collect()
    spark_time = {r.event_id: r.ts for r in outcomes.collect()}
    rows = [(i, spark_time[i], *rest) for i, _, *rest in rows]
    assert set(map(tuple, got)) == at_risk(rows, users) and len(got) > 50
