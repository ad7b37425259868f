"""Micro-batches that crash: nothing is lost, repeated or half read. All events are made up for the test."""

import tempfile

import pytest
from pyspark.sql import functions as F

from golden import event
from marketlens.sources import schemas
from marketlens.streaming import arrivals, commits, event_log

DAY_MIN = 24 * 60


def log(spark, *rows):
    return spark.createDataFrame(list(rows), schemas.WEB_EVENTS.schema)


@pytest.fixture
def batches(spark):
    """Arrivals of three micro-batches; event 3 is five days late, 2 is delivered again, 6 is late twice."""
    late, latest = event(3, 0, "login", email="c@x.test"), event(6, 10, "cart_add", 1, 1, 1)
    return [
        log(spark, event(1, 5, "login", email="a@x.test"), event(2, 5 * DAY_MIN, "cart_add", 1, 1, 1)),
        log(spark, event(2, 5 * DAY_MIN, "cart_add", 1, 1, 1), late, event(4, 4 * DAY_MIN, "login", email="d@x.test"), latest),
        log(spark, latest, event(7, 5 * DAY_MIN + 1, "cart_clear", 1)),
    ]


def received_now(batch, number):
    """Late events arrive with their batch."""
    return batch.withColumn("received_at", F.timestamp_seconds(F.lit(1_800_000_000 + number)))


STREAMS = {"sign-ins": ("login",), "carts": ("cart_add", "cart_set", "cart_clear"), "none": ("other",)}


@pytest.mark.parametrize("lost_write", ["kept", "late", "commit", None])
def test_a_crash_at_any_write_changes_no_count(spark, batches, monkeypatch, lost_write):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write, commit = commits.Attempt.write, commits.Attempt.commit

    def failing_write(attempt, table, rows, partition_by=()):
        write(attempt, table, rows, partition_by)
        if table == lost_write:
            raise RuntimeError("executor lost")

    def failing_commit(attempt, high_water=None):
        raise RuntimeError("driver lost")

    for number, batch in enumerate(batches):
        batch = received_now(batch, number)
        if lost_write:
            with monkeypatch.context() as broken:
                broken.setattr(commits.Attempt, "write", failing_write)
                if lost_write == "commit":
                    broken.setattr(commits.Attempt, "commit", failing_commit)
                with pytest.raises(RuntimeError):
                    arrivals.split_epoch(spark, batch, number, root)
        for _ in range(2):  # the second time it is committed already
            arrivals.split_epoch(spark, batch, number, root)
    counts = {r.stream: (r.late_events, r.kept_events) for r in arrivals.late_counts(spark, root, STREAMS).collect()}
    assert counts == {"sign-ins": (1, 2), "carts": (1, 2), "none": (0, 0)}


def test_a_half_written_folder_is_not_landed(spark, batches):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    half = commits.Attempt(spark, root, 0)
    half.write("events", batches[0].limit(1).withColumn("event_date", F.to_date("ts")), ("event_date",))
    for number, batch in enumerate(batches):
        event_log.land_epoch(batch, number, root)
        event_log.land_epoch(batch, number, root)
    landed = event_log.landed_table(spark, root)
    assert sorted(r.event_id for r in landed.collect()) == [1, 2, 3, 4, 6, 7]
    assert landed.columns == [*schemas.WEB_EVENTS.columns, "event_date"]


def test_many_kept_events_are_written_by_many_tasks(spark, monkeypatch):
    root, written = tempfile.mkdtemp(prefix="run-", dir="/tmp"), {}
    write = commits.Attempt.write

    def counting_write(attempt, table, rows, partition_by=()):
        written[table] = rows.rdd.getNumPartitions()
        write(attempt, table, rows, partition_by)

    monkeypatch.setattr(commits.Attempt, "write", counting_write)
    rows = [event(i, i, "login", email=f"{i}@x.test") for i in range(200)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        arrivals.split_epoch(spark, received_now(log(spark, *rows), 0), 0, root)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert written["kept"] > 1
