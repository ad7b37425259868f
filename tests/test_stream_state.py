"""Keys that share one group of stream state stay apart. All events are made up for the test."""

import pandas as pd

from marketlens.streaming import carts, throttle


class State:
    """A group's state between micro-batches, as the stream functions see it."""

    exists, get, timeout = False, None, None

    def __init__(self):
        self.watermark = 0

    def getCurrentWatermarkMs(self):
        return self.watermark

    def update(self, value):
        self.exists, self.get = True, value

    def remove(self):
        self.exists, self.get = False, None

    def setTimeoutTimestamp(self, at):
        self.timeout = at


def replayed(fn, columns, batches):
    """Rows that ``fn`` yields for (watermark, events) batches of one group."""
    state, rows = State(), []
    for state.watermark, events in batches:
        frames = [pd.DataFrame(events, columns=columns)] if events else []
        for out in fn((0,), iter(frames), state):
            rows += [tuple(None if pd.isna(v) else v for v in row) for row in out.itertuples(index=False)]
    return rows, state


def test_sign_ins_of_one_group_are_counted_by_key():
    a, b = ("a@x.test", "198.51.100.1"), ("b@x.test", "198.51.100.1")
    columns = ["ts_ms", "event_id", "email", "ip_address", "ok", "invalid"]
    failures = [(1000 * i, i, *a, False, False) for i in range(1, 6)]
    others = [(1500, 11, *b, False, False), (6000, 12, *a, True, False), (7000, 13, *b, True, False)]
    rows, state = replayed(throttle.make_throttle_fn(), columns, [(0, others + failures), (6500, []), (9000, [])])
    assert [(r[0], r[4], r[5]) for r in rows] == [
        (1, "failed", 1), (11, "failed", 1), (2, "failed", 2), (3, "failed", 3), (4, "failed", 4), (5, "failed", 5),
        (12, "blocked", 5), (13, "success", None),
    ]
    assert state.exists and state.timeout == 7000


def test_carts_of_one_group_are_replayed_by_cart():
    columns = ["ts_ms", "event_id", "cart_id", "kind", "listing_id", "quantity", "stock"]
    add, put, clear = 0, 1, 2
    events = [
        (1000, 1, 7, add, 70, 9, 4), (2000, 2, 8, add, 80, 1, 5), (3000, 3, 7, put, 71, 2, None),
        (4000, 4, 8, clear, 0, 0, None), (5000, 5, 8, add, 81, 1, None),
    ]
    rows, state = replayed(carts.cart_fn, columns, [(0, events), (2500, []), (9000, events[:0])])
    assert sorted(rows[:2]) == [(7, 70, 4), (8, 80, 1)]
    assert sorted(rows[2:], key=str) == [(7, 70, 4), (7, 71, 2), (8, None, None)]
    assert state.exists
