"""Plain one-at-a-time models of the order-dependent jobs, for tests.

Each model handles events or requests one by one, exactly as the site
would, over pandas frames. They are slow by design and only used to check
the Spark jobs on test-sized data.
"""

from __future__ import annotations

import pandas as pd


def replay_carts(events: pd.DataFrame, addable: dict[int, int]) -> dict[tuple[int, int], int]:
    """Final cart lines from cart events; ``addable`` maps listing id to stock."""
    ev = events[events.event_type.isin(["cart_add", "cart_set", "cart_clear"])]
    ev = ev.drop_duplicates("event_id")
    ev = ev[ev.cart_id.notna()]
    ev = ev.sort_values(["ts", "event_id"])
    carts: dict[int, dict[int, int]] = {}
    for e in ev.itertuples(index=False):
        cart = carts.setdefault(int(e.cart_id), {})
        if e.event_type == "cart_clear":
            cart.clear()
            continue
        if pd.isna(e.listing_id):
            continue
        lid = int(e.listing_id)
        q = 0 if pd.isna(e.quantity) else int(e.quantity)
        if e.event_type == "cart_add":
            if lid not in addable:
                continue
            cart[lid] = cart.get(lid, 0) + min(max(1, q), addable[lid])
        else:
            if q <= 0:
                cart.pop(lid, None)
            else:
                cart[lid] = q
    return {(c, l): q for c, lines in carts.items() for l, q in lines.items()}


def allocate_serial(lines: pd.DataFrame, rule: str = "reference"):
    """Handle orders one at a time.

    ``lines``: request_id, ts, listing_id, quantity, stock. Returns
    (outcome per request_id, line_status per (request_id, listing_id),
    final stock and sold flag per listing).
    """
    stock = lines.groupby("listing_id").stock.first().to_dict()
    sold = {lid: False for lid in stock}
    outcomes, status = {}, {}
    order = lines[["request_id", "ts"]].drop_duplicates().sort_values(["ts", "request_id"])
    by_req = {rid: g for rid, g in lines.groupby("request_id")}
    for rid in order.request_id:
        g = by_req[rid]
        remaining = [(int(r.listing_id), int(r.quantity)) for r in g.itertuples() if not sold[r.listing_id]]
        for r in g.itertuples():
            if sold[r.listing_id]:
                status[(rid, int(r.listing_id))] = "dropped"
        if not remaining:
            outcomes[rid] = "empty"
            continue
        if any(q > stock[l] for l, q in remaining):
            outcomes[rid] = "short"
            for l, _ in remaining:
                status[(rid, l)] = "not_taken"
            continue
        outcomes[rid] = "placed"
        for l, q in remaining:
            stock[l] -= q
            status[(rid, l)] = "taken"
            if (rule == "reference" and stock[l] - q <= 0) or (rule == "zero" and stock[l] <= 0):
                sold[l] = True
    return outcomes, status, stock, sold


def throttle_serial(events: pd.DataFrame, window_s: int = 900, max_failures: int = 5,
                    day_s: int = 86_400):
    """Replay login events across all keys in global (ts, event_id) order.

    Returns (outcome and state per event_id, stored rows per key), applying
    the purge of stale rows before every attempt that is not invalid.
    """
    ev = events[events.event_type == "login"].drop_duplicates("event_id").copy()
    ev["key_email"] = ev.email.map(
        lambda e: None if e is None or pd.isna(e) else e.strip(" \t\n\r\x0b\x00").lower())
    ev["ts_s"] = ev.ts.map(lambda x: int(pd.Timestamp(x).timestamp()))
    ev = ev.sort_values(["ts_s", "event_id"])
    state: dict = {}
    stored: dict = {}
    out = {}
    for e in ev.itertuples(index=False):
        key = (e.key_email, e.ip_address)
        if not e.key_email or e.has_password is not True:
            st = state.get(key)
            out[e.event_id] = ("invalid",) + (st if st else (None, None, None))
            continue
        for k in [k for k, row in stored.items()
                  if (row["lock"] if row["lock"] is not None else row["last"]) < e.ts_s - day_s]:
            del stored[k]
        st = state.get(key)
        if st and st[2] is not None and st[2] > e.ts_s:
            outcome = "blocked"
        elif e.credentials_ok is True:
            outcome = "success"
            state.pop(key, None)
            stored.pop(key, None)
        else:
            outcome = "failed"
            if st is None or e.ts_s - st[1] > window_s:
                st = (1, e.ts_s, None)
            else:
                c = st[0] + 1
                st = (c, e.ts_s, e.ts_s + window_s if c >= max_failures else None)
            state[key] = st
            if key in stored:
                stored[key].update(count=st[0], last=st[1], lock=st[2])
            else:
                stored[key] = dict(count=st[0], last=st[1], lock=st[2], created=e.ts_s)
        st = state.get(key)
        out[e.event_id] = (outcome,) + (st if st else (None, None, None))
    return out, stored
