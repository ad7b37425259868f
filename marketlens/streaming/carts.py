"""Live carts: cart events replayed as they arrive.

Kept cart events (see ``arrivals``) are joined to a fixed snapshot of the
listings that may be added (active, with existing category and seller),
then replayed per cart with ``applyInPandasWithState``. Events wait in state
until the watermark passes them and are then applied in (ts, event_id)
order with the batch replay's rules. Many carts share one group of state
(``arrivals.key_group``), as a call for each cart would cost far more than its
few events. Whenever a cart's contents change, its
full new contents are emitted (an emptied cart emits one row with no
listing), and each micro-batch upserts the changed carts into the cart
table: ``carts/epoch=N`` holds the carts changed in epoch N, and the table
is every cart's rows from its latest epoch.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from marketlens.streaming import arrivals
from marketlens.streaming.commits import Attempt, is_committed, read_committed

OUT_SCHEMA = "cart_id long, listing_id long, quantity int"
#: Of a group of carts: [cart, [[listing, quantity], ...]] of each filled cart, and the events that wait.
STATE_SCHEMA = "carts string, pending string"
_TYPES = {"cart_add": 0, "cart_set": 1, "cart_clear": 2}


def _apply(lines: dict[int, int], kind: int, listing: int, quantity: int, stock: int | None) -> None:
    if kind == 2:
        lines.clear()
    elif kind == 0:
        if stock is not None:
            lines[listing] = lines.get(listing, 0) + min(max(1, quantity), stock)
    elif quantity <= 0:
        lines.pop(listing, None)
    else:
        lines[listing] = quantity


def cart_fn(key, pdfs, state):
    carts_js, pending_js = state.get if state.exists else ("[]", "[]")
    carts = {cart_id: dict(lines) for cart_id, lines in json.loads(carts_js)}
    pending = json.loads(pending_js)
    known = {p[1] for p in pending}
    for pdf in pdfs:
        stock = [None if pd.isna(s) else int(s) for s in pdf["stock"].tolist()]
        columns = (pdf[c].tolist() for c in ("ts_ms", "event_id", "cart_id", "kind", "listing_id", "quantity"))
        for event in zip(*columns, stock):
            if event[1] not in known:
                known.add(event[1])
                pending.append(event)
    wm = state.getCurrentWatermarkMs()
    due = sorted((p for p in pending if p[0] < wm), key=lambda p: (p[0], p[1]))
    rest = [p for p in pending if p[0] >= wm]
    before = {cart_id: dict(carts.get(cart_id, {})) for cart_id in {p[2] for p in due}}
    for _, _, cart_id, *change in due:
        _apply(carts.setdefault(cart_id, {}), *change)
    rows = []
    for cart_id, old in before.items():
        if carts[cart_id] != old:
            rows += [(cart_id, *line) for line in sorted(carts[cart_id].items())] or [(cart_id, None, None)]
    filled = [[cart_id, list(lines.items())] for cart_id, lines in carts.items() if lines]
    if not filled and not rest:
        state.remove()
    else:
        state.update((json.dumps(filled), json.dumps(rest)))
        if rest:
            state.setTimeoutTimestamp(max(min(p[0] for p in rest), wm + 1))
    if rows:
        yield pd.DataFrame({
            name: pd.array(values, dtype)
            for name, dtype, values in zip(("cart_id", "listing_id", "quantity"), ("Int64", "Int64", "Int32"), zip(*rows))
        })


def cart_events_stream(kept: DataFrame, addable: DataFrame) -> DataFrame:
    """Kept cart events with the listing's stock for adds (null when not addable)."""
    ev = kept.filter(F.col("event_type").isin(*_TYPES) & F.col("cart_id").isNotNull())
    ev = ev.filter((F.col("event_type") == "cart_clear") | F.col("listing_id").isNotNull())
    kind = F.when(F.col("event_type") == "cart_add", 0).when(F.col("event_type") == "cart_set", 1) \
        .otherwise(2)
    joined = ev.join(addable.withColumnRenamed("stock", "_stock"), "listing_id", "left")
    return joined.select(
        "event_id", "ts", "cart_id",
        # without nulls, so that pandas keeps them whole numbers
        F.coalesce("listing_id", F.lit(0)).alias("listing_id"), F.coalesce("quantity", F.lit(0)).alias("quantity"),
        F.unix_millis("ts").alias("ts_ms"), kind.alias("kind"),
        F.when(F.col("event_type") == "cart_add", F.col("_stock")).alias("stock"),
    )


def upsert_carts(batch: DataFrame, epoch: int, root: str) -> None:
    """Write the carts that changed in one micro-batch, unless it is committed."""
    root = f"{root}/cart_table"
    if is_committed(batch.sparkSession, root, epoch):
        return
    attempt = Attempt(batch.sparkSession, root, epoch)
    attempt.write("carts", batch)
    attempt.commit()


def cart_stream(spark: SparkSession, events_dir: str, root: str, addable: DataFrame,
                max_files_per_trigger: int = 16, delay: str = "3 days 1 second") -> DataFrame:
    """Run both stages over every available event file; return the cart table.

    ``addable`` (listing_id, stock) is read once as a fixed snapshot and
    joined to each micro-batch; Spark picks the join by its measured size.
    """
    arrivals.run_arrivals(spark, events_dir, root, tuple(_TYPES),
                          max_files_per_trigger=max_files_per_trigger)
    snapshot = addable.select("listing_id", "stock").persist()
    events = cart_events_stream(arrivals.kept_stream(spark, root), snapshot).withWatermark("ts", delay)
    changes = events.withColumn("key_group", arrivals.key_group("cart_id")).groupBy("key_group").applyInPandasWithState(
        cart_fn, OUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout
    )
    query = (
        changes.writeStream
        .option("checkpointLocation", f"{root}/_checkpoint_carts")
        .foreachBatch(lambda df, epoch: upsert_carts(df, epoch, root))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return cart_table(spark, root)


def cart_table(spark: SparkSession, root: str) -> DataFrame:
    """Latest contents of every cart: rows of its most recent epoch, emptied carts left out."""
    df = read_committed(spark, f"{root}/cart_table", "carts", T.StructType.fromDDL(OUT_SCHEMA))
    latest = df.withColumn("_last", F.max("epoch").over(Window.partitionBy("cart_id")))
    return latest.filter((F.col("epoch") == F.col("_last")) & F.col("listing_id").isNotNull()).select(
        "cart_id", "listing_id", "quantity"
    )
