"""Groups of similar sets, from candidate groups to connected components.

Near-duplicate search puts sets that may be similar under a common key. Here
all links between sets under any key are found without comparing every pair.
The members of a key are compared with one of them, the centre. Two members
that are similar to each other, though one is not similar to the centre, differ
from the centre partly in the same elements. So only members that share one of
the first elements in which they differ from the centre are compared next, and
no link is lost.

Where a centre has many members, most of them may differ from it in the same
elements. There the usual set takes the centre's place: all elements that more
than half of the members have. Few members differ from that in the same way.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.arrow_text import distinct
from marketlens.sources.sinks import checkpointed

#: What ``compare_sets`` says about each pair: whether the sets are similar, the size of b's, in how many
#: elements it differs from a's, and the first of those, of which the first ``few`` do for the set that differs less.
#: They are all there if the pair says so (``whole``).
COMPARED = "a bigint, b bigint, similar boolean, size bigint, n_apart bigint, few bigint, whole boolean, apart array<bigint>"
#: Centres with more members than these are replaced by the usual set.
MANY = 32
_ROW_BITS = 12
_ELEMENT_BITS = 64 - _ROW_BITS

#: Rows of (id, ...) that are sent to every executor; more are shuffled.
BROADCAST_ROWS = 500_000


def sent_if_small(rows: DataFrame) -> DataFrame:
    """``rows`` (a few numbers each, already stored) marked for broadcast if they are few."""
    few = rows.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return F.broadcast(rows) if few else rows


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component, its smallest reachable node, for every node of ``edges`` (a, b).

    Each step ties all larger neighbours of a node to its smallest neighbour,
    then all smaller ones, until nothing changes. Steps grow with the logarithm
    of a component's size, and no node's neighbours are ever gathered.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    state = None
    while True:
        edges = checkpointed(edges)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
        both = edges.select("high", "low").union(edges.select("low", "high")).toDF("node", "other")
        smallest = both.groupBy("node").agg(F.least(F.min("other"), "node").alias("root"))
        tied = both.where("other > node").join(smallest, "node").select(F.col("other").alias("high"), F.col("root").alias("low")).distinct()
        lowest = tied.groupBy("high").agg(F.min("low").alias("root"))
        edges = (
            tied.join(lowest, "high")
            .select(F.when(F.col("low") == F.col("root"), F.col("high")).otherwise(F.col("low")).alias("high"), F.col("root").alias("low"))
            .distinct()
        )
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.toDF("node", "component").union(roots)


def shared_keys(rows: DataFrame) -> DataFrame:
    """The rows of ``rows`` (key, node, ...) whose key has two nodes or more."""
    under_key = Window.partitionBy("key")
    return (
        rows.withColumn("_low", F.min("node").over(under_key)).withColumn("_high", F.max("node").over(under_key))
        .where("_low < _high").drop("_low", "_high")
    )


def _within(values: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which of ``values`` are in ``others``; both are sorted."""
    if not len(others):
        return np.zeros(len(values), bool)
    return others[np.minimum(np.searchsorted(others, values), len(others) - 1)] == values


def compare_sets(
    batches: Iterator[pa.RecordBatch],
    elements: Callable[[pa.RecordBatch, str], tuple[np.ndarray, np.ndarray]],
    similar: int,
) -> Iterator[pa.RecordBatch]:
    """``COMPARED`` for batches of pairs (a, b, whole, text_a, text_b).

    ``elements`` gives the row and the 64-bit hash of all elements of a column's sets. Sets
    are similar when 100 * shared elements >= ``similar`` * all elements of both.

    Of the elements in which b differs from a, those that a lacks come first, as fewer
    other sets have them. A set of n elements and one similar to it differ in at most
    n * (100 - similar) / similar, so one more than these are enough to meet.
    """
    for batch in batches:
        for begin in range(0, batch.num_rows, 1 << _ROW_BITS):
            part = batch.slice(begin, 1 << _ROW_BITS)
            one, other = (
                distinct((rows.astype(np.uint64) << np.uint64(_ELEMENT_BITS)) | (hashes >> np.uint64(_ROW_BITS)))
                for rows, hashes in (elements(part, "text_a"), elements(part, "text_b"))
            )
            lost, new = one[~_within(one, other)], other[~_within(other, one)]
            n_one, n_other, n_lost, n_new = (
                np.bincount((x >> np.uint64(_ELEMENT_BITS)).astype(np.int64), minlength=part.num_rows) for x in (one, other, lost, new)
            )
            shared, apart = n_one - n_lost, np.concatenate([new, lost])
            row = (apart >> np.uint64(_ELEMENT_BITS)).astype(np.uint16)
            order = np.argsort(row, kind="stable")
            row, apart = row[order].astype(np.int64), apart[order] & np.uint64((1 << _ELEMENT_BITS) - 1)
            n_apart = n_lost + n_new
            most = n_other * (100 - similar) // similar
            kept = np.where(part.column("whole").to_numpy(zero_copy_only=False), n_apart, np.minimum(n_apart, most + 1))
            first = np.arange(len(row)) - np.repeat(np.cumsum(n_apart) - n_apart, n_apart) < kept[row]
            ends = np.cumsum(kept)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("a"), part.column("b"), pa.array(100 * shared >= similar * (n_one + n_other - shared)),
                    pa.array(n_other), pa.array(n_apart), pa.array(most // 2 + 1), part.column("whole"),
                    pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(apart[first].view(np.int64))),
                ],
                names=[column.split()[0] for column in COMPARED.split(", ")],
            )


def against_usual(spokes: DataFrame) -> DataFrame:
    """``spokes`` (``COMPARED``, whole) with the usual set of each a's members in place of a's own.

    The elements that the fewest members have or lack come first in ``apart``.
    """
    size = spokes.groupBy("a").agg(F.count("*").alias("n"))
    held = spokes.select("a", F.explode("apart").alias("element")).groupBy("a", "element").agg(F.count("*").alias("n_with"))
    rare = F.least("n_with", F.col("n") - F.col("n_with")).alias("rare")
    held = checkpointed(held.join(size, "a").select("a", "element", rare, (2 * F.col("n_with") > F.col("n")).alias("usual")))
    # at most twice as many as members differ in on average
    usual = held.where("usual").groupBy("a").agg(F.collect_list("element").alias("usual"))
    swapped = F.when(F.col("usual").isNull(), F.col("apart")).otherwise(
        F.concat(F.array_except("apart", "usual"), F.array_except("usual", "apart"))
    )
    elements = spokes.join(usual, "a", "left").select("a", "b", F.explode_outer(swapped).alias("element"))
    ordered = elements.join(held.drop("usual"), ["a", "element"], "left").groupBy("a", "b").agg(
        F.array_sort(F.collect_list(F.when(F.col("element").isNotNull(), F.struct("rare", "element")))).alias("ordered")
    )
    return spokes.drop("apart", "n_apart").join(ordered, ["a", "b"]).select(
        "a", "b", "similar", "size", F.size("ordered").cast("bigint").alias("n_apart"), "few", "whole",
        F.slice("ordered.element", F.lit(1), (2 * F.col("few")).cast("int")).alias("apart"),
    )


def sure_links(spokes: DataFrame, similar: int) -> DataFrame:
    """Links (a, b) between members that differ so little from the usual set that they are similar.

    If two members are similar and differ from it in no common element, both are
    linked with the one that has most to spare.
    """
    spare = (100 - similar) * F.col("size") - (100 + similar) * F.col("n_apart")
    spared = spokes.select(F.col("a").alias("centre"), "b", spare.alias("spare"))
    best = spared.groupBy("centre").agg(F.max(F.struct("spare", "b")).alias("best"))
    return spared.join(best, "centre").where("b != best.b and spare + best.spare >= 0").select(F.col("best.b").alias("a"), "b")


def link_groups(
    members: DataFrame, compared: Callable[[DataFrame], DataFrame], similar: int, others: DataFrame | None = None
) -> DataFrame:
    """node and component for all nodes of ``members`` (key, node) that are similar to another one.

    ``members`` is already stored and has no repeated rows. ``compared`` takes pairs (a, b, whole) and returns
    ``COMPARED``, by the same limit ``similar``. Any two similar nodes under a common
    key are in one component, whose name is its smallest node. So are those of ``others``, more
    pairs (a < b) that may be similar; they are compared unless their groups link them already.
    """
    # what others are copies of shares most keys with them, so it is the centre
    sizes = members.groupBy("key").agg(F.count("*").alias("n"))
    met = members.join(sizes, "key").groupBy("node").agg(F.sum("n").alias("met"))
    centres = members.join(met, "node").groupBy("key").agg(F.min_by("node", F.struct(-F.col("met"), "node")).alias("a"))
    spokes = members.join(centres, "key").where("node != a").select("a", F.col("node").alias("b")).distinct()
    many = spokes.groupBy("a").agg((F.count("*") > MANY).alias("whole"))
    spokes = checkpointed(compared(checkpointed(spokes.join(many, "a").select("a", "b", "whole"))))
    links = spokes.where("similar").select("a", "b")

    open_centres = spokes.groupBy("a").agg(F.count("*").alias("n"), F.every("similar").alias("done")).where("n > 1 and not done")
    apart = spokes.join(open_centres.select("a"), "a", "left_semi")
    if not apart.where("whole").isEmpty():
        usual = checkpointed(against_usual(apart.where("whole")))
        links = links.union(sure_links(usual, similar))
        apart = apart.where("not whole").unionByName(usual)
    components = checkpointed(connected_components(links))

    apart = apart.join(components.withColumnRenamed("node", "b"), "b", "left").withColumn("component", F.coalesce("component", "b"))
    known = ("b", "size", "n_apart", "component")
    less = apart.select("a", F.posexplode(F.slice("apart", F.lit(1), F.col("few").cast("int"))).alias("place", "element"), *known)
    more = apart.select("a", F.posexplode("apart").alias("other_place", "element"), *(F.col(c).alias(f"other_{c}") for c in known))
    # all elements that two sets share come after the first of them, in both
    most_shared = F.least(F.col("n_apart") - F.col("place"), F.col("other_n_apart") - F.col("other_place"))
    pairs = less.join(more, ["a", "element"]).where(
        (F.col("component") != F.col("other_component"))
        & (F.struct("n_apart", "b") < F.struct("other_n_apart", "other_b"))
        & ((100 + similar) * (F.col("n_apart") + F.col("other_n_apart") - 2 * most_shared) <= (100 - similar) * (F.col("size") + F.col("other_size")))
        & (100 * F.least("size", "other_size") >= similar * F.greatest("size", "other_size"))
    )
    pairs = pairs.select(F.least("b", "other_b").alias("a"), F.greatest("b", "other_b").alias("b"))
    if others is not None:
        one, other = (components.toDF(name, f"component_{name}") for name in ("a", "b"))
        linked = F.col("component_a").eqNullSafe(F.col("component_b")) & F.col("component_a").isNotNull()
        pairs = pairs.union(others.join(one, "a", "left").join(other, "b", "left").where(~linked).select("a", "b"))
    pairs = checkpointed(pairs.distinct())
    late = checkpointed(compared(pairs.withColumn("whole", F.lit(False))).where("similar").select("a", "b"))
    return connected_components(late.union(components.toDF("a", "b"))) if late.count() else components
