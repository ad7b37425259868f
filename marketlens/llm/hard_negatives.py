"""Hard negatives: for an anchor and a similar item of its label, items of other labels that score nearly as high.

Scores are exact inner products of integer vectors, found by table lookup. For
each group of eight dimensions an anchor gets the sums of all 256 subsets of
its components. The other vector is cut into bit planes; a byte of a plane says
which components have that bit, so it is an index into the group's table, and
doubling the total between planes gives each plane its weight.

Anchors grow with the table, so they are taken in blocks of a fixed number.
Each task sees a part of all vectors and keeps the best few for each anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.sources.sinks import checkpointed

#: Anchors sent to every task at once. With 64 dimensions they take 8 MB.
BLOCK_ANCHORS = 16_384
#: Anchors and other vectors scored together, so that tables and scores stay in the processor's cache.
ANCHORS, VECTORS = 128, 1024

FOUND = "anchor_id bigint, place int, vec_id bigint, score bigint"


class Anchors(NamedTuple):
    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray


def _integers(vectors: pa.Array, width: int, scale: int) -> np.ndarray:
    """floor(scale * x) of each component; rows are cut or filled with zeros to ``width``."""
    sizes = np.diff(vectors.offsets.to_numpy())
    flat = np.floor(vectors.flatten().to_numpy().astype(np.float64) * scale)
    row = np.repeat(np.arange(len(sizes)), sizes)
    column = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out = np.zeros((len(sizes), width))
    inside = column < width
    out[row[inside], column[inside]] = flat[inside]
    if np.abs(out).max(initial=0) >= 2**62:
        raise ValueError("a component is too large for 64-bit scores")
    return out.astype(np.int64)


def subset_sums(values: np.ndarray) -> np.ndarray:
    """sums[group, byte, anchor]: the anchor's components of the group whose bits are set in the byte."""
    groups = values.T.reshape(-1, 8, len(values))
    sums = np.zeros((len(groups), 256, len(values)), values.dtype)
    for bit in range(8):
        half = 1 << bit
        sums[:, half : 2 * half] = sums[:, :half] + groups[:, bit, None]
    return sums


def bit_planes(values: np.ndarray) -> np.ndarray:
    """planes[bit, group, vector]: bytes of the two's complement bits, the sign's plane last."""
    n_bits = int(max(values.max(initial=0), ~values.min(initial=0))).bit_length() + 1
    bits = (values.T[None] >> np.arange(n_bits)[:, None, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=1, bitorder="little")


def inner_products(planes: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """scores[vector, anchor], from the highest plane down."""
    total = np.zeros((planes.shape[2], sums.shape[2]), sums.dtype)
    looked_up = np.empty_like(total)
    for number, plane in enumerate(planes[::-1]):
        total += total
        for table, index in zip(sums, plane):
            np.take(table, index, axis=0, out=looked_up, mode="clip")
            total += looked_up
        if number == 0:
            np.negative(total, out=total)
    return total


def _best(found: np.ndarray, n: int) -> np.ndarray:
    """The first ``n`` of rows (score, vec_id, anchor) of each anchor; equal rows count once."""
    score, vec_id, anchor = found
    found = found[:, np.lexsort((vec_id, -score, anchor))]
    new = np.append(True, (found[:, 1:] != found[:, :-1]).any(axis=0))[: found.shape[1]]
    found = found[:, new]
    return found[:, np.arange(found.shape[1]) - np.searchsorted(found[2], found[2]) < n]


def _search(
    batches: Iterator[pa.RecordBatch], anchors: Anchors, low: np.ndarray, high: np.ndarray, same: bool, n: int, scale: int
) -> Iterator[pa.RecordBatch]:
    """The task's best ``n`` vectors for each anchor and place with low[place, anchor] <= score <= high[place, anchor].

    ``same`` asks for other rows of the anchor's label, else for rows of other labels.
    """
    width = anchors.values.shape[1]
    kept: dict[tuple[int, int], np.ndarray] = {}
    low = low.copy()
    for batch in batches:
        ids, labels = batch.column("vec_id").to_numpy(), batch.column("label").to_numpy()
        values = _integers(batch.column("embedding"), width, scale)
        bound = width * int(np.abs(values).max(initial=0)) * int(np.abs(anchors.values).max(initial=0))
        if bound >= 2**62:
            raise ValueError("the vectors are too large for 64-bit scores")
        parts = [(at, bit_planes(values[at : at + VECTORS])) for at in range(0, len(ids), VECTORS)]
        for first in range(0, len(anchors.ids), ANCHORS):
            block = slice(first, first + ANCHORS)
            sums = subset_sums(anchors.values[block].astype(np.int32 if bound < 2**30 else np.int64))
            for at, planes in parts:
                part = slice(at, at + VECTORS)
                scores = inner_products(planes, sums)
                fits = (labels[part, None] == anchors.labels[block]) == same
                fits &= ids[part, None] != anchors.ids[block]
                for place in range(len(low)):
                    vector, anchor = np.nonzero(fits & (scores >= low[place, block]) & (scores <= high[place, block]))
                    if not len(vector):
                        continue
                    found = np.stack([scores[vector, anchor].astype(np.int64), ids[part][vector], anchor + first])
                    before = kept.get((place, first), found[:, :0])
                    kept[place, first] = best = _best(np.concatenate([before, found], axis=1), n)
                    last = np.arange(best.shape[1]) - np.searchsorted(best[2], best[2]) == n - 1
                    low[place, best[2, last]] = best[0, last]
    for (place, _), (score, vec_id, anchor) in kept.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchors.ids[anchor]), pa.array(np.full(len(anchor), place), pa.int32()), pa.array(vec_id), pa.array(score)],
            names=["anchor_id", "place", "vec_id", "score"],
        )


def _first(found: DataFrame, n: int) -> DataFrame:
    """The first ``n`` of all tasks' vectors for each anchor and place, with their rank."""
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.dense_rank().over(order)).where(F.col("rank") <= n).distinct()


def mine(
    vectors: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 5, least_percent: int = 80, scale: int = 256
) -> DataFrame:
    """Hard negatives for each anchor and each of its positives.

    ``vectors`` has vec_id, label and embedding; components count as
    floor(scale * x), a score is the integer inner product with the anchor, and
    equal scores are ordered by vec_id. An anchor's positives are the
    ``n_positives`` best other rows of its label. A positive's negatives are the
    ``n_negatives`` best rows of other labels that score at most as high as the
    positive and at least ``least_percent`` percent of it. All rows are searched.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score. Rows take no part if the id, label, vector or a component is
    null or a component is not finite. Equal rows count once; an anchor's id with several
    rows asks with its smallest label and vector. In vectors of unequal length
    the missing components count as zero. Scores beyond 64 bits are an error.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    usable = usable.select("vec_id", F.col("label").cast("bigint").alias("label"), "embedding")
    asking = usable.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row"))
    asking = checkpointed(asking.select("vec_id", "row.*"))
    n_blocks = max(1, -(-asking.count() // BLOCK_ANCHORS))
    block_of = F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks))
    results = [
        _mine_block(usable, asking.where(block_of == block), n_positives, n_negatives, least_percent, scale)
        for block in range(n_blocks)
    ]
    mined = results[0]
    for result in results[1:]:
        mined = mined.union(result)
    return mined


def _mine_block(
    usable: DataFrame, asking: DataFrame, n_positives: int, n_negatives: int, least_percent: int, scale: int
) -> DataFrame:
    """``mine`` for the anchors of one block, whose vectors and positives fit in memory."""
    rows = asking.orderBy("vec_id").toArrow().combine_chunks()
    embedding = pa.chunked_array(rows.column("embedding")).combine_chunks()
    width = -(-int(np.diff(embedding.offsets.to_numpy()).max(initial=1)) // 8) * 8
    anchors = Anchors(
        rows.column("vec_id").to_numpy(), rows.column("label").to_numpy(), _integers(embedding, max(width, 8), scale)
    )
    sent = usable.sparkSession.sparkContext.broadcast(anchors)

    def search(low: np.ndarray, high: np.ndarray, same: bool, n: int) -> DataFrame:
        return _first(usable.mapInArrow(lambda batches: _search(batches, sent.value, low, high, same, n, scale), FOUND), n)

    n_anchors, limit = len(anchors.ids), np.iinfo(np.int64).max
    everything = np.full((1, n_anchors), limit)
    positives = checkpointed(search(-everything, everything, True, n_positives))
    found = positives.select("anchor_id", "rank", "score").toArrow()
    score, anchor = found.column("score").to_numpy(), np.searchsorted(anchors.ids, found.column("anchor_id").to_numpy())
    place = found.column("rank").to_numpy() - 1
    low, high = np.full((n_positives, n_anchors), limit), np.full((n_positives, n_anchors), -limit)
    low[place, anchor] = -(-least_percent * score // 100)
    high[place, anchor] = score
    negatives = search(low, high, False, n_negatives)
    positives = positives.select(
        "anchor_id", (F.col("rank") - 1).alias("place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")
    )
    return checkpointed(
        negatives.join(positives, ["anchor_id", "place"]).select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        )
    )
