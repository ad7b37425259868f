"""Passages that several documents share, word for word or nearly.

For a random order of all shingles, a text falls into compact windows: around
each shingle, the widest stretch in which it comes first. Two documents that
share a long passage have the same shingle first in it, so windows of at least
a passage's length meet under that shingle and the words that follow or precede
it. Several orders make it likely that edits are survived. Documents that meet
are laid side by side, runs of words that agree are followed across edits, and
the stretches they form are measured as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.arrow_text import ALPHANUMERIC, Words, find_words, mix, shingles, text_slices
from marketlens.llm.linking import sent_if_small
from marketlens.sources.sinks import checkpointed

SHINGLE_WORDS = 5
#: Shortest passage in words, and the Jaccard similarity of the shingles of both sides.
PASSAGE_WORDS = 50
SIMILAR = 0.8
#: The fewest shingles that two similar passages have in common.
LEAST_SHARED = int(2 * SIMILAR * (PASSAGE_WORDS - SHINGLE_WORDS + 1) / (1 + SIMILAR))
#: Random orders of shingles.
ORDERS = 3
#: Documents meet when so many words agree on one side of a window's first shingle. Of those
#: that do, neighbours agree in the wider stretch as well if any others do.
NEAR_WORDS, WIDE_WORDS = 16, 25
#: Words that repeat themselves look alike at every turn. So many words apart, places still lie in every passage of them.
REPEAT_WORDS = 32
#: Each further step reaches so many times as far among the places of a key.
FURTHER = 4

PASSAGES = "doc_id bigint, start bigint, n_words bigint, other_doc bigint, other_start bigint"


def compact_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Positions whose value is the least in a stretch of ``width`` or more; the leftmost of equal ones.

    A value of 0 ends every stretch.
    """
    n = len(values)
    least = [np.concatenate([[0], values, [0]]).astype(np.uint64)]
    while len(least[-1]) > 1 << (len(least) - 1) and (least[-1] > 0).any():
        step = 1 << (len(least) - 1)
        least.append(np.minimum(least[-1][:-step], least[-1][step:]))
    at = np.arange(1, n + 1)[values > 0]
    half = (width // 2).bit_length() - 1  # one side of a centre has half of the stretch at least
    if half < len(least):
        table, own = least[half], least[0][at]
        right = table[np.minimum(at, len(table) - 1)] == own
        left = table[np.maximum(at - (1 << half) + 1, 0)] == own
        at = at[right | left]
    own, begin, end = least[0][at], at.copy(), at + 1
    for k in reversed(range(len(least))):
        table, step = least[k], 1 << k
        back = begin - step
        further = (back >= 0) & (table[np.clip(back, 0, len(table) - 1)] > own)
        begin = np.where(further, back, begin)
        further = (end < len(table)) & (table[np.minimum(end, len(table) - 1)] >= own)
        end = np.where(further, end + step, end)
    return at[end - begin >= width] - 1


def _runs(hashes: np.ndarray, first: np.ndarray, row: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Hash of ``size`` words from each position, as far as its row reaches on both sides."""
    inside = np.clip(at, first[row], np.maximum(first[row + 1] - size, first[row]))
    total = np.zeros(len(at), np.uint64)
    for k in range(size):
        total = mix(total + hashes[np.minimum(inside + k, first[row + 1] - 1)])
    return total


def _spread(row: np.ndarray, at: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Which places to keep where a text repeats itself: both ends of the repetition, and one every ``REPEAT_WORDS``."""
    if not len(at):
        return np.zeros(0, bool)
    again = (row[1:] == row[:-1]) & (near[1:] == near[:-1]) & (np.diff(at) <= NEAR_WORDS)
    first, last = np.append(True, ~again), np.append(~again, True)
    begin = at[np.maximum.accumulate(np.where(first, np.arange(len(at)), 0))]
    turn = (at - begin) // REPEAT_WORDS
    return first | last | np.append(True, turn[1:] != turn[:-1])


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, text in text_slices(batches, "text"):
        words = find_words(text, ALPHANUMERIC, True)
        hashes, whole = shingles(words, SHINGLE_WORDS)
        columns = []
        for order in range(ORDERS):
            values = np.where(whole, mix(hashes ^ np.uint64(order + 1)) | np.uint64(1), np.uint64(0))
            at = compact_windows(values, PASSAGE_WORDS - SHINGLE_WORDS + 1) if len(values) else np.zeros(0, np.int64)
            row = np.searchsorted(words.first, at, "right") - 1
            for side in range(2):
                near, wide = (
                    _runs(words.hashes, words.first, row, at + (SHINGLE_WORDS - n) * side, n) for n in (NEAR_WORDS, WIDE_WORDS)
                )
                kept = _spread(row, at, near)
                columns.append(tuple(c[kept] for c in (row, at - words.first[row], mix(near + np.uint64(side)), wide)))
        row, at, near, wide = (np.concatenate(c) for c in zip(*columns))
        yield pa.RecordBatch.from_arrays(
            [pa.array(near.view(np.int64)), pa.array(wide.view(np.int64)), batch.column("doc_id").cast(pa.int64()).take(pa.array(row)), pa.array(at, pa.int64())],
            names=["key", "wide", "doc_id", "at"],
        )


def _agreeing(one: np.ndarray, other: np.ndarray) -> int:
    """How many words two texts have in common from their beginnings on."""
    n, at, step = min(len(one), len(other)), 0, 64
    while at < n:
        differ = np.flatnonzero(one[at : min(at + step, n)] != other[at : min(at + step, n)])
        if len(differ):
            return at + int(differ[0])
        at, step = at + step, 4 * step
    return n


def _next_shared(one: np.ndarray, other: np.ndarray, furthest: int) -> tuple[int, int] | None:
    """Places of the first shingle that both have, by the sum of the places, which is at most ``furthest``."""
    size = 32
    while True:
        if size <= 128:  # comparing all with all is faster than sorting so few
            i, j = np.nonzero(one[:size, None] == other[None, :size])
            order = np.argsort(one[i], kind="stable") if len(i) > 1 else slice(None)
            i, j = i[order], j[order]
        else:
            _, i, j = np.intersect1d(one[:size], other[:size], return_indices=True)
        if len(i):
            k = int(np.argmin(i + j))
            if i[k] + j[k] <= min(size, furthest):
                return int(i[k]), int(j[k])
        if size >= min(furthest, max(len(one), len(other))):
            return None
        size *= 4


def _shared(signs: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which of ``signs`` are among ``others``."""
    if not len(others):
        return np.zeros(len(signs), bool)
    others = np.sort(others)
    return others[np.minimum(np.searchsorted(others, signs), len(others) - 1)] == signs


def _ahead(shared: np.ndarray) -> np.ndarray:
    """How far the next shared place is from each place and from the end, where it is out of reach."""
    at = np.arange(len(shared) + 1)
    places = np.append(np.where(shared, at[:-1], 1 << 40), 1 << 40)
    return np.minimum.accumulate(places[::-1])[::-1] - at


def _walk(
    one: np.ndarray, other: np.ndarray, i: int, j: int, signs: tuple[np.ndarray, np.ndarray], ahead: tuple[np.ndarray, np.ndarray]
) -> list[tuple[int, int, int]]:
    """Runs (place, other place, words) that agree from a shared shingle at (i, j) to the right.

    After an edit the next run may be at another shift. Similar passages have at most
    a quarter as many shingles of their own as shared ones, so a wider gap ends the walk.
    """
    furthest = int(min(len(one), len(other)) * (1 / SIMILAR - 1))
    runs = []
    while True:
        n = _agreeing(one[i:], other[j:])
        runs.append((i, j, n))
        i, j = i + n, j + n
        # no shingle that both have is nearer than this
        skip_i, skip_j = (int(a[min(at, len(a) - 1)]) for a, at in zip(ahead, (i, j)))
        if skip_i + skip_j > furthest:
            return runs
        i, j = i + skip_i, j + skip_j
        gap = _next_shared(signs[0][i:], signs[1][j:], furthest - skip_i - skip_j)
        if gap is None:
            return runs
        i, j = i + gap[0], j + gap[1]


def _similar_stretches(runs: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """Longest stretches (begin, end, other begin, other end) of a chain of runs that are similar as a whole."""
    i, j, n = runs.T
    shared = np.concatenate([[0], np.cumsum(n - SHINGLE_WORDS + 1)]) * (1 + SIMILAR)
    # runs a to b are similar if upto[b] >= before[a]
    before = shared[:-1] - SIMILAR * (i + j) - 1e-6
    upto = shared[1:] - SIMILAR * (i + j + 2 * (n - SHINGLE_WORDS + 1))
    parts = [(0, len(runs))]
    while parts:
        low, high = parts.pop()
        best = np.maximum.accumulate(upto[low:high][::-1])[::-1]
        last = low + np.searchsorted(-best, -before[low:high], "right") - 1
        words = np.minimum(i[last] + n[last] - i[low:high], j[last] + n[last] - j[low:high])
        k = int(np.argmax(words))
        if words[k] < PASSAGE_WORDS:
            continue
        a, b = low + k, int(last[k])
        yield int(i[a]), int(i[b] + n[b]), int(j[a]), int(j[b] + n[b])
        parts += [part for part in ((low, a), (b + 1, high)) if part[0] < part[1]]


def passages_of_pair(one: np.ndarray, other: np.ndarray, places: list[tuple[int, int]]) -> set[tuple[int, int, int, int]]:
    """Similar passages (begin, end, other begin, other end) of two texts around ``places``.

    At a place the texts share a shingle, or their ends are near: then the words that made them
    meet stand at another shift, and the next shingle that both have is taken.
    """
    signs = tuple(shingles(Words(t, np.array([0, len(t)]), t, t), SHINGLE_WORDS)[0] for t in (one, other))
    shared = _shared(*signs), _shared(*signs[::-1])
    if min(np.count_nonzero(s) for s in shared) < LEAST_SHARED:
        return set()
    back, ahead, ahead_back = tuple(s[::-1] for s in signs), tuple(map(_ahead, shared)), tuple(_ahead(s[::-1]) for s in shared)
    walked: list[tuple[int, int, int]] = []
    found = set()
    for i, j in places:
        if signs[0][i] != signs[1][j]:
            gap = _next_shared(signs[0][i:], signs[1][j:], NEAR_WORDS)
            if gap is None:
                continue
            i, j = i + gap[0], j + gap[1]
        if any(a <= i < a + n and i - a == j - b for a, b, n in walked):
            continue
        if any(a <= i < b for a, b, _, _ in found) and any(c <= j < d for _, _, c, d in found):
            continue  # text that repeats itself agrees at many shifts; one passage says so
        right = _walk(one, other, i, j, signs, ahead)
        left = _walk(one[::-1], other[::-1], len(back[0]) - 1 - i, len(back[1]) - 1 - j, back, ahead_back)
        left = [(len(one) - a - n, len(other) - b - n, n) for a, b, n in reversed(left)]
        a, b, n = left.pop()
        runs = [*left, (a, b, n + right[0][2] - SHINGLE_WORDS), *right[1:]]
        walked += runs
        found.update(_similar_stretches(np.array(runs)))
    return found


def _texts(batch: pa.RecordBatch, column: str) -> Iterator[np.ndarray]:
    for _, text in text_slices([batch], column):
        words = find_words(text, ALPHANUMERIC, True)
        yield from np.split(words.hashes, words.first[1:-1])


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        pairs = zip(*(batch.column(c).to_pylist() for c in ("doc_id", "other_doc", "places")))
        for (doc, other, places), one, two in zip(pairs, _texts(batch, "text"), _texts(batch, "other_text")):
            for a, b, c, d in passages_of_pair(one, two, [(p["at"], p["other_at"]) for p in places]):
                found.append((doc, a, b - a, other, c))
                found.append((other, c, d - c, doc, a))
        names = [c.split()[0] for c in PASSAGES.split(", ")]
        yield pa.RecordBatch.from_pydict({n: pa.array([f[i] for f in found], pa.int64()) for i, n in enumerate(names)})


def _compared(docs: DataFrame, met: DataFrame) -> DataFrame:
    """``PASSAGES`` of the documents of ``met`` (doc_id, at, other (doc_id, at)), each pair of documents laid side by side once."""
    here, there = F.struct("doc_id", "at"), F.col("other")
    pairs = checkpointed(
        met.where("other.doc_id != doc_id").select(F.greatest(here, there).alias("a"), F.least(here, there).alias("b"))
        .groupBy(F.col("a.doc_id").alias("doc_id"), F.col("b.doc_id").alias("other_doc"))
        .agg(F.collect_set(F.struct("a.at", F.col("b.at").alias("other_at"))).alias("places"))  # at most a document's places
    )
    ids = checkpointed(pairs.select(F.explode(F.array("doc_id", "other_doc")).alias("doc_id")).distinct())
    texts = docs.join(sent_if_small(ids), "doc_id")
    side_by_side = pairs.join(texts, "doc_id").join(texts.toDF("other_doc", "other_text"), "other_doc")
    return checkpointed(side_by_side.select("doc_id", "other_doc", "places", "text", "other_text").mapInArrow(_measure, PASSAGES))


def shared_passages(docs: DataFrame) -> DataFrame:
    """Passages of ``docs`` (doc_id, text) that other documents have as well.

    One row for each: doc_id, start and n_words (in words from 0), and the
    document with the smallest doc_id that it was found in, with its start
    there. Documents that share nothing, are shorter than a passage, or have no
    text have no row. Of a passage in many documents, each is compared with two
    others first. Places that no passage covers by then are compared with more
    and more of the others, until one does or none is left.
    """
    docs = docs.select("doc_id", "text")
    anchors = docs.mapInArrow(_anchors, "key bigint, wide bigint, doc_id bigint, at bigint")
    under_key = Window.partitionBy("key")
    in_order = under_key.orderBy("wide", "doc_id", "at")
    place = F.struct("doc_id", "at")
    places = checkpointed(
        anchors.withColumn("first", F.min(place).over(under_key)).withColumn("last", F.max("doc_id").over(under_key))
        .where("first.doc_id < last")
        .select(
            "key", "doc_id", "at", "first", F.lag(place).over(in_order).alias("previous"),
            F.row_number().over(in_order).alias("rank"), F.count("*").over(under_key).alias("size"),
        )
    )
    found = _compared(docs, places.select("doc_id", "at", F.explode(F.array("first", "previous")).alias("other")))
    left, near = places.select("key", "doc_id", "at", "rank", "size"), 2
    members = places.select("key", F.col("rank").alias("met"), place.alias("other"))
    while True:
        covered = found.select(F.col("doc_id").alias("in_doc"), "start", "n_words").distinct()
        within = (F.col("doc_id") == F.col("in_doc")) & F.col("at").between(F.col("start"), F.col("start") + F.col("n_words") - 1)
        left = checkpointed(left.where(F.col("size") >= 2 * near).join(covered, within, "left_anti"))
        if left.isEmpty():
            break
        # both neighbours at each distance on the ring of a key's places
        distance = F.explode(F.sequence(F.lit(near), F.least(F.lit(near * FURTHER - 1), F.floor(F.col("size") / 2).cast("int"))))
        met = (
            left.withColumn("distance", distance).withColumn("turn", F.explode(F.array(F.lit(1), F.lit(-1))))
            .withColumn("met", (F.pmod(F.col("rank") - 1 + F.col("turn") * F.col("distance"), F.col("size")) + 1).cast("int"))
            .join(members, ["key", "met"]).select("doc_id", "at", "other")
        )
        found, near = found.union(_compared(docs, met)), near * FURTHER
    return (
        found.groupBy("doc_id", "start", "n_words")
        .agg(F.min(F.struct("other_doc", "other_start")).alias("other"))
        .select("doc_id", "start", "n_words", "other.*")
    )
