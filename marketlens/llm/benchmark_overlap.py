"""Benchmark passages that stand word for word in training documents.

Each task sorts the suffixes of its documents, word by word, into suffix
arrays, and looks up every window of the benchmark by binary search. That finds
all places of all windows; neighbouring ones are joined to the longest verbatim
matches. Documents never leave their task: nothing is shuffled, and a passage
that a third of all documents share costs no more than any other text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.arrow_text import (
    ALPHANUMERIC,
    Text,
    find_words,
    text_slices,
)

WINDOW = 10

#: Words of one suffix array. Ranks and positions must fit in 21 bits each.
ARRAY_WORDS = (1 << 21) - 64
_CODE_SHIFT = np.uint64(43)
_LOW = np.uint64((1 << 21) - 1)

#: Benchmark text that is sent to the executors at once; more goes in several passes.
BLOCK_BYTES = 32 << 20

MATCHES = "array<struct<item_id:string,start:bigint,n_words:bigint>>"
_MATCH_TYPE = pa.list_(pa.struct([("item_id", pa.string()), ("start", pa.int64()), ("n_words", pa.int64())]))


class Windows(NamedTuple):
    """The benchmark's windows. Row i of ``words`` has the first size[i] places filled."""

    words: np.ndarray
    size: np.ndarray
    item: np.ndarray
    offset: np.ndarray
    item_ids: list[str]


def benchmark_windows(items: list[tuple[str, str | None]]) -> Windows:
    """All runs of ``WINDOW`` words of each item; an item of fewer words is one window."""
    texts = [(text or "").encode() for _, text in items]
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)]).astype(np.int64)
    words = find_words(Text(data, offsets), ALPHANUMERIC, True)
    count = np.diff(words.first)
    windows = np.where(count > 0, np.maximum(count - WINDOW + 1, 1), 0)
    item = np.repeat(np.arange(len(items)), windows)
    offset = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
    size = np.minimum(count[item], WINDOW)
    at = (words.first[:-1][item] + offset)[:, None] + np.arange(WINDOW)
    padded = np.append(words.hashes, np.zeros(WINDOW, np.uint64))
    return Windows(np.where(np.arange(WINDOW) < size[:, None], padded[at], 0), size, item, offset, [i for i, _ in items])


def suffix_array(codes: np.ndarray) -> np.ndarray:
    """Positions in the order of the ``WINDOW`` codes (21 bits each) from there on."""
    n = len(codes)
    at = np.arange(n, dtype=np.uint64)

    def ordered(first: np.ndarray, second: np.ndarray, ahead: int) -> np.ndarray:
        key = first << np.uint64(42)
        key[: max(n - ahead, 0)] |= second[ahead:] << np.uint64(21)
        key |= at
        key.sort()
        return key

    def ranked(key: np.ndarray) -> np.ndarray:
        ranks = np.empty(n, np.uint64)
        pair = key >> np.uint64(21)
        ranks[(key & _LOW).astype(np.int64)] = np.cumsum(np.append(True, pair[1:] != pair[:-1]))
        return ranks

    two = ranked(ordered(codes, codes, 1))
    four = ranked(ordered(two, two, 2))
    eight = ranked(ordered(four, four, 4))
    return (ordered(eight, two, 8) & _LOW).astype(np.int64)


def _bound(codes: np.ndarray, order: np.ndarray, wanted: np.ndarray, size: np.ndarray, after: bool) -> np.ndarray:
    """Binary search of all windows at once: the first suffix not before (or, ``after``, behind) each."""
    low, high = np.zeros(len(wanted), np.int64), np.full(len(wanted), len(order), np.int64)
    used = np.arange(WINDOW) < size[:, None]
    each = np.arange(len(wanted))
    for _ in range(len(order).bit_length()):
        middle = (low + high) // 2
        open_ = low < high
        found = codes[order[np.minimum(middle, len(order) - 1)][:, None] + np.arange(WINDOW)]
        differs = (found != wanted) & used
        place = differs.argmax(1)
        equal = ~differs[each, place]
        before = np.where(equal, after, found[each, place] < wanted[each, place])
        low = np.where(open_ & before, middle + 1, low)
        high = np.where(open_ & ~before, middle, high)
    return low


def find_windows(hashes: np.ndarray, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """Every place in ``hashes`` where a window's words stand: positions and window numbers."""
    positions, numbers = [], []
    wanted = (windows.words >> _CODE_SHIFT) + np.uint64(1)
    for begin in range(0, len(hashes), ARRAY_WORDS - WINDOW):
        part = hashes[begin : begin + ARRAY_WORDS]
        order = suffix_array(np.minimum((part >> _CODE_SHIFT) + np.uint64(1), _LOW))
        codes = np.append(np.minimum((part >> _CODE_SHIFT) + np.uint64(1), _LOW), np.zeros(WINDOW, np.uint64))
        wanted = np.minimum(wanted, _LOW)
        low = _bound(codes, order, wanted, windows.size, False)
        count = _bound(codes, order, wanted, windows.size, True) - low
        number = np.repeat(np.arange(len(count)), count)
        rank = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + low[number]
        at = order[rank] + begin
        padded = np.append(hashes, np.zeros(WINDOW, np.uint64))
        same = np.ones(len(at), bool)
        for k in range(WINDOW):
            same &= (padded[at + k] == windows.words[number, k]) | (k >= windows.size[number])
        same &= at + windows.size[number] <= len(hashes)
        positions.append(at[same])
        numbers.append(number[same])
    return np.concatenate([*positions, np.zeros(0, np.int64)]), np.concatenate([*numbers, np.zeros(0, np.int64)])


def longest_matches(first: np.ndarray, at: np.ndarray, number: np.ndarray, windows: Windows) -> tuple[np.ndarray, ...]:
    """Join windows that follow each other in both texts: row, item, start in the row, words."""
    row = np.searchsorted(first, at, "right") - 1
    inside = at + windows.size[number] <= first[row + 1]
    row, at, number = row[inside], at[inside], number[inside]
    item, offset = windows.item[number], windows.offset[number]
    order = np.lexsort((at, at - offset, item, row))
    row, at, item, offset, number = row[order], at[order], item[order], offset[order], number[order]
    begins = np.ones(len(at), bool)
    begins[1:] = (
        (row[1:] != row[:-1]) | (item[1:] != item[:-1])
        | (at[1:] != at[:-1] + 1) | (offset[1:] != offset[:-1] + 1)
    )
    begin = np.flatnonzero(begins)
    length = np.diff(np.append(begin, len(at))) - 1 + windows.size[number[begin]]
    return row[begin], item[begin], at[begin] - first[row[begin]], length


def _matches(text: Text, windows: Windows) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
    """Words of each row, and the longest matches of all rows."""
    words = find_words(text, ALPHANUMERIC, True)
    return np.diff(words.first), longest_matches(words.first, *find_windows(words.hashes, windows), windows)


def _search(windows: Windows, keep_text: bool):
    ids = pa.array(windows.item_ids, pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, text in text_slices(batches, "text"):
            n_words, (row, item, start, length) = _matches(text, windows)
            found = pa.StructArray.from_arrays(
                [ids.take(pa.array(item)), pa.array(start, pa.int64()), pa.array(length, pa.int64())],
                names=["item_id", "start", "n_words"],
            )
            ends = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)
            columns = {
                "doc_id": batch.column("doc_id").cast(pa.int64()),
                "n_words": pa.array(n_words, pa.int64()),
                "found": pa.ListArray.from_arrays(pa.array(ends), found).cast(_MATCH_TYPE),
            }
            if "matches" in batch.schema.names:
                columns["matches"] = batch.column("matches")
            if keep_text:
                columns["text"] = batch.column("text")
            yield pa.RecordBatch.from_pydict(columns)

    return run


def _blocks(benchmark: DataFrame) -> Iterator[Windows]:
    """The benchmark's windows, block by block, each of about ``BLOCK_BYTES`` of text."""
    items = benchmark.select(F.col("item_id").cast("string"), "text").where("item_id is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = size // BLOCK_BYTES + 1
    for block in range(n_blocks):
        mine = items if n_blocks == 1 else items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block)
        yield benchmark_windows([tuple(r) for r in mine.collect()])


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Longest verbatim matches between ``docs`` (doc_id, text) and ``benchmark`` (item_id, text).

    One row per row of ``docs``: doc_id, n_words and matches, an array of
    (item_id, start, n_words) with the start counted in words from 0. A match
    has at least ``WINDOW`` words, or all words of an item that has fewer. Null
    and empty texts have no words and no matches. The benchmark is searched in
    blocks of at most about ``BLOCK_BYTES`` of text; each takes one pass.
    """
    out, blocks = docs.select("doc_id", "text"), list(_blocks(benchmark))
    for k, windows in enumerate(blocks):
        last = k == len(blocks) - 1
        schema = f"doc_id bigint, n_words bigint, found {MATCHES}"
        schema += f", matches {MATCHES}" * bool(k) + ", text string" * (not last)
        out = out.mapInArrow(_search(windows, not last), schema)
        out = out.withColumn("matches", F.concat("matches", "found") if k else F.col("found")).drop("found")
        if not last:
            out = out.drop("n_words")
    return out.select("doc_id", "n_words", "matches")


def hit_words(matches: str = "matches") -> F.Column:
    """Number of words that lie in at least one match."""
    spans = F.transform(matches, lambda m: F.struct(m["start"].alias("start"), (m["start"] + m["n_words"]).alias("end")))
    merged = F.aggregate(
        F.array_sort(spans),
        F.struct(F.lit(0).cast("bigint").alias("hit"), F.lit(0).cast("bigint").alias("reached")),
        lambda a, m: F.struct(
            (a["hit"] + F.greatest(m["end"] - F.greatest(m["start"], a["reached"]), F.lit(0))).alias("hit"),
            F.greatest(a["reached"], m["end"]).alias("reached"),
        ),
    )
    return merged["hit"]


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of each document the benchmark covers.

    Columns: doc_id, n_words, n_hit (words inside matches), n_items, items
    (sorted ids of items with matches), contaminated (any word hit), longest
    (words of the longest match, null without one).
    """
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"])))
    return (
        benchmark_matches(docs, benchmark)
        .withColumn("n_hit", hit_words())
        .withColumn("items", items)
        .select(
            "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"), "items",
            (F.col("n_hit") > 0).alias("contaminated"),
            F.array_max(F.transform("matches", lambda m: m["n_words"])).alias("longest"),
        )
    )


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that repeat a benchmark passage; all columns stay.

    The decision falls where the document is read, so nothing is shuffled.
    """

    def clean(windows: Windows):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, text in text_slices(batches, "text"):
                kept = np.ones(batch.num_rows, bool)
                kept[_matches(text, windows)[1][0]] = False
                yield batch.filter(pa.array(kept))

        return run

    for windows in _blocks(benchmark):
        docs = docs.mapInArrow(clean(windows), docs.schema)
    return docs
