"""Near-duplicate documents by the Jaccard similarity of their word shingles, exactly.

Similar sets differ in few elements, at most a share of their sizes. So when each
set puts its shingles in one common order, similar sets share several of their
first ones. The order begins with rare shingles, which few other documents have.
Documents that share enough of them are compared in full, as far as their groups
need it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.arrow_text import BLANK_SEPARATED, Text, distinct, find_words, mix, shingles, text_slices
from marketlens.llm.linking import COMPARED, compare_sets, link_groups, sent_if_small, shared_keys
from marketlens.sources.sinks import checkpointed

#: Unless the caller says otherwise: words of a shingle, and the similarity in percent. Two
#: documents are linked when 100 * shared shingles >= similar * all shingles of both.
SHINGLE_WORDS, SIMILAR = 4, 85

#: Similar sets share at least so many of their first shingles, if they have as many.
SHARED = 4
#: First shingles in common are counted for each pair of sets, under those that no more sets than these have.
COUNTED_SETS = 16
#: How common a shingle is, is counted for so many classes of shingles.
CLASSES = 1 << 20
#: Sets that a task remembers, so that it signs copies once.
REMEMBERED = 500_000


def shingle_sets(text: Text, n_words: int) -> Iterator[np.ndarray]:
    """The distinct shingles of each row, sorted; fewer words than a shingle has are one, no words none."""
    words = find_words(text, BLANK_SEPARATED, True)
    hashes, _ = shingles(words, n_words)
    for begin, end in zip(words.first[:-1], words.first[1:]):
        if end - begin >= n_words:
            yield distinct(hashes[begin : end - n_words + 1])
        elif end > begin:
            yield mix(np.array([_sequence(words.hashes[begin:end])], np.uint64))
        else:
            yield hashes[:0]


def _sequence(hashes: np.ndarray) -> int:
    """One hash for a few words in order."""
    total = len(hashes)
    for value in hashes.tolist():
        total = (total * 0x9E3779B97F4A7C15 + value) & 0xFFFFFFFFFFFFFFFF
    return total


def set_name(elements: np.ndarray) -> np.int64:
    """A 64-bit name that equal sets share."""
    return mix(np.array([mix(elements).sum(dtype=np.uint64)]) + np.uint64(len(elements))).view(np.int64)[0]


def least_shared(similar: int) -> int:
    """How many first shingles any two different, similar sets have in common."""
    # they differ in one element at least, so they share so many that one is a small enough part
    return min(SHARED, -(-similar // (100 - similar))) if similar < 100 else SHARED


def first_shingles(elements: np.ndarray, common: np.ndarray, similar: int) -> np.ndarray:
    """The rarest elements of a set, enough to share ``least_shared`` of them with any similar set."""
    n_first = len(elements) * (100 - similar) // 100 + least_shared(similar)
    order = np.lexsort((elements, common[elements % np.uint64(CLASSES)]))
    return elements[order[:n_first]].view(np.int64)


def _count_classes(batches: Iterator[pa.RecordBatch], n_words: int) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(CLASSES, np.int64)
    for _, text in text_slices(batches, "text"):
        elements = np.concatenate(list(shingle_sets(text, n_words)))
        counts += np.bincount((elements % np.uint64(CLASSES)).astype(np.int64), minlength=CLASSES)
    found = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], names=["class", "n"])


def how_common(docs: DataFrame, n_words: int) -> np.ndarray:
    """For each class of shingles, how many times documents have one of it."""
    counts = docs.mapInArrow(lambda batches: _count_classes(batches, n_words), "class bigint, n bigint").groupBy("class").agg(F.sum("n").alias("n"))
    found = counts.toArrow()  # at most CLASSES rows
    common = np.zeros(CLASSES, np.int64)
    common[found["class"].to_numpy()] = found["n"].to_numpy()
    return common


def _measure(batches: Iterator[pa.RecordBatch], n_words: int) -> Iterator[pa.RecordBatch]:
    for batch, text in text_slices(batches, "text"):
        rows = [(len(s), set_name(s) if len(s) else None) for s in shingle_sets(text, n_words)]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").cast(pa.int64()),
                pa.array([n for n, _ in rows], pa.int64()),
                pa.array([name for _, name in rows], pa.int64()),
            ],
            names=["doc_id", "n_shingles", "node"],
        )


def _sign(batches: Iterator[pa.RecordBatch], n_words: int, similar: int, common: np.ndarray) -> Iterator[pa.RecordBatch]:
    seen: set[int] = set()
    for _, text in text_slices(batches, "text"):
        keys, nodes = [], []
        for elements in shingle_sets(text, n_words):
            if not len(elements) or (name := set_name(elements)) in seen:
                continue
            if len(seen) >= REMEMBERED:
                seen.clear()
            seen.add(name)
            keys.append(first_shingles(elements, common, similar))
            nodes.append(np.full(len(keys[-1]), name, np.int64))
        if keys:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), pa.array(np.concatenate(nodes))], names=["key", "node"])


def likely_pairs(members: DataFrame, similar: int) -> tuple[DataFrame, DataFrame]:
    """Which sets of ``members`` (key, node; no row twice) may be similar: large groups (key, node) and pairs (a, b).

    Two similar sets are together in a large group, or else share so many small ones that they are a pair.
    """
    sized = checkpointed(members.withColumn("size", F.count("*").over(Window.partitionBy("key"))))
    few = F.col("size") <= COUNTED_SETS
    one, other = (sized.where(few).select("key", F.col("node").alias(name)) for name in ("a", "b"))
    shared = one.join(other, "key").where("a < b").groupBy("a", "b").agg(F.count("*").alias("n"))
    return sized.where(~few).select("key", "node"), checkpointed(shared.where(F.col("n") >= least_shared(similar)).select("a", "b"))


def _elements(pairs: pa.RecordBatch, column: str, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of all shingles of a column of texts."""
    sets = [elements for _, text in text_slices([pairs], column) for elements in shingle_sets(text, n_words)]
    return np.repeat(np.arange(len(sets)), [len(elements) for elements in sets]), np.concatenate(sets)


def near_duplicates(docs: DataFrame, n_words: int = SHINGLE_WORDS, similar: int = SIMILAR) -> DataFrame:
    """Groups of near-duplicate documents among ``docs`` (doc_id, text).

    Shingles of ``n_words`` words are compared; documents are linked from a
    Jaccard similarity of ``similar`` percent on.

    One row per row of ``docs``: doc_id, n_shingles (distinct shingles) and
    component_id, the smallest doc_id that links lead to, itself included. A
    text without words, or null, has no shingles and is alone. Rows that repeat
    a doc_id with the same text count as copies of each other.

    Copies are one node from the start, so a group of copies of any size adds
    one set to the join.
    """
    docs = docs.select("doc_id", "text")
    measured = checkpointed(docs.mapInArrow(lambda batches: _measure(batches, n_words), "doc_id bigint, n_shingles bigint, node bigint"))
    common = docs.sparkSession.sparkContext.broadcast(how_common(docs, n_words))
    signed = docs.mapInArrow(lambda batches: _sign(batches, n_words, similar, common.value), "key bigint, node bigint")
    members, pairs = likely_pairs(shared_keys(signed).distinct(), similar)
    nodes = members.select("node").union(pairs.select(F.explode(F.array("a", "b")))).distinct()
    holders = checkpointed(
        measured.join(nodes, "node", "left_semi")
        .groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    )

    def compared(pairs: DataFrame) -> DataFrame:
        nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        wanted = checkpointed(holders.join(nodes, "node", "left_semi").select("node", "doc_id"))
        texts = docs.join(sent_if_small(wanted), "doc_id").groupBy("node").agg(F.first("text").alias("text"))
        return (
            pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
            .select("a", "b", "whole", "text_a", "text_b")
            .mapInArrow(lambda batches: compare_sets(batches, lambda part, column: _elements(part, column, n_words), similar), COMPARED)
        )

    components = link_groups(members, compared, similar, pairs)
    placed = measured.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    first = placed.where("node is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return placed.join(first, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def one_of_each(docs: DataFrame, n_words: int = SHINGLE_WORDS, similar: int = SIMILAR) -> DataFrame:
    """``docs`` with only the first document of each group of near duplicates; all columns stay."""
    copies = near_duplicates(docs, n_words, similar).where("component_id != doc_id").select("doc_id").distinct()
    return docs.join(sent_if_small(checkpointed(copies)), "doc_id", "left_anti").select(docs.columns)
