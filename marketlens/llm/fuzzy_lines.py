"""Lines that repeat, exactly or nearly, within and across documents.

Lines are sets of character shingles. A MinHash signature of each distinct line
is cut into bands; lines that share a band are compared by the Jaccard
similarity of their shingles. Of each connected component of similar lines, the
first in the corpus stays and all others are taken out of their documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.arrow_text import BLANK_SEPARATED, Text, find_lines, mix, prefix_hashes, span_hashes, text_slices
from marketlens.llm.linking import COMPARED, compare_sets, link_groups, sent_if_small, shared_keys
from marketlens.sources.sinks import checkpointed

SHINGLE_CHARS = 8
#: In percent.
SIMILAR = 80
#: With these, 998 of 1,000 pairs of lines of similarity 0.8 share a band, and more of those above.
BANDS, BAND_ROWS = 16, 5
REMEMBERED = 1_000_000

_BINS = BANDS * BAND_ROWS
#: For each bin, the order in which others stand in for it while it is empty.
_STAND_INS = np.stack([np.random.default_rng(bin_).permutation(_BINS) for bin_ in range(_BINS)])


def worded_lines(text: Text, prefix: np.ndarray) -> tuple[np.ndarray, ...]:
    """row, number within the row, start, end and 64-bit name of each line that has a word."""
    rows, start, end = find_lines(text)
    number = np.arange(len(rows)) - np.searchsorted(rows, rows)
    words = np.concatenate([[0], np.cumsum(BLANK_SEPARATED[text.data])])
    worded = words[end] > words[start]
    rows, number, start, end = (x[worded] for x in (rows, number, start, end))
    return rows, number, start, end, span_hashes(prefix, start, end).view(np.int64)


def line_shingles(data: np.ndarray, prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Line and hash of all runs of ``SHINGLE_CHARS`` characters; a shorter line is one."""
    at = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))  # where characters begin
    first, last = np.searchsorted(at, start), np.searchsorted(at, end)
    count = np.maximum(last - first - SHINGLE_CHARS + 1, 1)
    line = np.repeat(np.arange(len(start)), count)
    begin = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + first[line]
    return line, mix(span_hashes(prefix, at[begin], at[np.minimum(begin + SHINGLE_CHARS, last[line])]))


def band_keys(data: np.ndarray, prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """One key for each band of each line's MinHash signature.

    Every shingle is hashed once and counts in one bin, where the smallest
    wins. An empty bin takes over the value of another.
    """
    line, hashes = line_shingles(data, prefix, start, end)
    most = np.uint64(0xFFFFFFFFFFFFFFFF)
    bins = np.full(len(start) * _BINS, most)
    np.minimum.at(bins, line * _BINS + (hashes % np.uint64(_BINS)).astype(np.int64), hashes)
    bins = bins.reshape(-1, _BINS)
    full = bins.copy()
    for turn in range(_BINS):
        which, empty = np.nonzero(full == most)
        if not len(which):
            break
        full[which, empty] = bins[which, _STAND_INS[empty, turn]]
    keys = np.zeros((len(start), BANDS), np.uint64)
    for k in range(BAND_ROWS):
        keys = mix(keys + full[:, k::BAND_ROWS])
    return mix(keys + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, text in text_slices(batches, "text"):
        rows, number, _, _, names = worded_lines(text, prefix_hashes(text.data))
        ids = batch.column("doc_id").cast(pa.int64()).take(pa.array(rows))
        yield pa.RecordBatch.from_arrays([ids, pa.array(number, pa.int64()), pa.array(names)], names=["doc_id", "line", "node"])


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = np.zeros(0, np.int64)
    for _, text in text_slices(batches, "text"):
        prefix = prefix_hashes(text.data)
        _, _, start, end, names = worded_lines(text, prefix)
        names, which = np.unique(names, return_index=True)
        new = ~np.isin(names, seen)
        names, which = names[new], which[new]
        seen = names if len(seen) > REMEMBERED else np.concatenate([seen, names])
        if len(names):
            keys = band_keys(text.data, prefix, start[which], end[which])
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel()), pa.array(np.repeat(names, BANDS))], names=["key", "node"])


def _elements(pairs: pa.RecordBatch, column: str) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of all shingles of a column of lines."""
    rows, hashes, before = [], [], 0
    for batch, text in text_slices([pairs], column):
        line, found = line_shingles(text.data, prefix_hashes(text.data), text.offsets[:-1], text.offsets[1:])
        rows.append(line + before)
        hashes.append(found)
        before += batch.num_rows
    return np.concatenate(rows), np.concatenate(hashes)


def repeated_lines(docs: DataFrame) -> DataFrame:
    """doc_id and lines (numbers from 0) of all lines of ``docs`` (doc_id, text) that repeat an earlier one.

    Earlier means in a document with a smaller doc_id, or further up in the
    same. Lines without a word never count. Documents without repeats have no
    row. Rows that repeat a doc_id share its lines.
    """
    docs = docs.select("doc_id", "text")
    lines = checkpointed(docs.mapInArrow(_lines, "doc_id bigint, line bigint, node bigint"))
    members = checkpointed(shared_keys(docs.mapInArrow(_sign, "key bigint, node bigint")).distinct())
    place = F.min(F.struct("doc_id", "line")).alias("place")
    holders = checkpointed(lines.join(members.select("node").distinct(), "node", "left_semi").groupBy("node").agg(place))

    def compared(pairs: DataFrame) -> DataFrame:
        nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        wanted = checkpointed(holders.join(nodes, "node", "left_semi").select("node", "place.*"))
        texts = (
            docs.join(sent_if_small(wanted), "doc_id")
            .select("node", F.get(F.split("text", "\n"), F.col("line").cast("int")).alias("text"))
            .groupBy("node").agg(F.max("text").alias("text"))
        )
        return (
            pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
            .where("text_a is not null and text_b is not null")
            .select("a", "b", "whole", "text_a", "text_b").mapInArrow(lambda batches: compare_sets(batches, _elements, SIMILAR), COMPARED)
        )

    components = link_groups(members, compared, SIMILAR)
    placed = lines.join(components, "node", "left").select(F.coalesce("component", "node").alias("component"), "doc_id", "line")
    first = placed.groupBy("component").agg(place, F.count("*").alias("n")).where("n > 1")
    return (
        placed.join(first, "component")
        .where("doc_id != place.doc_id or line != place.line")
        .groupBy("doc_id").agg(F.collect_set("line").alias("lines"))  # at most a document's lines
    )


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with each repeated line taken out of ``text``; all other columns stay as they are.

    A document whose every line with a word repeats earlier ones goes entirely.
    Documents that had no such line to begin with, and null texts, stay.
    """
    unused = "_" * (1 + max(map(len, docs.columns)))  # longer than any column's name
    doc, numbers = f"{unused}doc", f"{unused}lines"
    repeated = checkpointed(repeated_lines(docs)).toDF(doc, numbers)
    lines = F.filter(
        F.split("text", "\n"), lambda line, i: ~F.array_contains(F.coalesce(numbers, F.array().cast("array<bigint>")), i.cast("bigint"))
    )
    left = F.when(F.col(doc).isNull(), F.col("text")).otherwise(F.array_join(lines, "\n"))
    out = docs.join(sent_if_small(repeated), docs["doc_id"] == F.col(doc), "left").withColumn("text", left)
    return out.where(F.col(doc).isNull() | F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(docs.columns)
