"""Quality rules on how well a text compresses.

Prose of one length compresses within a narrow band. Text that repeats itself
falls above the band, noise below it. Each document is compressed whole and in
fixed chunks with zstandard; both ratios must lie within limits for documents
of its length. The limits are learned from labelled good documents, so they
follow the corpus's languages. Base measures of words, symbols, repeated lines
and repeated word windows are taken in the same pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.sources.sinks import checkpointed
from marketlens.llm.arrow_text import (
    BLANK_SEPARATED,
    Text,
    find_lines,
    find_words,
    mix,
    prefix_hashes,
    row_sums,
    shingles,
    span_hashes,
    text_slices,
)

MEASURES = (
    "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, n_bytes bigint, ratio double, chunk_ratio double"
)

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5
CHUNK_BYTES = 2048
LEVEL = 3

#: Upper ends of the length bands in bytes; the last band has none.
BANDS = [250, 500, 1000, 2000, 4000, 8000, 16000, 32000]
#: Limits while too few documents are labelled in all bands together: (lowest, highest) ratio.
DEFAULT_LIMITS = (0.5, 4.0)
FEWEST_LABELLED = 30
#: Limits lie this far outside the range of all but one in 500 good documents.
MARGIN = 1.05


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur twice or more."""
    order = np.sort(keys)
    twice = np.unique(order[1:][order[1:] == order[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    return twice[at] == keys


def _later_copies(keys: np.ndarray) -> np.ndarray:
    """Which keys equal an earlier one."""
    order = np.argsort(keys, kind="stable")
    out = np.zeros(len(keys), bool)
    out[order[1:]] = keys[order[1:]] == keys[order[:-1]]
    return out


def _row_salt(rows: np.ndarray) -> np.ndarray:
    return mix(rows.astype(np.uint64) + np.uint64(1))


def _duplicate_lines(text: Text, word_start: np.ndarray, prefix: np.ndarray) -> np.ndarray:
    """Per row: lines with a word that equal an earlier line of the row."""
    rows, start, end = find_lines(text)
    with_word = np.searchsorted(word_start, end) > np.searchsorted(word_start, start)
    keys = span_hashes(prefix, start[with_word], end[with_word]) ^ _row_salt(rows[with_word])
    return np.bincount(rows[with_word][_later_copies(keys)], minlength=len(text.offsets) - 1)


def _compression(compressor: zstandard.ZstdCompressor, raw: memoryview) -> tuple[float, float]:
    """Ratios of the whole text and of its full chunks taken one by one (the whole's if it has none)."""
    if not len(raw):
        return 0.0, 0.0
    whole = len(raw) / len(compressor.compress(raw))
    n = len(raw) // CHUNK_BYTES
    if not n:
        return whole, whole
    packed = sum(len(compressor.compress(raw[i * CHUNK_BYTES : (i + 1) * CHUNK_BYTES])) for i in range(n))
    return whole, n * CHUNK_BYTES / packed


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    compressor = zstandard.ZstdCompressor(level=LEVEL)
    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS.encode())] = True
    for batch, text in text_slices(batches, "text"):
        data, offsets = text
        prefix = prefix_hashes(data)
        words = find_words(text, BLANK_SEPARATED, False, prefix)
        windows, whole = shingles(words, REPEAT_WINDOW)
        at = np.flatnonzero(whole)
        at = at[_repeated(windows[at] ^ _row_salt(words.rows()[at]))]
        depth = np.zeros(len(words.hashes) + 1, np.int64)
        depth[at] += 1
        np.subtract.at(depth, at + REPEAT_WINDOW, 1)
        in_repeat = np.cumsum(depth[:-1]) > 0
        ratios = [_compression(compressor, memoryview(data)[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").cast(pa.int64()),
                pa.array(np.diff(words.first).astype(np.int64)),
                pa.array(row_sums(BLANK_SEPARATED[data] & ((data & 0xC0) != 0x80), offsets)),
                pa.array(row_sums(symbol[data], offsets)),
                pa.array(_duplicate_lines(text, words.start, prefix).astype(np.int64)),
                pa.array(row_sums(in_repeat, words.first)),
                pa.array(np.diff(offsets).astype(np.int64)),
                pa.array([r[0] for r in ratios], pa.float64()),
                pa.array([r[1] for r in ratios], pa.float64()),
            ],
            names=[c.split()[0] for c in MEASURES.split(", ")],
        )


def measure(docs: DataFrame) -> DataFrame:
    """One row of ``MEASURES`` per row of ``docs`` (doc_id, text).

    A null or empty text has no words and ratios of 0. Only doc_id and text are
    read, so other columns may have any name.
    """
    return docs.select("doc_id", "text").mapInArrow(_measure, MEASURES)


def band(n_bytes: str = "n_bytes") -> F.Column:
    """Number of the length band that a document belongs to."""
    return sum((F.col(n_bytes) >= edge).cast("int") for edge in BANDS)


def learned_from(counts: dict[int, int]) -> list[tuple[int, int, int]]:
    """band, first and last: the nearest bands around each one that have ``FEWEST_LABELLED`` documents together."""
    out = []
    for middle in range(len(BANDS) + 1):
        for reach in range(len(BANDS) + 1):
            if sum(n for at, n in counts.items() if abs(at - middle) <= reach) >= FEWEST_LABELLED:
                out.append((middle, middle - reach, middle + reach))
                break
    return out


def learn_limits(measured: DataFrame, labels: DataFrame) -> DataFrame:
    """Limits for each length band, from the documents that ``labels`` (doc_id, quality) calls good.

    A band with fewer than ``FEWEST_LABELLED`` of them also learns from its
    neighbours. One row per band, or none if all bands together have too few.
    """
    good = labels.where("quality = 1").select("doc_id").distinct()
    tails = F.array(F.lit(0.002), F.lit(0.998))
    measured = measured.where("n_words > 0").join(good, "doc_id", "left_semi").select(band().alias("own"), "ratio", "chunk_ratio")
    counts = {row.own: row["count"] for row in measured.groupBy("own").count().collect()}  # one row per band
    reach = measured.sparkSession.createDataFrame(learned_from(counts), "band int, first int, last int")
    spread = (
        measured.join(F.broadcast(reach), F.col("own").between(F.col("first"), F.col("last")))
        .groupBy("band")
        .agg(
            F.percentile_approx("ratio", tails, 10_000).alias("r"),
            F.percentile_approx("chunk_ratio", tails, 10_000).alias("c"),
        )
    )
    return spread.select(
        "band",
        (F.col("r")[0] / MARGIN).alias("low"), (F.col("r")[1] * MARGIN).alias("high"),
        (F.col("c")[0] / MARGIN).alias("chunk_low"), (F.col("c")[1] * MARGIN).alias("chunk_high"),
    )


def judge(measured: DataFrame, limits: DataFrame) -> DataFrame:
    """Add base_failed, compresses and kept to the rows of ``measure``.

    ``base_failed``: fewer than 10 words, or over a fifth of them in repeated
    windows. ``compresses``: both ratios lie within the limits of the length
    band. ``kept``: not failed and compresses. A document without words fails.
    """
    low, high = (F.lit(x) for x in DEFAULT_LIMITS)
    within = (
        F.col("ratio").between(F.coalesce("low", low), F.coalesce("high", high))
        & F.col("chunk_ratio").between(F.coalesce("chunk_low", low), F.coalesce("chunk_high", high))
    )
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (
        measured.withColumn("band", band())
        .join(F.broadcast(limits), "band", "left")  # at most one row per length band
        .withColumn("base_failed", failed)
        .withColumn("compresses", within)
        .withColumn("kept", ~F.col("base_failed") & F.col("compresses"))
        .drop("band", "low", "high", "chunk_low", "chunk_high")
    )


def judged(measured: DataFrame, labels: DataFrame) -> DataFrame:
    """``judge`` with limits learned from ``labels``. The measures are written once and read twice."""
    measured = checkpointed(measured)
    return judge(measured, learn_limits(measured, labels))
