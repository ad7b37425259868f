"""Words, lines and shingles of whole text columns as numpy arrays.

Functions run inside ``mapInArrow``. They read the UTF-8 bytes of an Arrow
string column directly, so a batch of documents costs a fixed number of array
passes instead of a Python loop over words. Hashes are 64-bit polynomial
hashes of the bytes, mixed; they are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20

_BASE = 0x9E3779B97F4A7C55 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_SHINGLE = np.uint64(0xD6E8FEB86659FD93)
_EXACT = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED = _EXACT.copy()
_FOLDED[65:91] = _EXACT[97:123]


def _table(separators: list[tuple[int, int]]) -> np.ndarray:
    """Which bytes belong to words, given the inclusive ranges of separators."""
    table = np.ones(256, bool)
    for low, high in separators:
        table[low : high + 1] = False
    return table


#: Words end at blanks: space and the control characters tab to carriage return.
BLANK_SEPARATED = _table([(0x20, 0x20), (0x09, 0x0D)])
#: Words are runs of digits, ASCII letters and all characters beyond ASCII.
ALPHANUMERIC = _table([(0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)])


class Text(NamedTuple):
    """The bytes of some rows; row i is data[offsets[i]:offsets[i + 1]]."""

    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words in order; row i has words first[i] to first[i + 1]."""

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_slices(
    batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, Text]]:
    """Cut batches so that each part holds about ``max_bytes`` of text, one row at least.

    A null text is an empty one.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = pc.fill_null(batch.column(column), "")
        if not pa.types.is_large_string(texts.type):
            texts = texts.cast(pa.large_string())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        at = 0
        while at < len(texts):
            to = int(np.searchsorted(offsets, offsets[at] + max_bytes, "right")) - 1
            to = min(max(to, at + 1), len(texts))
            yield (
                batch.slice(at, to - at),
                Text(data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]),
            )
            at = to


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base ** 0, base ** 1, ... modulo 2 ** 64, kept for the next batch."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        have = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return have[:n]


def prefix_hashes(data: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """Running hash before each byte, from which ``span_hashes`` takes those of spans."""
    out = np.zeros(len(data) + 1, np.uint64)
    values = (_FOLDED if fold_case else _EXACT)[data]
    values *= _power_table(_BASE, len(data))
    np.cumsum(values, out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the bytes of each span; equal bytes have equal hashes wherever they stand."""
    shifted = (prefix[end] - prefix[start]) * _power_table(_INVERSE, len(prefix))[start]
    return mix(shifted + (end - start).astype(np.uint64))


def find_words(text: Text, in_word: np.ndarray, fold_case: bool, prefix: np.ndarray | None = None) -> Words:
    """All words of the rows; ``fold_case`` treats A to Z as a to z."""
    data, offsets = text
    padded = np.zeros(len(data) + 2, bool)
    padded[1:-1] = in_word[data]
    starts, ends = padded[1:-1] & ~padded[:-2], padded[1:-1] & ~padded[2:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    starts[cuts] = padded[1:-1][cuts]
    ends[cuts - 1] = padded[1:-1][cuts - 1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    if prefix is None:
        prefix = prefix_hashes(data, fold_case)
    return Words(span_hashes(prefix, start, end), np.searchsorted(start, offsets), start, end)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``size`` consecutive words, and which of them lie within one row."""
    n = len(words.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, bool)
    out = words.hashes[:n].copy()
    for k in range(1, size):
        out *= _SHINGLE
        out += words.hashes[k : n + k]
    whole = np.ones(n, bool)
    for k in range(1, size):
        cut = words.first[1:-1] - k
        whole[cut[(cut >= 0) & (cut < n)]] = False
    return mix(out), whole


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values, sorted. On long arrays of hashes this is much faster than ``np.unique``."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over each row's range of positions."""
    running = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=running[1:])
    return running[offsets[1:]] - running[offsets[:-1]]


def find_lines(text: Text) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and end byte of every line, in order; an empty row has one empty line."""
    data, offsets = text
    breaks = np.flatnonzero(data == 10)
    rows = np.concatenate([np.arange(len(offsets) - 1), np.searchsorted(offsets, breaks, "right") - 1])
    start = np.concatenate([offsets[:-1], breaks + 1])
    order = np.lexsort((start, rows))
    rows, start = rows[order], start[order]
    last = np.append(rows[1:] != rows[:-1], True)
    return rows, start, np.where(last, offsets[rows + 1], np.append(start[1:], 0) - 1)
