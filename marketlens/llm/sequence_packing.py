"""Packing documents into training sequences of a fixed number of tokens.

Documents of equal length can stand in for each other, so the packing is
planned over the number of pieces of each length: one table of at most
``capacity`` numbers, however many documents there are. The plan fills a
sequence greedily, then looks for two pieces that use the room of its smallest
one better, and repeats that sequence as often as the pieces last. Pieces are
numbered within their length where they lie, and their number leads to a place.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.arrow_text import text_slices
from marketlens.sources.sinks import checkpointed

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids binary"

#: Id that ends every document.
END = 0
_END_WORD = b" "  # no word holds a blank
#: Marks that end a word. Taken off, they leave far fewer different words.
_MARKS = "!\"#$%&()*+,-./:;=?@[]^_`{}~"
_LAST_MARKS = re.compile(rb"(?<=[A-Za-z0-9])([%s]+)(?![^ \t-\r])" % re.escape(_MARKS).encode())

#: Words encoded in one call, and when a worker forgets the words it knows.
CALL_WORDS = 20_000
KNOWN_WORDS = 500_000
KNOWN_BYTES = 32 << 20

#: Numbers within a length stay below this; lengths below 2 ** 18.
_RANKS = 1 << 44


class WordCoder:
    """Ids of texts from a tokenizer that drops white space, remembered word by word."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.marks_apart = self._takes_marks_apart()
        self._forget()

    def _takes_marks_apart(self) -> bool:
        """Whether the marks after a letter or digit are always a piece of their own."""
        splitter = self.tokenizer.pre_tokenizer
        special = "".join(token.content for token in self.tokenizer.get_added_tokens_decoder().values())
        return splitter is not None and not set(_MARKS) & set(special) and all(
            [piece for piece, _ in splitter.pre_tokenize_str(before + marks)] == [before, marks]
            for before in "azAZ09" for marks in (*_MARKS, _MARKS)
        )

    def _forget(self) -> None:
        self.known = {_END_WORD: 0}
        self.n_bytes = 0
        self.ids = np.array([END], np.uint32)
        self.first = np.array([0, 1], np.int64)

    def _learn(self, words: list[bytes]) -> None:
        ids, sizes = [self.ids], []
        for at in range(0, len(words), CALL_WORDS):
            call = [word.decode() for word in words[at : at + CALL_WORDS]]
            coded = [e.ids for e in self.tokenizer.encode_batch_fast(call, add_special_tokens=False)]
            sizes += map(len, coded)
            ids.append(np.fromiter(chain.from_iterable(coded), np.uint32))
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.n_bytes += sum(map(len, words))
        self.ids = np.concatenate(ids)
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(sizes, dtype=np.int64)])

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and where each text's ids begin; each text ends with ``END``."""
        if len(self.known) > KNOWN_WORDS or self.n_bytes > KNOWN_BYTES:
            self._forget()
        if self.marks_apart:
            texts = [_LAST_MARKS.sub(rb" \1", text) for text in texts]
        words = [text.split() + [_END_WORD] for text in texts]
        self._learn(list(set().union(*words).difference(self.known)))
        n_words = np.cumsum([0, *map(len, words)])
        word = np.fromiter(map(self.known.__getitem__, chain.from_iterable(words)), np.int64, n_words[-1])
        begin = self.first[word]
        sizes = self.first[word + 1] - begin
        ends = np.concatenate([[0], np.cumsum(sizes)])
        places = np.arange(ends[-1]) + np.repeat(begin - ends[:-1], sizes)
        return self.ids[places], ends[n_words]


@lru_cache(maxsize=2)
def word_coder(tokenizer_file: str) -> WordCoder:
    """The worker's coder, built once per tokenizer."""
    return WordCoder(tokenizer_file)


def encode_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 2048) -> DataFrame:
    """Token ids of each row of ``docs`` (doc_id, text), cut where they exceed ``capacity``.

    Returns doc_id, piece (from 0), start (the document's ids before the
    piece), length and ids (unsigned 32-bit little-endian numbers). Every
    document ends with the id 0, so a null or empty text is one piece of one
    id. Repeated rows stay repeated. The tokenizer must treat white space as a
    border between words and drop it; its file must be readable on every executor.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_coder(tokenizer_file).encode
        for batch, _ in text_slices(batches, "text"):
            texts = pc.fill_null(batch.column("text"), "").cast(pa.large_binary()).to_pylist()
            ids, first = encode(texts)
            n_pieces = -(-np.diff(first) // capacity)
            row = np.repeat(np.arange(len(texts)), n_pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(n_pieces) - n_pieces, n_pieces)
            begin = first[row] + piece * capacity
            bounds = np.append(begin, first[-1])
            packed = pa.Array.from_buffers(
                pa.large_binary(), len(row), [None, pa.py_buffer(bounds * 4), pa.py_buffer(ids.astype("<u4"))]
            )
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").cast(pa.int64()).take(pa.array(row)),
                    pa.array(piece, pa.int32()),
                    pa.array(piece * capacity, pa.int64()),
                    pa.array(np.diff(bounds), pa.int64()),
                    packed.cast(pa.binary()),
                ],
                names=["doc_id", "piece", "start", "length", "ids"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)


def _best_pair(left: np.ndarray, room: int) -> tuple[int, int]:
    """Two lengths still in ``left`` with the largest sum up to ``room``; zeros if there are none."""
    lengths = np.flatnonzero(left[: room + 1])
    if not len(lengths):
        return 0, 0
    partner = np.searchsorted(lengths, room - lengths, "right") - 1
    partner -= (partner == np.arange(len(lengths))) & (left[lengths] < 2)
    sums = np.where(partner >= 0, lengths + lengths[partner], 0)
    best = int(np.argmax(sums))
    return (int(lengths[best]), int(lengths[partner[best]])) if sums[best] else (0, 0)


def _fill(left: np.ndarray, capacity: int) -> dict[int, int]:
    """Lengths of one sequence and how often it has each; takes them out of ``left``."""
    chosen: dict[int, int] = {}

    def take(length: int, n: int) -> None:
        left[length] -= n
        chosen[length] = chosen.get(length, 0) + n
        if not chosen[length]:
            del chosen[length]

    room = capacity
    lengths = np.flatnonzero(left)
    while (at := int(np.searchsorted(lengths, room, "right"))) and room:
        length = int(lengths[at - 1])
        n = min(int(left[length]), room // length)
        take(length, n)
        room -= n * length
        lengths = lengths[: at - 1]
    smallest = min(chosen)
    pair = _best_pair(left, room + smallest) if room else (0, 0)
    if sum(pair) > smallest:
        take(smallest, -1)
        for length in pair:
            take(length, 1)
    return chosen


def plan_sequences(counts: np.ndarray, capacity: int) -> list[tuple[dict[int, int], int]]:
    """Sequences for ``counts[length]`` pieces of each length: (lengths and their numbers, copies).

    Each entry uses up one of its lengths, or leaves too few for another copy,
    so the entries are bounded by the capacity and not by the number of pieces.
    """
    left = counts.copy()
    plan = []
    while left.any():
        chosen = _fill(left, capacity)
        more = min(int(left[length]) // n for length, n in chosen.items())
        for length, n in chosen.items():
            left[length] -= more * n
        plan.append((chosen, more + 1))
    return plan


def _places(plan: list[tuple[dict[int, int], int]]) -> np.ndarray:
    """Rows (key of length and number, copies, first sequence, offset), ordered by key."""
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for chosen, copies in plan:
        offset = 0
        for length, n in chosen.items():
            rows.append((length * _RANKS + used.get(length, 0), copies, sequence, offset))
            used[length] = used.get(length, 0) + n * copies
            offset += n * length
        sequence += copies
    places = np.array(rows, np.int64).reshape(-1, 4)
    return places[np.argsort(places[:, 0])]


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the rows of each length within the task."""
    part = TaskContext.get().partitionId()
    seen = np.zeros(1, np.int64)
    for batch in batches:
        length = batch.column("length").to_numpy()
        if not len(length):
            continue
        seen = np.pad(seen, (0, max(0, int(length.max()) + 1 - len(seen))))
        order = np.argsort(length, kind="stable")
        ordered = length[order]
        nth = np.empty(len(length), np.int64)
        nth[order] = seen[ordered] + np.arange(len(length)) - np.searchsorted(ordered, ordered)
        seen += np.bincount(length, minlength=len(seen))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(np.full(len(length), part), pa.int32()), pa.array(nth)],
            names=[*batch.schema.names, "_part", "_nth"],
        )


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Give each row of ``pieces`` (length, ...) a place in a sequence of at most ``capacity`` tokens.

    Adds sequence_id and offset; the offsets of a sequence leave no gaps. All
    other columns stay as they are, token ids included. Lengths run from 1 to
    ``capacity``, which is below 262,144. An empty table stays empty.
    """
    columns = pieces.columns
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    numbered = checkpointed(pieces.mapInArrow(_numbered, f"{schema}, _part int, _nth bigint"))
    counts = numbered.groupBy("_part", "length").agg(F.count("*").alias("_n"))
    total = np.zeros(capacity + 1, np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("_n")).collect():
        total[length] = n
    places = _places(plan_sequences(total, capacity))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("_rank").to_numpy()
            key, copies, sequence, offset = places[
                np.searchsorted(places[:, 0], length * _RANKS + rank, "right") - 1
            ].T
            nth = length * _RANKS + rank - key
            yield pa.RecordBatch.from_arrays(
                [
                    *map(batch.column, columns),
                    pa.array(sequence + nth % copies),
                    pa.array(offset + nth // copies * length),
                ],
                names=[*columns, "sequence_id", "offset"],
            )

    earlier = F.sum("_n").over(Window.partitionBy("length").orderBy("_part")) - F.col("_n")
    ranked = numbered.join(counts.select("_part", "length", earlier.alias("_earlier")), ["_part", "length"])
    ranked = ranked.select(*columns, (F.col("_earlier") + F.col("_nth")).alias("_rank"))
    return ranked.mapInArrow(place, f"{schema}, sequence_id bigint, offset bigint")
