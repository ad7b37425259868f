"""Packing of documents into sequences, against the tokenizer library and the rules of a packing."""

import os
import random
import struct
from collections import defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from marketlens.llm.sequence_packing import WordCoder, encode_pieces, pack, plan_sequences

ODD = [None, "", " ", "a", "a", "ünï É'S  12x 漢字 \U0001f600\n\tx\x1c\x85\xa0 y", "<|endoftext|> <b>", "e ́", "word " * 700]


def test_pieces_equal_the_library(texts):
    import tokenizers

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_file(path)
    rows = encode_pieces(texts(*ODD), path, 300).orderBy("doc_id", "piece").collect()
    ids = defaultdict(list)
    for row in rows:
        assert row.start == len(ids[row.doc_id]) == 300 * row.piece and row.length == len(row.ids) // 4
        ids[row.doc_id] += struct.unpack(f"<{row.length}I", row.ids)
    assert [ids[i] for i in range(len(ODD))] == [library.encode(t or "", add_special_tokens=False).ids + [0] for t in ODD]
    assert [r.length for r in rows if r.doc_id == 8] == [300, 300, 101]


def test_words_are_learned_without_their_last_marks():
    import tokenizers

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, coder = tokenizers.Tokenizer.from_file(path), WordCoder(path)
    marks = ["", ".", ",", "!!", "###", "...", ").", "'s.", "'.", "\u2026.", "\u0301.", ".\u0338", "<|endoftext|>.", ".x", "_", "-\x1c", "%\xa0"]
    texts = [f"{word}{mark}" for word in ("one", "Two2", "stra\xdfe") for mark in marks] + ["one. two2, one!\nTwo2###"]
    ids, first = coder.encode([text.encode() for text in texts])
    got = [ids[a:b].tolist() for a, b in zip(first[:-1], first[1:])]
    assert got == [library.encode(text, add_special_tokens=False).ids + [0] for text in texts]
    coder = WordCoder(path)
    coder.encode([b"one one. one, one! one###"])
    assert {word for word in coder.known if word.isalpha() or b"one" in word} == {b"one"}


def check_places(rows, capacity):
    """Sequences have no gaps and no overlaps, and do not exceed the capacity."""
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    return len(sequences)


def fewest(lengths, capacity):
    """No packing has fewer sequences: pieces over half the capacity never share one."""
    bounds = []
    for small in range(capacity // 2 + 1):
        large = [n for n in lengths if n > capacity // 2]
        room = sum(capacity - n for n in large if n <= capacity - small)
        rest = sum(n for n in lengths if small <= n <= capacity // 2)
        bounds.append(len(large) + max(0, -(-(rest - room) // capacity)))
    return max(bounds)


def test_every_piece_gets_a_place(spark):
    rng = random.Random(3)
    lengths = [rng.choice([1, 5, 60, 64, rng.randint(1, 64)]) for _ in range(5000)]
    pieces = spark.createDataFrame([(i, n, "x") for i, n in enumerate(lengths)], "doc_id long, length long, offset_of string")
    rows = pack(pieces.repartition(7), 64).collect()
    assert sorted((r.doc_id, r.length) for r in rows) == list(enumerate(lengths))
    assert check_places(rows, 64) <= 1.005 * fewest(lengths, 64)
    assert pack(pieces.limit(0), 64).collect() == []


def test_two_pieces_replace_the_smallest_if_they_fill_more():
    counts = np.zeros(11, np.int64)
    counts[[6, 3, 2]] = 1, 1, 2  # greedy: 6 + 3, then 2 + 2; better: 6 + 2 + 2, then 3
    assert plan_sequences(counts, 10) == [({6: 1, 2: 2}, 1), ({3: 1}, 1)]


@given(st.lists(st.integers(0, 40), min_size=20, max_size=20))
def test_a_plan_uses_every_piece_once(numbers):
    counts = np.array([0, *numbers], np.int64)
    used = np.zeros(21, np.int64)
    for chosen, copies in plan_sequences(counts, 20):
        assert sum(length * n for length, n in chosen.items()) <= 20 and copies > 0
        for length, n in chosen.items():
            used[length] += n * copies
    assert (used == counts).all()
