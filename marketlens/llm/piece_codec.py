"""SentencePiece encoding and decoding of whole texts.

A text's BPE encoding ends in one certain token, and so does that of each of
its prefixes. The encoder finds that last token for every prefix, from left to
right: of the pieces that end there (an Aho-Corasick automaton lists them), it
is the one that can stand beside the last token of what precedes it. Two tokens
can when merging their joined characters gives them back. The ids are then read
off from the end backwards.

No piece reaches from a word into the blank behind it, so words are encoded one
by one and remembered by each worker.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame

from marketlens.llm.arrow_text import text_slices

BLANK = "▁"

KNOWN_CHUNKS = 250_000
KNOWN_PAIRS = 1_000_000
LONGEST_KNOWN = 64


class PieceCodec:
    """Encodes as the sentencepiece library does with the BPE model ``model_file``.

    For models whose pieces are all learned, control or byte pieces (none
    defined by the user, none unused).
    """

    def __init__(self, model_file: str):
        import ahocorasick
        import sentencepiece

        self.library = model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        learned = [
            i for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
        ]
        self.score = {model.id_to_piece(i): model.get_score(i) for i in learned}
        self.ids = {model.id_to_piece(i): (i,) for i in learned}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.chunks: dict[str, tuple[int, ...]] = {}
        self.ends_at = ahocorasick.Automaton()
        for piece in self.score.keys() | set("".join(self.score)):
            if len(piece) == 1 or self.merge(piece) == [piece]:
                self.ends_at.add_word(piece, piece)
        self.ends_at.make_automaton()
        crossing = any(BLANK in piece.lstrip(BLANK) for piece in self.score)
        self.chunk = re.compile("(?s).+" if crossing else f"{BLANK}*[^{BLANK}]+|{BLANK}+")

    def merge(self, text: str) -> list[str]:
        """Plain BPE of a short text: join the best-scored neighbours, leftmost first."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.score.get(a + b, float("-inf")) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == float("-inf"):
                break
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def compatible(self, left: str, right: str) -> bool:
        """Whether the two tokens stay as they are when they stand side by side."""
        pair = left, right
        known = self.pairs.get(pair)
        if known is None:
            known = self.pairs[pair] = self.merge(left + right) == [left, right]
        return known

    def piece_ids(self, piece: str) -> tuple[int, ...]:
        """The piece's id; a character that the model lacks has an id for each byte, or the unknown id."""
        ids = self.ids.get(piece)
        if ids is None:
            model = self.library
            ids = tuple(model.piece_to_id(f"<0x{byte:02X}>") for byte in piece.encode())
            if not all(map(model.is_byte, ids)):
                ids = (model.unk_id(),)
            self.ids[piece] = ids
        return ids

    def encode_chunk(self, chunk: str) -> tuple[int, ...]:
        last: list[str | None] = [None] * len(chunk)
        compatible = self.compatible
        for end, piece in self.ends_at.iter(chunk):
            if last[end] is None:
                before = end - len(piece)
                # where no piece ends, there stands a character that the model lacks
                if before < 0 or compatible(last[before] or chunk[before], piece):
                    last[end] = piece
        pieces, end = [], len(chunk) - 1
        while end >= 0:
            pieces.append(last[end] or chunk[end])
            end -= len(pieces[-1])
        return tuple(chain.from_iterable(map(self.piece_ids, reversed(pieces))))

    def encode(self, text: str) -> list[int]:
        """All ids of ``text``, without begin or end ids."""
        chunks, known = self.chunk.findall(self.library.normalize(text)), self.chunks
        for new in set(chunks).difference(known):
            known[new] = self.encode_chunk(new)
        ids = list(chain.from_iterable(map(known.__getitem__, chunks)))
        if len(known) > KNOWN_CHUNKS:
            known.clear()
        if len(self.pairs) > KNOWN_PAIRS:
            self.pairs.clear()
        return ids

    def decode(self, ids: list[int]) -> str:
        return self.library.decode(ids)


@lru_cache(maxsize=2)
def codec(model_file: str) -> PieceCodec:
    """The worker's codec, built once per model."""
    return PieceCodec(model_file)


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """doc_id and ids (array of int) for each row of ``docs`` (doc_id, text); a null text has no ids.

    The model file must be readable at this path on every executor.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = codec(model_file).encode
        for batch, _ in text_slices(batches, "text"):
            ids = pa.array([encode(t or "") for t in batch.column("text").to_pylist()], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), ids], names=["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, ids array<int>")


def round_trip(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode each row of ``docs`` (doc_id, text), decode its ids, and return digests of both.

    Columns: doc_id, n_tokens, ids_sha256 (of the decimal ids joined by
    commas), decoded_sha256 (of the decoded text in UTF-8), exact (the decoded
    text equals the given one). A null text counts as empty. Nothing as large
    as the ids leaves the worker.
    """

    def digests(text: str) -> tuple:
        coder = codec(model_file)
        ids = coder.encode(text)
        decoded = coder.decode(ids)
        joined = ",".join(map(str, ids))
        return len(ids), sha256(joined.encode()).hexdigest(), sha256(decoded.encode()).hexdigest(), decoded == text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _ in text_slices(batches, "text"):
            columns = zip(*(digests(t or "") for t in batch.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), *map(pa.array, columns)],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "exact"],
            )

    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string, exact boolean"
    return docs.select("doc_id", "text").mapInArrow(run, schema)
