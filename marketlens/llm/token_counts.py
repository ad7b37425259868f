"""Token counts of whole texts, without keeping the tokens.

Texts are cut where no token can reach across: between a character that is not
white space and white space after it. The pieces repeat a lot, so each batch
encodes only those that the worker has not met yet, in calls of a bounded
number of bytes, and keeps nothing but their lengths.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.arrow_text import text_slices

COUNTS = "doc_id bigint, n_bytes bigint, n_tokens bigint"

CALL_BYTES = 1 << 20
KNOWN_PIECES = 400_000
LONGEST_KNOWN = 64

#: White space as tokenizers see it. Python's \s also has the separators 1C to 1F.
_SPACE, _OTHER = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
_PIECE = re.compile(f"{_SPACE}*{_OTHER}+|{_SPACE}+")


class Counter:
    """Counts tokens with a byte-level BPE tokenizer that splits words at white space.

    Special tokens written out in a text count as the tokenizer's file says;
    none are added, and nothing is cut off or padded.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, int] = {}

    def _lengths(self, pieces: list[str]) -> Iterator[int]:
        """Encode in calls of about ``CALL_BYTES`` each."""
        rest = iter(pieces)
        while call := list(islice(rest, 1)):
            size = len(call[0])
            while size < CALL_BYTES and (more := next(rest, None)) is not None:
                call.append(more)
                size += len(more)
            for encoding in self.tokenizer.encode_batch_fast(call, add_special_tokens=False):
                yield len(encoding)

    def count(self, texts: list[str]) -> list[int]:
        if len(self.known) > KNOWN_PIECES:
            self.known.clear()
        split = [_PIECE.findall(text) for text in texts]
        new = list(set().union(*split).difference(self.known))
        self.known.update(zip(new, self._lengths(new)))
        counts = [sum(map(self.known.__getitem__, pieces)) for pieces in split]
        for piece in new:
            if len(piece) > LONGEST_KNOWN:
                del self.known[piece]
        return counts


@lru_cache(maxsize=2)
def counter(tokenizer_file: str) -> Counter:
    """The worker's counter, built once per tokenizer."""
    return Counter(tokenizer_file)


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of each row of ``docs`` (doc_id, text), and whether it has over ``limit`` tokens.

    The file must be readable at this path on every executor. A null text
    counts as empty: no bytes, no tokens. Repeated rows stay repeated.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(tokenizer_file).count
        for batch, text in text_slices(batches, "text"):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").cast(pa.int64()),
                    pa.array(text.offsets[1:] - text.offsets[:-1], pa.int64()),
                    pa.array(count(texts), pa.int64()),
                ],
                names=["doc_id", "n_bytes", "n_tokens"],
            )

    counted = docs.select("doc_id", "text").mapInArrow(run, COUNTS)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
