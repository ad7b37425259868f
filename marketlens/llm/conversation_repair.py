"""Repairing conversations so that user and assistant take turns.

A conversation may start with a system message; then user and assistant
alternate, the assistant last. The cheapest edits that get there are found from
the end backwards: for each message, the cost of finishing well from each state.
Those costs are kept only at about the square root of all messages, and
worked out again for one stretch at a time while the edits are written forwards.

A task receives the facts about a conversation's messages before their texts:
it holds one byte for each message, writes the edits, and then lets the texts
pass. No conversation is ever held in memory, however long it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import groupby
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"

#: Cost of each edit; a message that breaks off costs more if it stays.
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

#: States: nothing yet, after system, after user, after assistant; and whose turn it is then.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}

#: Costs of the four states once no message is left.
END = (0, 2 * INSERT, INSERT, 0)

#: What is wrong with a message, and the initial of its role (in the order of the states).
FAULTS = ("", "blank", "duplicate", "truncated")
INITIALS = "?sua"

REPORT = (
    "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
    "cost bigint, audit string, repaired_sha256 string"
)
TURNS = "conv_id bigint, place bigint, role string, text string"


def _stays(state: int, code: int) -> Iterator[tuple[str, int, int]]:
    """Ways to keep the message ``code`` in ``state``: edit, cost, state after it."""
    fault, role = FAULTS[code // 4], code % 4
    if fault in ("blank", "duplicate"):
        return
    extra = TRUNCATED if fault == "truncated" else 0
    if role == NEXT[state] or (state, role) == (START, SYSTEM):
        yield "K", extra, role
    yield "R", extra + REROLE, NEXT[state]


@cache
def _before(costs: tuple[int, ...], code: int) -> tuple[tuple[int, ...], int]:
    """Costs of the states before the message ``code``, less the smallest of them, and that one."""
    here = [min([DELETE + costs[s], *(cost + costs[to] for _, cost, to in _stays(s, code))]) for s in range(4)]
    here = [min(here[s], INSERT + here[NEXT[s]], 2 * INSERT + here[NEXT[NEXT[s]]]) for s in range(4)]
    least = min(here)
    return tuple(cost - least for cost in here), least


@cache
def _edits(state: int, code: int, after: tuple[int, ...]) -> tuple[str, int]:
    """The first of the cheapest edits up to and with the message ``code``, and the state they lead to."""
    here, least = _before(after, code)
    edits = ""
    while True:
        left = here[state] + least
        if DELETE + after[state] == left:
            return edits + "D", state
        if INSERT + here[NEXT[state]] == here[state]:
            edits, state = edits + "I", NEXT[state]
            continue
        for edit, cost, to in _stays(state, code):
            if cost + after[to] == left:
                return edits + edit, to


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """Cost and initials of the cheapest edits (Delete, Insert, Keep, Rerole); of equal ones the first in ASCII order.

    A code is four times the place in ``FAULTS`` plus the place in ``INITIALS``.
    """
    stretch = isqrt(len(codes)) + 1
    costs, total, checkpoints = END, 0, []
    for at in range(len(codes) - 1, -1, -1):
        if (at + 1) % stretch == 0 or at == len(codes) - 1:
            checkpoints.append(costs)
        costs, least = _before(costs, codes[at])
        total += least
    total += costs[START]
    state, edits = START, []
    for first in range(0, len(codes), stretch):
        part = codes[first : first + stretch]
        after = [checkpoints.pop()]
        for code in part[:0:-1]:
            after.append(_before(after[-1], code)[0])
        for code in part:
            edit, state = _edits(state, code, after.pop())
            edits.append(edit)
    edits.append("I" * (END[state] // INSERT))
    return total, "".join(edits)


def _apply(audit: str, texts: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """Role and text of the repaired messages."""
    state = START
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(texts)
        if edit == "D":
            continue
        state = SYSTEM if edit == "K" and role[0] == "s" else NEXT[state]
        yield (role if edit == "K" else ROLES[state]), text


def _illegal(initials: Iterator[int]) -> int:
    """Neighbours other than system-user, user-assistant and assistant-user."""
    before, n = None, 0
    for role in initials:
        n += before is not None and (before, role) not in ((SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER))
        before = role
    return n


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, tuple, Iterator[tuple[str, str]]]]:
    """Each conversation's id, its report and its repaired messages, which must be read before the next one."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for conv_id, conversation in groupby(rows, lambda row: row[0]):
        codes, first, last, n_turns = bytearray(), None, None, 0
        for is_text, part in groupby(conversation, lambda row: row[1]):
            if is_text:
                yield conv_id, report, _apply(report[-1], ((role, text) for *_, role, text in part))
                continue
            for _, _, turn, code, _, _ in part:
                codes.append(code)
                if turn is not None and turn != last:
                    first, last, n_turns = (turn if first is None else first), turn, n_turns + 1
            faults = [sum(codes.count(4 * fault + role) for role in range(4)) for fault in (1, 2, 3)]
            gaps = last - first + 1 - n_turns if n_turns else 0
            report = (gaps, *faults, _illegal(code % 4 for code in codes), *cheapest_edits(bytes(codes)))


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [column.split()[0] for column in REPORT.split(", ")]
    rows = []
    for conv_id, report, messages in _repaired(batches):
        digest, joint = hashlib.sha256(), ""
        for role, text in messages:
            digest.update(f"{joint}{role}:{text}".encode())
            joint = "\n"
        rows.append((conv_id, *report, digest.hexdigest()))
        if len(rows) == 1000:
            yield _batch(rows, names)
            rows = []
    yield _batch(rows, names)


def _messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "place", "role", "text"]
    rows = []
    for conv_id, _, messages in _repaired(batches):
        for place, message in enumerate(messages):
            rows.append((conv_id, place, *message))
            if len(rows) == 1000:
                yield _batch(rows, names)
                rows = []
    yield _batch(rows, names)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(names)
    strings = {"audit", "repaired_sha256", "role", "text"}
    return pa.RecordBatch.from_arrays(
        [pa.array(c, pa.string() if n in strings else pa.int64()) for n, c in zip(names, columns)], names=names
    )


def _facts_before_texts(turns: DataFrame) -> DataFrame:
    """Each message twice in its conversation's order: first a code for all messages, then their texts.

    All steps use one exchange by conversation.
    """
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ).repartition("conv_id")
    copies = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text", "copy")
    shown = F.rtrim("text", F.lit(BLANKS))
    fault = (
        F.when(shown == "", 1).when(F.col("copy") > 1, 2).when(~F.right(shown, F.lit(1)).isin(".", "!", "?"), 3).otherwise(0)
    )
    initial = F.greatest(F.instr(F.lit(INITIALS[1:]), F.left("role", F.lit(1))), F.lit(0))
    initial = F.when(F.col("role") == "", 0).otherwise(initial)
    numbered = rows.withColumn("copy", F.row_number().over(copies)).withColumn("place", F.row_number().over(order))
    fact = F.struct(F.lit(False).alias("is_text"), (4 * fault + initial).alias("code"), F.lit("").alias("role"), F.lit("").alias("text"))
    text = F.struct(F.lit(True).alias("is_text"), F.lit(0).alias("code"), "role", "text")
    both = numbered.select("conv_id", "turn", "place", F.explode(F.array(fact, text)).alias("row"))
    both = both.select("conv_id", "row.is_text", "turn", "row.code", "row.role", "row.text", "place")
    return both.sortWithinPartitions("conv_id", "is_text", "place").drop("place")


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The repaired messages: conv_id, place (from 0), role and text; see ``repair_report``."""
    return _facts_before_texts(turns).mapInArrow(_messages, TURNS)


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What is wrong with each conversation of ``turns`` (conv_id, turn, role, text), and its repair.

    Messages are ordered by turn (nulls first), role and text. One is blank, else a
    duplicate (its role and text came earlier), else truncated (it does not end with
    ``.``, ``!`` or ``?``), or sound. ``gaps`` counts turns missing between the first and the last,
    ``illegal`` neighbours whose roles do not follow each other. ``cost`` and
    ``audit`` give the cheapest edits: Keep, Rerole, Delete, Insert an empty message.
    Blank and duplicate messages are always deleted. ``repaired_sha256`` is the digest of the
    repaired lines ``role:text``.

    A null role or text counts as empty; an unknown role cannot stay. Rows without
    conv_id form one conversation. Ids of ``conversations`` (conv_id) without messages get
    zeros and an empty audit. An empty table gives no rows.
    """
    report = _facts_before_texts(turns).mapInArrow(_reports, REPORT)
    if conversations is None:
        return report
    ids = conversations.select(F.col("conv_id").alias("id")).distinct()
    joined = ids.join(report, ids["id"].eqNullSafe(report["conv_id"]), "left")
    empty = {"audit": F.lit(""), "repaired_sha256": F.sha2(F.lit(""), 256)}
    return joined.select(
        F.col("id").alias("conv_id"), *(F.coalesce(c, empty.get(c, F.lit(0))).alias(c) for c in report.columns[1:])
    )
