"""Passwords, keys and tokens in texts.

Known forms are found by their patterns. Other secrets look random, so two
Markov models of neighbouring characters are trained, one on the secrets that
the patterns label and one on the ordinary words around them. A string that the
first model explains far better than the second is a secret as well.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kinds in the order in which they are listed: pattern, what a text must have at least to hold a match.
PATTERNS = {
    "assign": (ASSIGN, r"(?i)password|passwd|secret|token|api_?key"),
    "access": (r"AKIA[A-Z0-9]{12,}", "AKIA"),
    "hex": (r"[0-9a-f]{32,}", "[0-9a-f]{32}"),
}
ASSIGNED_LENGTH = 8

#: Strings that are weighed by the models.
CANDIDATE = r"[A-Za-z0-9+/_=-]{16,}"
ORDINARY = r"(?<![A-Za-z0-9+/_=-])[A-Za-z_]{8,}(?![A-Za-z0-9+/_=-])"
#: Characters with a state of their own; all others share state 0.
STATES = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
N_STATES = len(STATES) + 1
#: Log-likelihood ratio from which a string is a secret: one in 20,000 ordinary strings reaches it.
LEAST_RATIO = 10.0

SPANS = "array<struct<start:bigint,kind_order:int,kind:string,end:bigint,value:string>>"


def _spans(text: Column, kind: str, order: int, pattern: str, value: int = 0) -> Column:
    """All leftmost non-overlapping matches with their places in code points.

    Places follow from the lengths of the matches and of the text between them.
    """
    found = F.arrays_zip(
        F.split(text, pattern).alias("before"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(value)).alias("value"),
    )
    walked = F.aggregate(
        F.filter(found, lambda m: m["match"].isNotNull()),
        F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(SPANS).alias("spans")),
        lambda a, m: F.struct(
            (a["at"] + F.length(m["before"]) + F.length(m["match"])).alias("at"),
            F.concat(a["spans"], F.array(F.struct(
                (a["at"] + F.length(m["before"])).alias("start"),
                F.lit(order).alias("kind_order"),
                F.lit(kind).alias("kind"),
                (a["at"] + F.length(m["before"]) + F.length(m["match"])).alias("end"),
                m["value"].alias("value"),
            ))).cast(SPANS).alias("spans"),
        ),
    )
    return walked["spans"]


def patterned_secrets(docs: DataFrame) -> DataFrame:
    """doc_id, text (null read as empty) and base, the spans of all ``PATTERNS``."""
    text, none = F.col("text"), F.array().cast(SPANS)
    kinds = []
    for order, (kind, (pattern, hint)) in enumerate(PATTERNS.items()):
        spans = _spans(text, kind, order, pattern, 2 if kind == "assign" else 0)
        if kind == "assign":
            spans = F.filter(spans, lambda s: F.length(s["value"]) >= ASSIGNED_LENGTH)
        kinds.append(F.when(text.rlike(hint), spans).otherwise(none))
    return (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("base", F.array_sort(F.concat(*kinds)))
    )


def labelled_samples(found: DataFrame) -> DataFrame:
    """sample and random: the values of all secrets found by patterns, and the ordinary long words of the same texts."""
    holders = found.where(F.size("base") > 0)
    secrets = holders.select(F.explode("base.value").alias("sample"), F.lit(True).alias("random"))
    words = F.explode(F.regexp_extract_all("text", F.lit(ORDINARY), F.lit(0)))
    return secrets.union(holders.select(words.alias("sample"), F.lit(False).alias("random")))


def _state(text: Column, at: Column) -> Column:
    return F.instr(F.lit(STATES), F.substring(text, at, F.lit(1)))


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of each pair of states, from ``samples`` (sample, random).

    Counts are taken over all samples; at most two for each pair of states
    reach the driver. Every pair counts once more than it occurs. Without
    samples of both sorts all ratios are 0.
    """
    pairs = F.transform(
        F.sequence(F.lit(1), F.length("sample") - 1),
        lambda i: _state(F.col("sample"), i) * N_STATES + _state(F.col("sample"), i + 1),
    )
    counted = (
        samples.where(F.length("sample") > 1)
        .select("random", F.explode(pairs).alias("pair"))
        .groupBy("random", "pair").count().collect()
    )
    counts = {True: [1.0] * N_STATES**2, False: [1.0] * N_STATES**2}
    for row in counted:
        counts[row.random][row.pair] += row["count"]
    if len({row.random for row in counted}) < 2:
        return [0.0] * N_STATES**2

    def log_likelihood(of: list[float], pair: int) -> float:
        first = pair - pair % N_STATES
        return math.log(of[pair] / sum(of[first : first + N_STATES]))

    return [log_likelihood(counts[True], i) - log_likelihood(counts[False], i) for i in range(N_STATES**2)]


def ratio(text: Column, model: list[float]) -> Column:
    """Sum of the pairs' log-likelihood ratios over a string of two characters or more."""
    return F.aggregate(
        F.sequence(F.lit(1), F.length(text) - 1),
        F.lit(0.0),
        lambda total, i: total + F.get(F.lit(model), _state(text, i) * N_STATES + _state(text, i + 1)),
    )


def scan_secrets(docs: DataFrame) -> DataFrame:
    """All secrets in each row of ``docs`` (doc_id, text).

    Columns: doc_id, base (spans found by ``PATTERNS``) and spans (with those
    found by the models, of kind ``random``, where they touch none of base).
    Both are sorted by start, then kind. A null text counts as empty.
    """
    found = patterned_secrets(docs)
    model = train(labelled_samples(found))
    candidates = F.when(F.col("text").rlike(CANDIDATE), _spans(F.col("text"), "random", len(PATTERNS), CANDIDATE))

    def apart(span: Column) -> Column:
        return ~F.exists("base", lambda b: (b["start"] < span["end"]) & (span["start"] < b["end"]))

    more = F.filter(candidates, lambda s: apart(s) & (ratio(s["value"], model) >= LEAST_RATIO))
    return found.select(
        "doc_id", "base", F.array_sort(F.concat("base", F.coalesce(more, F.array().cast(SPANS)))).alias("spans")
    )


def listed(spans: str) -> Column:
    """The spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")
