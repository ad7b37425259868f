"""License notices in texts, found by set similarity with known notices.

A block carries a notice when it holds at least ``CONTAINED`` of the notice's
distinct words. Blocks are lines and, as notices are often wrapped, overlapping
runs of words across lines, long enough for the longest notice. The join that finds all such pairs orders words by how
rare they are in the whole corpus. A block that holds enough of a notice must
hold one of the notice's few rarest words, so only those are joined on; what
could still match by the number of words left in both is then compared in full.
The words must stand together, in a run about as long as the notice: a text that
only uses them here and there carries no notice.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTAINED = 0.9

#: Phrases that name a license outright, and the license.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Short notices and opening sentences of long ones, and the license.
NOTICES = [
    ("all-rights-reserved", "All rights reserved"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License."),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("mit", "Released under the MIT License"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Words of the text in order; A to Z are read as a to z."""
    return F.array_remove(F.split(F.translate(text, _UPPER, _LOWER), _BETWEEN), "")


def _places(found: Column, phrase: str, label: str) -> Column:
    """(word number, label) wherever the phrase's words follow each other."""
    parts = phrase.split()
    last = F.size(found) - len(parts)

    def here(i: Column) -> Column:
        same = F.get(found, i) == parts[0]
        for k, part in enumerate(parts[1:], 1):
            same &= F.get(found, i + k) == part
        return same

    starts = F.when(last >= 0, F.filter(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), here))
    return F.transform(
        F.coalesce(starts, F.array().cast("array<int>")),
        lambda i: F.struct(i.cast("bigint").alias("word"), F.lit(label).alias("label")),
    )


def named_licenses(docs: DataFrame) -> DataFrame:
    """doc_id, n_words and phrases, an array of (word, label), for each row of ``docs`` (doc_id, text)."""
    text = F.coalesce("text", F.lit(""))
    mentions = text.rlike(rf"(?i)license|cc{_BETWEEN}by")
    places = F.concat(*(_places(F.col("found"), p, label) for p, label in PHRASES.items()))
    return (
        docs.select("doc_id", words(text).alias("found"), mentions.alias("mentions"))
        .select(
            "doc_id", F.size("found").cast("bigint").alias("n_words"),
            F.when(F.col("mentions"), places).otherwise(F.array().cast("array<struct<word:bigint,label:string>>")).alias("phrases"),
        )
    )


def _across_lines(docs: DataFrame, longest: int) -> DataFrame:
    """doc_id and found, runs of words of each text with several lines; any ``longest`` words in a row are in one of them."""
    found = F.col("all")
    starts = F.sequence(F.lit(1), F.greatest(F.size(found) - longest, F.lit(1)), F.lit(longest))
    return (
        docs.where(F.contains("text", F.lit("\n"))).select("doc_id", words(F.col("text")).alias("all"))
        .select("doc_id", F.explode(F.transform(starts, lambda at: F.slice(found, at, 2 * longest))).alias("found"))
    )


def noticed_licenses(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """The similarity join: doc_id, label and contained for every notice that some block of a document holds.

    ``contained`` is the largest share of the notice's words in one run of words of a block. The run is as
    long as the notice, and longer by as many words as the notice may lack.
    """
    spark = docs.sparkSession
    known = (
        spark.createDataFrame(notices, "label string, notice string")
        .select("label", F.array_distinct(words(F.col("notice"))).alias("tokens"), F.size(words(F.col("notice"))).alias("n"))
    )
    vocabulary = sorted({token for row in known.select("tokens").collect() for token in row.tokens})
    text = F.coalesce("text", F.lit(""))
    lines = docs.select("doc_id", F.explode(F.split(text, "\n")).alias("block")).select("doc_id", words(F.col("block")).alias("found"))
    longest = max(row.n for row in known.select("n").collect())
    blocks = lines.union(_across_lines(docs, longest))
    # corpus frequency of each word that any notice has; at most one row per such word
    used = lines.select(F.explode(F.array_intersect("found", F.lit(vocabulary))).alias("token"))
    counts = {r.token: r["count"] for r in used.groupBy("token").count().collect()}
    by_rarity = sorted(vocabulary, key=lambda token: (counts.get(token, 0), token))

    notice = known.select(
        "label", "n",
        F.array_intersect(F.lit(by_rarity), "tokens").alias("tokens"),
        F.ceil(F.size("tokens") * F.lit(CONTAINED) - 1e-9).cast("int").alias("needed"),
    )
    heads = notice.select("label", "n", "tokens", "needed", F.posexplode("tokens").alias("at", "token")).where(
        "at <= size(tokens) - needed"
    )
    fewest = min(math.ceil(len(set(r.tokens)) * CONTAINED - 1e-9) for r in known.select("tokens").collect())
    rare = sorted({row.token for row in heads.select("token").collect()})
    candidates = (
        blocks.select("doc_id", "found", F.array_intersect(F.lit(by_rarity), "found").alias("held"))
        .where((F.size("held") >= fewest) & F.arrays_overlap("held", F.lit(rare)))
        .select("doc_id", "found", "held", F.posexplode("held").alias("place", "token"))
        .join(F.broadcast(heads), "token")  # one row per rare word of the given notices
        .where("least(size(tokens) - at, size(held) - place) >= needed")
    )
    in_block = F.size(F.array_intersect("held", "tokens"))
    run = F.col("n") + F.size("tokens") - F.col("needed")
    starts = F.filter(F.sequence(F.lit(1), F.size("found")), lambda at: F.array_contains("tokens", F.get("found", at - 1)))
    together = F.array_max(F.transform(starts, lambda at: F.size(F.array_intersect(F.slice("found", at, run), F.col("tokens")))))
    return (
        candidates.where(in_block >= F.col("needed"))
        .withColumn("shared", together).where("shared >= needed")
        .groupBy("doc_id", "label").agg(F.max(F.col("shared") / F.size("tokens")).alias("contained"))
    )


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licenses that each row of ``docs`` (doc_id, text) names or carries a notice of.

    Columns: doc_id, n_words, n_base (places of ``PHRASES``), first_word and
    last_word (smallest and largest of them, counted in words from 0, null
    without any), base_labels, labels (with those of notices; both distinct,
    sorted and joined by commas) and score (the largest share of a notice in
    one block, 0 if none reaches ``CONTAINED``). A null text counts as empty.
    Rows that repeat a doc_id share the labels found by notices.
    """
    noticed = noticed_licenses(docs).groupBy("doc_id").agg(
        F.collect_set("label").alias("noticed"), F.max("contained").alias("score")  # one label per notice
    )
    named = named_licenses(docs)
    base = F.array_distinct(F.transform("phrases", lambda p: p["label"]))
    both = F.array_union(base, F.coalesce("noticed", F.array().cast("array<string>")))
    return named.join(noticed, "doc_id", "left").select(
        "doc_id", "n_words", F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min(F.transform("phrases", lambda p: p["word"])).alias("first_word"),
        F.array_max(F.transform("phrases", lambda p: p["word"])).alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(both), ",").alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
