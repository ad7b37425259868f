"""Which URLs to fetch, decided by listed rules and by rules mined from labels.

Frequent-pattern mining finds combinations of URL parts that mostly lead to bad
pages. Each such rule is filed under its rarest part. A URL meets only the rules
filed under parts that it has, and those are compared in full. URLs with the
same parts share one verdict, so a host with a third of all pages is judged as
often as it has different patterns.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: (host, path, verdict): a rule holds for its host and all subdomains, on paths that begin like its own.
RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]

BAD = "bad page"
#: A mined rule holds for this share of labelled pages and for this many of them.
SUPPORT = 0.002
FEWEST_PAGES = 20
#: Share of bad pages among those that a mined rule matches.
CONFIDENCE = 0.8

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_part(url: str, part: str) -> Column:
    """host (A to Z lower-cased) or path of a URL; empty for null and for a text without ://."""
    group = {"host": 1, "path": 2}[part]
    found = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(found, _UPPER, _LOWER) if part == "host" else found


def listed_rule(host: Column, path: Column, rules: list[tuple[str, str, str]] = RULES) -> Column:
    """rule and verdict of the longest listed rule that fits, else null."""
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: (len(r[0] + r[1]), r[:2])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        this = F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))
        out = F.when(fits, this).otherwise(out)
    return out


def url_tokens(url: str) -> Column:
    """The distinct parts of a URL, sorted, with the place where each stands; numbers are left out."""
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\?([^#]*)", 1)
    parts = F.concat(
        F.transform(F.split(url_part(url, "host"), r"\."), lambda x: F.concat(F.lit("host "), x)),
        F.transform(F.split(url_part(url, "path"), r"[/.]"), lambda x: F.concat(F.lit("path "), x)),
        F.transform(F.split(query, "&"), lambda x: F.concat(F.lit("query "), F.substring_index(x, "=", 1))),
        F.array(F.concat(F.lit("scheme "), F.substring_index(F.coalesce(url, F.lit("")), "://", 1))),
    )
    return F.array_sort(F.array_distinct(F.filter(parts, lambda x: ~x.rlike(r" \d*$"))))


def mine_rules(labelled: DataFrame) -> DataFrame:
    """Rules from ``labelled`` (url, bad): needed (parts of a URL), filed_under, confidence, support.

    A rule matches pages of which at least ``CONFIDENCE`` are bad. No rows if
    too few pages are labelled.
    """
    parts = labelled.select(
        F.concat(url_tokens("url"), F.when(F.col("bad"), F.array(F.lit(BAD))).otherwise(F.array().cast("array<string>"))).alias("parts")
    )
    n_pages = parts.count()
    support = max(SUPPORT, FEWEST_PAGES / max(n_pages, FEWEST_PAGES))
    model = FPGrowth(itemsCol="parts", minSupport=support, minConfidence=CONFIDENCE).fit(parts)
    # frequent parts and rules are few: each holds for SUPPORT of all pages at least
    single = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("part"), "freq")
    rules = (
        model.associationRules.where((F.col("consequent")[0] == BAD) & F.lit(n_pages >= FEWEST_PAGES))
        .select(F.array_sort("antecedent").alias("needed"), "confidence", "support")
    )
    rarest = Window.partitionBy("needed").orderBy("freq", "part")
    return (
        rules.withColumn("part", F.explode("needed")).join(single, "part")
        .withColumn("nth", F.row_number().over(rarest)).where("nth = 1")
        .select("needed", F.col("part").alias("filed_under"), "confidence", "support")
    )


def judge_urls(pages: DataFrame, labelled: DataFrame) -> DataFrame:
    """A verdict for each row of ``pages`` (page_id, url), with mined rules from ``labelled`` (url, bad).

    Columns: page_id, host, path, rule (the listed rule that decided, else
    null), verdict (``allow`` or ``block``), pattern and confidence (the most
    reliable mined rule that matches, whether it decided or not, else null). A
    page that no rule concerns is allowed. A null URL has no host and no path.
    """
    rules = mine_rules(labelled)
    parted = pages.select("page_id", "url", url_tokens("url").alias("parts"))
    matched = (
        parted.select("parts").distinct()
        .withColumn("filed_under", F.explode("parts"))
        .join(rules, "filed_under")
        .where(F.size(F.array_except("needed", "parts")) == 0)
        .groupBy("parts").agg(F.max(F.struct("confidence", "support", "needed")).alias("best"))
    )
    listed = listed_rule(F.col("host"), F.col("path"))
    return (
        parted.join(matched, "parts", "left")
        .select("page_id", url_part("url", "host").alias("host"), url_part("url", "path").alias("path"), "best")
        .withColumn("listed", listed)
        .select(
            "page_id", "host", "path", F.col("listed.rule").alias("rule"),
            F.coalesce("listed.verdict", F.when(F.col("best").isNotNull(), "block").otherwise("allow")).alias("verdict"),
            F.array_join("best.needed", ", ").alias("pattern"), F.col("best.confidence").alias("confidence"),
        )
    )
