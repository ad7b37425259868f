"""Column expressions for text: trimming, folding, matching and labels.

All are built-in Spark expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed from both ends of form input: space, tab, newline,
# carriage return, vertical tab and NUL.
TRIM_CHARS = " \t\n\r\x0b\x00"

# Accented Latin letters (lower case), grouped by the plain letter they fold to.
ACCENT_GROUPS = {
    "a": "àáâãäåāăą", "c": "çćĉċč", "d": "ďđ", "e": "èéêëēĕėęě", "g": "ĝğġģ",
    "h": "ĥħ", "i": "ìíîïĩīĭįı", "j": "ĵ", "k": "ķ", "l": "ĺļľŀł", "n": "ñńņň",
    "o": "òóôõöøōŏő", "r": "ŕŗř", "s": "śŝşš", "t": "ţťŧ", "u": "ùúûüũūŭůűų",
    "w": "ŵ", "y": "ýÿŷ", "z": "źżž",
}
ACCENTED = "".join(ACCENT_GROUPS.values())
PLAIN = "".join(base * len(marks) for base, marks in ACCENT_GROUPS.items())
# Letters that fold to two letters.
LIGATURES = (("ß", "ss"), ("æ", "ae"), ("œ", "oe"))


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean(c: str | Column) -> Column:
    """Trim form input the way the site does (see ``TRIM_CHARS``); null stays null."""
    return F.btrim(col(c), F.lit(TRIM_CHARS))


def fold(c: str | Column) -> Column:
    """Lower-case and strip Latin accents, for comparisons that ignore both."""
    out = F.translate(F.lower(col(c)), ACCENTED, PLAIN)
    for src, dst in LIGATURES:
        out = F.replace(out, F.lit(src), F.lit(dst))
    return out


def fold_key(c: str | Column) -> Column:
    """Comparison key ignoring case, Latin accents and trailing spaces."""
    return F.rtrim(fold(c))


def like_pattern(term: str) -> Column:
    """A ``%term%`` pattern over folded text.

    ``%`` and ``_`` in the term keep their wildcard meaning; a backslash is
    a literal character, so it is escaped for Spark's LIKE.
    """
    folded = fold(F.lit(term))
    return F.concat(F.lit("%"), F.replace(folded, F.lit("\\"), F.lit("\\\\")), F.lit("%"))


def matches(c: str | Column, term: str) -> Column:
    """Does the text contain ``term``, ignoring case and accents, with wildcards."""
    return F.like(fold(c), like_pattern(term))


def collapse_ws(c: str | Column) -> Column:
    """Every run of white space made one space, ends trimmed."""
    return F.trim(F.regexp_replace(col(c), r"\s+", " "))


def excerpt(c: str | Column, length: int) -> Column:
    """Collapsed text; longer than ``length`` characters becomes its first
    ``length - 3`` characters plus ``...``."""
    text = collapse_ws(c)
    return F.when(
        F.char_length(text) > length,
        F.concat(F.substring(text, 1, length - 3), F.lit("...")),
    ).otherwise(text)


def sentence_label(c: str | Column) -> Column:
    """Underscores made spaces and only the first letter upper-cased."""
    text = F.translate(col(c), "_", " ")
    return F.concat(F.upper(F.substring(text, 1, 1)), F.substring(text, 2, 1 << 30))


def title_label(c: str | Column) -> Column:
    """Underscores made spaces and every word capitalised."""
    return F.initcap(F.translate(col(c), "_", " "))


def first_upper(c: str | Column) -> Column:
    """First letter upper-cased, the rest as stored."""
    text = col(c)
    return F.concat(F.upper(F.substring(text, 1, 1)), F.substring(text, 2, 1 << 30))


def money_text(c: str | Column) -> Column:
    """``R`` plus the amount with comma thousands separators and two decimals."""
    return F.concat(F.lit("R"), F.format_number(F.round(col(c), 2), 2))


def day_text(c: str | Column) -> Column:
    """A timestamp as ``03 Apr 2026`` (UTC session time zone)."""
    return F.date_format(col(c), "dd MMM yyyy")


def blank_to_null(c: str | Column) -> Column:
    """Trimmed text, or null when it is empty."""
    return F.nullif(clean(c), F.lit(""))
