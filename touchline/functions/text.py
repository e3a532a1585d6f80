"""Scalar column expressions for the text the sites show.

All are built-in Spark expressions (they stay inside whole-stage code generation).
Text is only cast after a regular expression has proven it well formed, because casts
accept forms the sites never mean (``1.5d``) and reject some they do (``1,5``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer text, optional sign.
INTEGER_RE = r"^[+-]?[0-9]+$"
# Unsigned integer text.
UNSIGNED_RE = r"^[0-9]+$"
# Decimal text with '.' as separator, optional sign and exponent.
DECIMAL_RE = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# A goals cell: two unsigned integers joined by ':'.
GOALS_RE = r"^([0-9]+):([0-9]+)$"


def ustrip(col: Column) -> Column:
    """Trim Unicode white space (no-break spaces and tabs too) from both ends."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def int_or_null(col: Column, pattern: str = INTEGER_RE) -> Column:
    """Integer value of well-formed integer text, else NULL (also on overflow)."""
    return F.when(col.rlike(pattern), col.try_cast("int"))


def decimal_or_null(col: Column) -> Column:
    """Double value of decimal text written with '.', else NULL."""
    return F.when(col.rlike(DECIMAL_RE), col.try_cast("double"))


def decimal_comma(col: Column) -> Column:
    """Decimal text written with ',' (``26,4``) as a double, else NULL."""
    return decimal_or_null(ustrip(F.translate(col, ",", ".")))


def percent_number(col: Column) -> Column:
    """Percentage text such as ``55%`` on a 0-100 scale; unreadable text is NULL."""
    return decimal_or_null(ustrip(F.regexp_replace(ustrip(col), r"%+$", "")))


def money_millions(col: Column) -> Column:
    """Squad value text in million EUR.

    ``€`` is removed and the text trimmed; text containing ``mld`` is thousands of
    millions, ``mln`` millions, anything else counts as 0.0. The number uses a decimal
    comma. NULL means the number is unreadable (the row is rejected).
    """
    bare = ustrip(F.replace(col, F.lit("€"), F.lit("")))

    def number(unit: str) -> Column:
        return decimal_or_null(ustrip(F.translate(F.replace(bare, F.lit(unit), F.lit("")), ",", ".")))

    return (F.when(bare.contains("mld"), number("mld") * F.lit(1000.0))
             .when(bare.contains("mln"), number("mln"))
             .otherwise(F.lit(0.0)))


def next_season(season: Column) -> Column:
    """``2021/22`` -> ``2022/23``: the label of the following season."""
    start = F.substring(season, 1, 4).try_cast("int")
    return F.when(season.rlike(r"^[0-9]{4}/[0-9]{2}$"),
                  F.format_string("%d/%02d", start + 1, (start + 2) % 100))


def previous_season(season: Column) -> Column:
    """``2022/23`` -> ``2021/22``."""
    start = F.substring(season, 1, 4).try_cast("int")
    return F.when(season.rlike(r"^[0-9]{4}/[0-9]{2}$"),
                  F.format_string("%d/%02d", start - 1, start % 100))


def stats_match_id(url: Column) -> Column:
    """Match id of a statistics page: the url part after ``/pilka-nozna/`` up to the
    next ``/``; NULL when the url has no such part."""
    return F.when(url.contains("/pilka-nozna/"),
                  F.regexp_extract(url, r"/pilka-nozna/([^/]*)", 1))


def link_match_id(link: Column) -> Column:
    """Third-from-last ``/``-separated part of a results-list link, NULL if the link
    has fewer than three parts."""
    parts = F.split(link, "/", -1)
    return F.when(F.size(parts) >= 3, F.element_at(parts, -3))


def utc_day(ts: Column) -> Column:
    """Calendar day number (UTC) of a timestamp, independent of the session zone."""
    return F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("bigint")
