"""Season history of the merged match table: seasons, team rows, points, ranks, tiers.

The merged table has no season column. Seasons are stacked per league, newest first,
in ``rid`` order, and ``id`` restarts at 1 where a season starts. Everything below is
keyed by ``league`` first so leagues are processed in parallel.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.text import next_season, percent_number

LOG = logging.getLogger(__name__)

# Season labels of the stacked blocks of the merged history, newest block first.
STACKED_SEASONS = ("2024/25", "2023/24", "2022/23", "2021/22")

# Accepted column-name stems per measure, in priority order.
MEASURE_SYNONYMS = {
    "score": ("score", "goals"),
    "xg": ("xg",),
    "possession": ("possession", "poss"),
    "corners": ("corners", "corner"),
    "yellow_cards": ("yellow_cards", "yellows"),
}

TOP_TIER_MAX_RANK = 5
RELEGATION_MIN_RANK = 18
RATING_BASE = 2000
RATING_STEP = 25


def season_blocks(merged: DataFrame, seasons: Sequence[str] = STACKED_SEASONS) -> DataFrame:
    """Season of every merged row from where ``id`` restarts at 1, in ``rid`` order.

    block = number of rows of the league with ``id = 1`` at or before the row, minus
    one; block i is ``seasons[i]``, any other block has a NULL season. Only a league's
    first ``len(seasons) + 1`` starts can change a label, so those few are kept and a
    row's block is a lookup in them, with no window over the league.
    """
    order = Window.partitionBy("league").orderBy("rid")
    starts = (merged.filter(F.col("id") == 1).select("league", "rid")
              .withColumn("_start", F.row_number().over(order)).filter(F.col("_start") <= len(seasons) + 1)
              .groupBy("league").agg(F.collect_list("rid").alias("_starts")))
    labels = F.array(*[F.lit(s) for s in seasons])
    rid = F.col("rid")
    block = F.coalesce(F.size(F.filter("_starts", lambda s: s <= rid)), F.lit(0)) - 1
    season = F.when((block >= 0) & (block < len(seasons)), F.get(labels, block))
    return merged.join(starts, "league", "left").withColumn("season", season).drop("_starts")


def resolve_measures(columns: Sequence[str], synonyms: dict = MEASURE_SYNONYMS) -> dict:
    """Map each (measure, side) to the first column present: ``<stem>_<side>`` is tried
    before ``<side>_<stem>``, stems in priority order. A missing measure is an error."""
    present = set(columns)
    found = {}
    for base, stems in synonyms.items():
        for side in ("home", "away"):
            for stem in stems:
                hit = next((c for c in (f"{stem}_{side}", f"{side}_{stem}") if c in present), None)
                if hit:
                    found[(base, side)] = hit
                    break
            else:
                raise KeyError(f"no column for {base} ({side})")
    return found


def normalize_percentages(df: DataFrame, cols: Sequence[str] | None = None,
                          order: str = "rid") -> DataFrame:
    """Turn percentage text columns into numbers (0-100, no division by 100).

    With ``cols`` omitted, every text ``*_home`` column whose first non-NULL value in
    ``order`` contains ``%`` is converted together with its ``*_away`` twin. The sniff
    is one aggregate row (one value per candidate column), whatever the table size.
    """
    if cols is None:
        text = [f.name for f in df.schema.fields
                if f.name.endswith("_home") and f.dataType.simpleString() == "string"]
        if not text:
            return df
        first = df.agg(*[F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order))).alias(c)
                         for c in text]).first()
        cols = []
        for c in text:
            if first[c] is not None and "%" in first[c]:
                cols.append(c)
                twin = c[: -len("_home")] + "_away"
                if twin in df.columns:
                    cols.append(twin)
    return df.select(*[percent_number(F.col(c)).alias(c) if c in cols else F.col(c) for c in df.columns])


PERCENT_MEASURES = ("possession", "pass_accuracy", "duels_won")


def import_history(export: DataFrame) -> DataFrame:
    """Seasons, measure names and percentages of a renamed history as the models expect them.

    The columns found to hold percentages are logged. Percentage measures are numbers in any
    case, also where a column has no value to tell by.
    """
    found = resolve_measures(export.columns)
    numbers = normalize_percentages(export)
    changed = [c for c, kind in numbers.dtypes if kind != dict(export.dtypes)[c]]
    LOG.warning("percentage columns: %s", ", ".join(changed) or "none")
    named = season_blocks(numbers).select(
        "*", *[F.col(c).alias(f"_{base}_{side}") for (base, side), c in found.items()])

    def pair(base: str, kind: str) -> list[Column]:
        return [F.col(f"_{base}_{side}").cast(kind).alias(f"{base}_{side}") for side in ("home", "away")]

    def percent(base: str) -> list[Column]:
        names = {side: f"_{base}_{side}" if (base, side) in found else f"{base}_{side}" for side in ("home", "away")}
        types = dict(named.dtypes)
        return [(percent_number(F.col(c)) if types[c] == "string" else F.col(c)).alias(f"{base}_{side}")
                for side, c in names.items()]

    return named.select(
        "rid", "league", "season", "id", "match_id", "home_team", "away_team",
        *[F.col(f"_score_{side}").cast("int").alias(f"{side}_score") for side in ("home", "away")],
        *pair("xg", "double"), *[c for base in PERCENT_MEASURES for c in percent(base)],
        *pair("corners", "int"), *pair("yellow_cards", "int"),
        "home_market_value_total_mil_eur", "away_market_value_total_mil_eur", "home_avg_age", "away_avg_age")


def possession_numeric(merged: DataFrame) -> DataFrame:
    """Possession text such as ``55%`` as numbers on a 0-100 scale (NULL if unreadable)."""
    return merged.select(
        "rid",
        percent_number(F.col("possession_home")).alias("possession_home"),
        percent_number(F.col("possession_away")).alias("possession_away"))


def team_matches(seasoned: DataFrame, order: Sequence[str] | None = None) -> DataFrame:
    """One row per team and match: the side's own measures and the opponent's.

    ``match_no`` numbers a team's rows in a season: all home rows by ``rid``, then all
    away rows by ``rid``; the form and squad features are defined on this numbering. It
    is therefore not the round of the match; pass ``order`` (columns of a true
    chronology, such as a kick-off time) to number rows in match order instead.
    """
    cols = resolve_measures(seasoned.columns)
    rows = seasoned.filter(F.col("season").isNotNull())

    def side(name: str, other: str, is_home: int):
        def m(base, s):
            c = F.col(cols[(base, s)])
            return percent_number(c) if base == "possession" else c

        return F.struct(
            F.col(f"{name}_team").alias("team"),
            F.lit(is_home).alias("is_home"),
            F.col(f"{name}_market_value_total_mil_eur").cast("double").alias("market_value_mil"),
            F.col(f"{name}_avg_age").cast("double").alias("avg_age"),
            *[x for base in MEASURE_SYNONYMS for x in (
                m(base, name).alias(base), m(base, other).alias(f"{base}_against"))],
        )

    extra = [c for c in (order or []) if c not in ("league", "season", "rid")]
    exploded = rows.select(
        "league", "season", "rid", *extra,
        F.inline(F.array(side("home", "away", 1), side("away", "home", 0))))
    within = Window.partitionBy("league", "season", "team")
    numbering = within.orderBy(*order, "rid") if order else within.orderBy(F.desc("is_home"), "rid")
    return exploded.withColumn("match_no", F.row_number().over(numbering).cast("bigint")).select(
        "league", "season", "rid", "team", F.col("is_home").cast("int").alias("is_home"),
        "market_value_mil", "avg_age",
        F.col("score").cast("int").alias("score"), F.col("score_against").cast("int").alias("score_against"),
        F.col("xg").cast("double").alias("xg"), F.col("xg_against").cast("double").alias("xg_against"),
        "possession", "possession_against",
        F.col("corners").cast("int").alias("corners"),
        F.col("corners_against").cast("int").alias("corners_against"),
        F.col("yellow_cards").cast("int").alias("yellow_cards"),
        F.col("yellow_cards_against").cast("int").alias("yellow_cards_against"),
        "match_no")


def match_points(score, against):
    """3 for a win, 1 for a draw, 0 otherwise (a missing score counts as 0)."""
    return F.when(score > against, 3).when(score == against, 1).otherwise(0)


def season_points(tm: DataFrame) -> DataFrame:
    """Season points per team counted from match scores, every row included."""
    win = F.col("score") > F.col("score_against")
    draw = F.col("score") == F.col("score_against")
    wins = F.count(F.when(win, 1))
    draws = F.count(F.when(draw, 1))
    return tm.groupBy("league", "season", "team").agg(
        F.count(F.lit(1)).alias("matches"),
        wins.alias("wins"),
        draws.alias("draws"),
        (F.lit(3) * wins + draws).cast("bigint").alias("points_total"),
        F.sum("score").cast("bigint").alias("goals_for"),
        F.sum("score_against").cast("bigint").alias("goals_against"))


def season_ranks(points: DataFrame) -> DataFrame:
    """Unique rank by points, level teams by name in binary order; goal difference
    plays no part."""
    order = Window.partitionBy("league", "season").orderBy(F.desc("points_total"), F.asc("team"))
    return points.withColumn("rank", F.row_number().over(order).cast("int"))


def tier_of(rank, top_max: int = TOP_TIER_MAX_RANK, bottom_min: int = RELEGATION_MIN_RANK):
    """0 top places, 2 relegation places, 1 otherwise; ignores league size."""
    return F.when(rank <= top_max, 0).when(rank >= bottom_min, 2).otherwise(1).cast("int")


def rating_of(rank, base: int = RATING_BASE, step: int = RATING_STEP):
    """Starting rating: a linear function of the previous season's rank."""
    return (F.lit(base) - F.lit(step) * (rank - 1)).cast("int")


def starting_ratings(ranked: DataFrame) -> DataFrame:
    """Each ranked team-season moved to the next season label with its rating."""
    return ranked.select(
        "league", next_season(F.col("season")).alias("season"), "team",
        F.col("rank").cast("int").alias("prev_rank"),
        rating_of(F.col("rank")).alias("elo_start"))


def season_tier_ratings(points: DataFrame) -> DataFrame:
    """Rank, tier and starting rating of every team-season.

    The rating comes from the same team's rank in the same league in the season just
    before; a team with no row there gets NULL, even if it played earlier.
    """
    ranked = season_ranks(points)
    ratings = starting_ratings(ranked).select("league", "season", "team", "elo_start")
    return (ranked.join(ratings, ["league", "season", "team"], "left")
            .select("league", "season", "team", "points_total", "rank",
                    tier_of(F.col("rank")).alias("tier"), "elo_start"))
