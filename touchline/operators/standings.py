"""Stored league tables: typing the goals cell and comparing with rebuilt tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.text import GOALS_RE, ustrip

TABLE_KEY = ["league", "season", "team_name"]


def split_goals(raw):
    """``54:23`` -> (54, 23); anything else -> (NULL, NULL)."""
    text = ustrip(raw)
    ok = text.rlike(GOALS_RE)
    gf = F.when(ok, F.regexp_extract(text, GOALS_RE, 1).try_cast("int"))
    ga = F.when(ok, F.regexp_extract(text, GOALS_RE, 2).try_cast("int"))
    return gf, ga


def typed_standings(st: DataFrame) -> DataFrame:
    """Every stored table row with the goals text split into goals for and against."""
    gf, ga = split_goals(F.col("goals_for"))
    return st.select(
        "league", "season", "rank", "team_name", "matches_played", "wins", "draws", "losses",
        F.col("goals_for").alias("goals_raw"), gf.alias("goals_for"), ga.alias("goals_against"),
        "goal_difference", "points")


def final_table_rows(st: DataFrame) -> DataFrame:
    """Per (league, season, team_name) the row of the most complete table: most
    matches played, then most points, then lowest rank."""
    order = F.struct(F.col("matches_played"), F.col("points"), -F.col("rank"))
    row = F.struct(*[c for c in st.columns if c not in TABLE_KEY])
    best = st.groupBy(*TABLE_KEY).agg(F.max_by(row, order).alias("_r"))
    return best.select(*TABLE_KEY, "_r.*")


def standings_reconciliation(st: DataFrame, derived: DataFrame) -> DataFrame:
    """Scraped final rows against tables rebuilt from stored matches, kept from either
    side; the gap in points exposes missing matches."""
    site = final_table_rows(st).select(
        *TABLE_KEY, F.col("matches_played").alias("site_played"),
        F.col("points").alias("site_points"), F.col("rank").alias("site_rank"))
    rebuilt = derived.select(
        "league", "season", F.col("team").alias("team_name"),
        F.col("played").alias("derived_played"), F.col("points").alias("derived_points"),
        F.col("rank").alias("derived_rank"))
    joined = site.join(rebuilt, TABLE_KEY, "full_outer")
    return joined.select(
        *TABLE_KEY, "site_played", "site_points", "site_rank", "derived_played",
        "derived_points", "derived_rank",
        (F.col("site_points").cast("bigint") - F.col("derived_points")).alias("points_gap"))
