"""Declared schemas of the stored tables.

Timestamps are stored as UTC wall-clock values without a zone; the readers turn them
into Spark timestamps (instants) so results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

_STAT_PAIRS = ["total_shots", "shots_on_target", "big_chances", "corners", "yellow_cards"]


_TYPES = {
    "bigint": T.LongType(), "int": T.IntegerType(), "double": T.DoubleType(),
    "string": T.StringType(), "boolean": T.BooleanType(), "timestamp": T.TimestampType(),
    "timestamp_ntz": T.TimestampNTZType(), "array<string>": T.ArrayType(T.StringType()),
}


def fields(spec: str) -> list[T.StructField]:
    """``"a bigint, b string"`` as nullable struct fields (flat types only)."""
    out = []
    for item in spec.split(","):
        name, kind = item.split()
        out.append(T.StructField(name, _TYPES[kind], True))
    return out


def struct(spec: str) -> T.StructType:
    return T.StructType(fields(spec))


_fields = fields


MATCH_STAT_VALUE_SPEC = (
    "xg_home double, xg_away double, possession_home string, possession_away string, "
    + ", ".join(f"{p}_home int, {p}_away int" for p in _STAT_PAIRS)
)

MATCH_CORE_SPEC = (
    "match_id string, home_team string, away_team string, home_score int, away_score int, "
    + MATCH_STAT_VALUE_SPEC
)

MATCH_STATS = T.StructType(_fields(
    "rid bigint, league bigint, season string, id bigint, " + MATCH_CORE_SPEC
    + ", loaded_at timestamp_ntz"))

STANDINGS = T.StructType(_fields(
    "league bigint, season string, rank int, team_name string, matches_played int, wins int, "
    "draws int, losses int, goals_for string, goal_difference int, points int"))

TEAM_MARKET_VALUES = T.StructType(_fields(
    "league bigint, season string, team string, avg_age double, "
    "market_value_avg_mil_eur double, market_value_total_mil_eur double"))

ALL_MERGED_DATA = T.StructType(_fields(
    "rid bigint, league bigint, id bigint, " + MATCH_CORE_SPEC
    + ", home_market_value_total_mil_eur double, away_market_value_total_mil_eur double"
    ", home_market_value_avg_mil_eur double, away_market_value_avg_mil_eur double"
    ", home_avg_age double, away_avg_age double"
    ", team_name_home string, rank_home int, points_home int, goal_difference_home int"
    ", team_name_away string, rank_away int, points_away int, goal_difference_away int"))

WEB_PAGES = T.StructType(_fields(
    "page_id bigint, league bigint, season string, kind string, url string, "
    "fetched_at timestamp_ntz, html string"))

# The merged history as another exporter names its columns.
MERGED_EXPORT = T.StructType(_fields(
    "rid bigint, league bigint, id bigint, match_id string, home_team string, away_team string, "
    "home_goals int, away_goals int, xg_home double, xg_away double, poss_home string, poss_away string, "
    "pass_accuracy_home string, pass_accuracy_away string, duels_won_home string, duels_won_away string, "
    "corner_home int, corner_away int, yellows_home int, yellows_away int, "
    "home_market_value_total_mil_eur double, away_market_value_total_mil_eur double, "
    "home_avg_age double, away_avg_age double"))

MATCH_CALENDAR = T.StructType(_fields(
    "entry_id bigint, league bigint, season string, match_id string, round int, home_team string, "
    "away_team string, kickoff_at timestamp_ntz, listed_at timestamp_ntz"))

SCHEMAS: dict[str, T.StructType] = {
    "match_stats": MATCH_STATS,
    "standings": STANDINGS,
    "team_market_values": TEAM_MARKET_VALUES,
    "all_merged_data": ALL_MERGED_DATA,
    "web_pages": WEB_PAGES,
    "relaunch_pages": WEB_PAGES,
    "merged_export": MERGED_EXPORT,
    "match_calendar": MATCH_CALENDAR,
}

# Columns that carry a wall-clock UTC time and are exposed as timestamps.
UTC_COLUMNS = {"match_stats": ["loaded_at"], "web_pages": ["fetched_at"], "relaunch_pages": ["fetched_at"],
               "match_calendar": ["kickoff_at", "listed_at"]}
