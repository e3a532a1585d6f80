"""Rebuild the merged match history from the three stored source tables.

Each stored match gets both clubs' final table row and squad values. Names must match
exactly; a squad value is used only where exactly one row of the league season carries
the name. The dimension sides are per team-season, far smaller than the matches;
adaptive execution broadcasts them when their measured size allows and falls back to a
sort-merge join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.matches import dedup_match_stats, season_sequence
from touchline.operators.standings import final_table_rows
from touchline.session import cut_lineage

MATCH_COLUMNS = (
    "id", "match_id", "home_team", "away_team", "home_score", "away_score", "xg_home", "xg_away",
    "possession_home", "possession_away", "total_shots_home", "total_shots_away",
    "shots_on_target_home", "shots_on_target_away", "big_chances_home", "big_chances_away",
    "corners_home", "corners_away", "yellow_cards_home", "yellow_cards_away")
VALUE_COLUMNS = ("market_value_total_mil_eur", "market_value_avg_mil_eur", "avg_age")
TABLE_COLUMNS = ("rank", "points", "goal_difference")


def unique_team_values(values: DataFrame) -> DataFrame:
    """Squad values of names that occur exactly once in their league season."""
    agg = values.groupBy("league", "season", "team").agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.first(c).alias(c) for c in VALUE_COLUMNS])
    return agg.filter(F.col("_n") == 1).drop("_n")


def merge_season_tables(ms: DataFrame, standings: DataFrame, values: DataFrame) -> DataFrame:
    """The merged history: one row per stored match with both clubs' data, numbered
    ``rid`` 1.. per league by season descending, id, then match_id."""
    matches = cut_lineage(dedup_match_stats(ms).select("league", "season", *MATCH_COLUMNS))
    table = final_table_rows(standings).select("league", "season", "team_name", *TABLE_COLUMNS)
    squad = unique_team_values(values)
    # Numbering reads its input several times, so it runs on the stored matches alone.
    out = season_sequence(matches, "rid", ["id", "match_id"])
    for side in ("home", "away"):
        t = table.select(
            "league", "season", F.col("team_name").alias(f"{side}_team"),
            F.col("team_name").alias(f"team_name_{side}"),
            *[F.col(c).alias(f"{c}_{side}") for c in TABLE_COLUMNS])
        v = squad.select("league", "season", F.col("team").alias(f"{side}_team"),
                         *[F.col(c).alias(f"{side}_{c}") for c in VALUE_COLUMNS])
        out = out.join(t, ["league", "season", f"{side}_team"], "left")
        out = out.join(v, ["league", "season", f"{side}_team"], "left")
    return out.select(
        "league", "season", "rid", *MATCH_COLUMNS,
        *[f"home_{c}" for c in VALUE_COLUMNS], *[f"away_{c}" for c in VALUE_COLUMNS],
        "team_name_home", "rank_home", "points_home", "goal_difference_home",
        "team_name_away", "rank_away", "points_away", "goal_difference_away")


def unmatched_team_names(ms: DataFrame, values: DataFrame) -> DataFrame:
    """Names that fail the exact-name join between matches and squad values, per
    league season present in both tables, with how many rows carry them.

    Both name lists go into one union and one grouping per (league, season, name); a
    window over the names of a league season (a few dozen) tells whether the league
    season occurs in both tables.
    """
    match_names = ms.select("league", "season", F.explode(F.array_distinct(
        F.array("home_team", "away_team"))).alias("name"), F.lit(True).alias("_m"))
    value_names = values.select("league", "season", F.col("team").alias("name"), F.lit(False).alias("_m"))
    per_name = match_names.unionByName(value_names).groupBy("league", "season", "name").agg(
        F.count(F.when(F.col("_m"), 1)).alias("_in_m"), F.count(F.when(~F.col("_m"), 1)).alias("_in_v"))
    ls = Window.partitionBy("league", "season")
    both = (F.max(F.col("_in_m") > 0).over(ls)) & (F.max(F.col("_in_v") > 0).over(ls))
    side = (F.when((F.col("_in_m") > 0) & (F.col("_in_v") == 0), "matches_only")
            .when((F.col("_in_v") > 0) & (F.col("_in_m") == 0), "values_only"))
    rows = F.when(F.col("side") == "matches_only", F.col("_in_m")).otherwise(F.col("_in_v"))
    return (per_name.withColumn("_both", both).withColumn("side", side)
            .filter(F.col("_both") & F.col("side").isNotNull())
            .select("league", "season", "name", "side", rows.cast("bigint").alias("rows")))
