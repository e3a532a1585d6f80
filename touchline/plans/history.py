"""Jobs over the merged match history of a table folder.

Each function takes a Spark session and the folder that holds the tables and returns
the job's result as a DataFrame. The season is recovered from the stacked layout first
(``season_blocks``); every later step reuses that plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import features as feat
from touchline.operators import history as hist
from touchline.session import cut_lineage
from touchline.sources.tables import read_table


def _merged(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "all_merged_data")


def merged_team_matches(merged: DataFrame) -> DataFrame:
    return hist.team_matches(hist.season_blocks(merged))


def tier_ratings_from_team_matches(tm: DataFrame) -> DataFrame:
    return hist.season_tier_ratings(hist.season_points(tm))


def preseason_from_team_matches(tm: DataFrame) -> DataFrame:
    points = hist.season_points(tm)
    tiers = hist.season_tier_ratings(points)
    ratings = hist.starting_ratings(hist.season_ranks(points))
    return feat.preseason_features(feat.squad_profile(tm), tiers, ratings)


def season_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Season of every merged row, recovered from the id restarts."""
    return hist.season_blocks(_merged(spark, root).select("rid", "league", "id")).select(
        "rid", "league", "id", "season")


def possession_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Possession text of every merged row as 0-100 numbers."""
    return hist.possession_numeric(_merged(spark, root))


def team_matches(spark: SparkSession, root: str) -> DataFrame:
    """One row per team and merged match, numbered home rows first."""
    return merged_team_matches(_merged(spark, root))


def season_points(spark: SparkSession, root: str) -> DataFrame:
    """Season points per team from match scores."""
    return hist.season_points(team_matches(spark, root))


def season_tier_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Finish, tier and starting rating of every team-season."""
    return tier_ratings_from_team_matches(team_matches(spark, root))


def starting_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Rating of each team for the season after each finished season."""
    ranked = hist.season_ranks(season_points(spark, root))
    return hist.starting_ratings(ranked)


def squad_profile_last3(spark: SparkSession, root: str) -> DataFrame:
    """Squad value and age over each team-season's last three rows."""
    return feat.squad_profile(team_matches(spark, root))


def preseason_features(spark: SparkSession, root: str) -> DataFrame:
    """Pre-season training table with tier labels."""
    return preseason_from_team_matches(cut_lineage(team_matches(spark, root)))


def rolling_form(spark: SparkSession, root: str) -> DataFrame:
    """Form of every team at the six in-season cutoffs."""
    return feat.rolling_form(team_matches(spark, root))


def rolling_training_table(spark: SparkSession, root: str) -> DataFrame:
    """Form at each cutoff joined to the full-season pre-season features."""
    tm = cut_lineage(team_matches(spark, root))
    return feat.rolling_training_table(feat.rolling_form(tm), preseason_from_team_matches(tm))


def team_prior_tier_rates(spark: SparkSession, root: str) -> DataFrame:
    """Leak-free tier history of each team in its league."""
    return feat.prior_tier_rates(season_tier_ratings(spark, root))


def team_match_counts(spark: SparkSession, root: str) -> DataFrame:
    """Team-match row counts per team and season."""
    return feat.team_match_counts(team_matches(spark, root))


def team_match_preview(spark: SparkSession, root: str, rows: int = 3) -> DataFrame:
    """The first team-match rows of each league, home rows first, to check the reshaping."""
    tm = team_matches(spark, root)
    first = feat.first_rows(tm, ["league"], [F.desc("is_home"), "rid"], rows)
    return first.select("league", "position", *[c for c in tm.columns if c != "league"])


def import_renamed_history(spark: SparkSession, root: str) -> DataFrame:
    """A merged history with other column names in the layout that the models read."""
    return hist.import_history(read_table(spark, root, "merged_export"))


def home_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Home-match profiles: the final-rank regressor's rows."""
    return feat.home_profiles(_merged(spark, root))
