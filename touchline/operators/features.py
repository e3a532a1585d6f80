"""Model features built from team-match rows and season ranks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.history import match_points

K = ["league", "season", "team"]
CUTOFFS = (5, 10, 15, 20, 25, 30)

# Inputs of the final-rank regressor that must all be present in a home-match row.
HOME_PROFILE_INPUTS = (
    "xg_home", "total_shots_home", "corners_home", "yellow_cards_home",
    "home_market_value_avg_mil_eur", "home_avg_age",
    "goal_difference_home", "points_home", "rank_home")
HOME_PROFILE_MEANS = (
    "xg_home", "total_shots_home", "corners_home", "yellow_cards_home",
    "home_market_value_avg_mil_eur", "home_avg_age")
HOME_PROFILE_MAXIMA = ("goal_difference_home", "rank_home")


def squad_profile(tm: DataFrame, last: int = 3) -> DataFrame:
    """Mean squad value and age over a team's last ``last`` rows by ``match_no``.

    These figures come from the end of the season they describe, so a "pre-season"
    feature built on them already sees that season.
    """
    top = Window.partitionBy(*K)
    tail = tm.withColumn("_max", F.max("match_no").over(top)).filter(
        F.col("match_no") > F.col("_max") - last)
    return tail.groupBy(*K).agg(
        F.avg("market_value_mil").alias("market_value_mil"),
        F.avg("avg_age").alias("avg_age"),
        F.count(F.lit(1)).alias("n_rows"))


def preseason_features(profile: DataFrame, tiers: DataFrame, ratings: DataFrame) -> DataFrame:
    """Squad value, age, starting rating and tier label of every team-season."""
    return (profile.join(ratings.select(*K, "elo_start"), K, "left")
            .join(tiers.select(*K, F.col("tier").alias("target")), K, "left")
            .select(*K, "market_value_mil", "avg_age",
                    F.col("elo_start").cast("int").alias("elo_start"),
                    F.col("target").cast("int").alias("target")))


def rolling_form(tm: DataFrame, cutoffs: Sequence[int] = CUTOFFS) -> DataFrame:
    """Form at each cutoff: points over the last 5 and 10 rows up to the cutoff and the
    mean xG difference over all of them.

    ``match_no`` is 1..n inside a team-season, so the rows up to cutoff c are 1..m with
    m = min(c, n), and the last k of them are those with match_no > m - k: one
    aggregation per (team-season, cutoff), no per-cutoff sort.
    """
    n = F.max("match_no").over(Window.partitionBy(*K))
    rows = (tm.withColumn("_n", n)
            .withColumn("_points", match_points(F.col("score"), F.col("score_against")))
            .withColumn("_xgd", F.col("xg") - F.col("xg_against"))
            .withColumn("cutoff", F.explode(F.array(*[F.lit(int(c)) for c in cutoffs])))
            .filter(F.col("match_no") <= F.col("cutoff"))
            .withColumn("_m", F.least(F.col("cutoff").cast("bigint"), F.col("_n"))))

    def last(k: int):
        return F.sum(F.when(F.col("match_no") > F.col("_m") - k, F.col("_points")).otherwise(0))

    return rows.groupBy(*K, "cutoff").agg(
        last(5).cast("bigint").alias("form5"),
        last(10).cast("bigint").alias("form10"),
        F.avg("_xgd").alias("xg_diff_mean")).select(
        *K, F.col("cutoff").cast("int").alias("cutoff"), "form5", "form10", "xg_diff_mean")


def rolling_training_table(form: DataFrame, preseason: DataFrame) -> DataFrame:
    """Form at each cutoff with the full-season squad figures, rating and label."""
    return form.join(preseason.select(*K, "market_value_mil", "avg_age", "elo_start", "target"),
                     K, "left")


def prior_tier_rates(tiers: DataFrame) -> DataFrame:
    """How often a team finished in each tier in its earlier seasons of the league,
    smoothed: (count + 1/3) / (k + 1). Only strictly earlier seasons count."""
    earlier = (Window.partitionBy("league", "team").orderBy("season")
               .rowsBetween(Window.unboundedPreceding, -1))
    k = F.count(F.lit(1)).over(earlier)

    def rate(t: int):
        hits = F.count(F.when(F.col("tier") == t, 1)).over(earlier)
        return (hits + F.lit(1.0 / 3.0)) / (k + F.lit(1.0))

    return tiers.select(
        *K, k.cast("bigint").alias("prior_seasons"),
        rate(0).alias("rate_top"), rate(1).alias("rate_mid"), rate(2).alias("rate_releg"))


def team_match_counts(tm: DataFrame) -> DataFrame:
    """Rows, home rows and away rows per team and season."""
    return tm.groupBy(*K).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("is_home") == 1, 1)).alias("home_rows"),
        F.count(F.when(F.col("is_home") == 0, 1)).alias("away_rows"))


def row_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows per value of ``keys`` (coverage counts such as rows per season)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))


def first_rows(df: DataFrame, keys: Sequence[str], order: Sequence, n: int, name: str = "position") -> DataFrame:
    """The first ``n`` rows of each group in ``order``, numbered from 1 in ``name``. Tasks
    drop all others before the shuffle."""
    number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(name, number.cast("int")).filter(F.col(name) <= n)


def complete_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where none of ``cols`` is NULL or NaN."""
    cond = F.lit(True)
    types = dict(df.dtypes)
    for c in cols:
        ok = F.col(c).isNotNull()
        if types[c] in ("double", "float"):
            ok = ok & ~F.isnan(F.col(c))
        cond = cond & ok
    return df.filter(cond)


def home_profiles(merged: DataFrame) -> DataFrame:
    """Per (league, team, final points): means of complete home-match rows and maxima
    of goal difference and rank. Points stand in for the season, so equal points in
    two seasons give one profile with the worse rank."""
    rows = complete_rows(merged, HOME_PROFILE_INPUTS).filter(F.col("team_name_home").isNotNull())
    return rows.groupBy("league", "team_name_home", "points_home").agg(
        *[F.avg(F.col(c).cast("double")).alias(c) for c in HOME_PROFILE_MEANS],
        *[F.max(c).cast("int").alias(c) for c in HOME_PROFILE_MAXIMA])
