"""Stored match statistics: de-duplication, rerun audit, coverage and league tables.

The match scraper appends without a key, so reruns store a match again with a new
``rid``, ``id`` and ``loaded_at``. One copy per (league, season, match_id) is kept: the
one stored first. Aggregations use ``min_by``/``max_by`` and counts, which Spark
combines map-side, so a match or league with many copies never gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.text import utc_day
from touchline.operators.sequence import exact_position

MATCH_KEY = ["league", "season", "match_id"]
# Columns that identify a copy rather than the match it records.
COPY_COLUMNS = ("rid", "id", "loaded_at")


def dedup_match_stats(ms: DataFrame) -> DataFrame:
    """One row per (league, season, match_id): the copy with the lowest ``rid``."""
    cols = ms.columns
    picked = ms.groupBy(*MATCH_KEY).agg(F.min_by(F.struct(*cols), F.col("rid")).alias("_row"))
    return picked.select(*[F.col(f"_row.{c}").alias(c) for c in cols])


def repeated_match_rows(ms: DataFrame) -> DataFrame:
    """Matches stored more than once, with copy range and whether copies disagree in
    any column other than ``rid``, ``id`` and ``loaded_at``."""
    content = F.struct(*[c for c in ms.columns if c not in COPY_COLUMNS and c not in MATCH_KEY])
    return (ms.groupBy(*MATCH_KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("rid").alias("first_rid"), F.max("rid").alias("last_rid"),
        F.min("loaded_at").alias("first_loaded_at"), F.max("loaded_at").alias("last_loaded_at"),
        (F.min(content) != F.max(content)).alias("differ"))
        .filter(F.col("copies") > 1))


def season_sequence(df: DataFrame, name: str, order: list[str]) -> DataFrame:
    """Number rows 1.. per league by season descending, then ``order``.

    Positions are computed inside each (league, season) and shifted by the row
    counts of the league's newer seasons, so no task holds a whole league. A season is cut
    at quantiles: a single id far from all others leaves the parts even.
    """
    inner = exact_position(df, ["league", "season"], order[0], tiebreak=order[1:], name="_pos", buckets=32)
    counts = df.groupBy("league", "season").agg(F.count(F.lit(1)).alias("_n"))
    newer = (Window.partitionBy("league").orderBy(F.desc("season"))
             .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("league", "season", F.coalesce(F.sum("_n").over(newer), F.lit(0)).alias("_off"))
    return (inner.join(offsets, ["league", "season"])
            .withColumn(name, (F.col("_off") + F.col("_pos")).cast("bigint"))
            .drop("_pos", "_off"))


def stacked_seasons(ms: DataFrame) -> DataFrame:
    """Every stored row with its position when seasons are stacked newest first."""
    seq = season_sequence(ms.select("league", "season", "id", "rid"), "stacked_rid", ["id", "rid"])
    return seq.select("league", "stacked_rid", "rid", "season", "id")


def season_coverage(ms: DataFrame) -> DataFrame:
    """Clubs, distinct matches against the double round robin, rerun copies and load
    days of every stored league season."""
    agg = ms.groupBy("league", "season").agg(
        F.size(F.array_union(F.collect_set("home_team"), F.collect_set("away_team"))).alias("_teams"),
        F.count_distinct("match_id").alias("matches"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(utc_day(F.col("loaded_at"))).alias("loads"))
    teams = F.col("_teams").cast("bigint")
    return agg.select(
        "league", "season", teams.alias("teams"), "matches",
        (teams * (teams - 1)).alias("expected"),
        (teams * (teams - 1) - F.col("matches")).alias("missing"),
        "rows", (F.col("rows") - F.col("matches")).alias("extra_copies"), "loads")


def side_rows(ms: DataFrame) -> DataFrame:
    """One row per team and match with goals for and against."""
    home = F.struct(F.col("home_team").alias("team"), F.col("home_score").alias("gf"),
                    F.col("away_score").alias("ga"))
    away = F.struct(F.col("away_team").alias("team"), F.col("away_score").alias("gf"),
                    F.col("home_score").alias("ga"))
    return ms.select("league", "season", F.inline(F.array(home, away)))


def league_table(sides: DataFrame) -> DataFrame:
    """Played, won, drawn, lost, goals and points per team, ranked by points, goal
    difference, goals for, then name in binary order."""
    t = sides.groupBy("league", "season", "team").agg(
        F.count(F.lit(1)).alias("played"),
        F.count(F.when(F.col("gf") > F.col("ga"), 1)).alias("wins"),
        F.count(F.when(F.col("gf") == F.col("ga"), 1)).alias("draws"),
        F.count(F.when(F.col("gf") < F.col("ga"), 1)).alias("losses"),
        F.sum("gf").cast("bigint").alias("goals_for"),
        F.sum("ga").cast("bigint").alias("goals_against"))
    t = (t.withColumn("goal_difference", F.col("goals_for") - F.col("goals_against"))
          .withColumn("points", (F.lit(3) * F.col("wins") + F.col("draws")).cast("bigint")))
    order = Window.partitionBy("league", "season").orderBy(
        F.desc("points"), F.desc("goal_difference"), F.desc("goals_for"), F.asc("team"))
    return t.withColumn("rank", F.row_number().over(order).cast("int"))


def league_tables_from_matches(deduped: DataFrame) -> DataFrame:
    """League tables rebuilt from one copy of every stored match."""
    return league_table(side_rows(deduped)).select(
        "league", "season", "team", "played", "wins", "draws", "losses", "goals_for",
        "goals_against", "goal_difference", "points", "rank")


def league_xg_quantiles(deduped: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate xG quartiles per league season over both sides of every match.

    The sketch is merged map-side, so no full sort happens; its rank error is at most
    n / ``accuracy``.
    """
    values = deduped.select("league", "season", F.explode(F.array("xg_home", "xg_away")).alias("xg"))
    q = F.percentile_approx("xg", [0.25, 0.5, 0.75], accuracy)
    agg = values.groupBy("league", "season").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("league", "season", "n", *[F.get("_q", i).alias(n) for i, n in
                                                  enumerate(("xg_q25", "xg_q50", "xg_q75"))])


def xg_finishing_by_team(deduped: DataFrame) -> DataFrame:
    """Goals against expected goals per team season.

    Matches whose xG is 0 on both sides carry no xG (the site showed none), so they
    count in ``matches`` but not in the xG comparison.
    """
    has_xg = ~((F.col("xg_home") == 0) & (F.col("xg_away") == 0))
    home = F.struct(F.col("home_team").alias("team"), F.col("home_score").alias("gf"),
                    F.col("away_score").alias("ga"), F.col("xg_home").alias("xg"),
                    F.col("xg_away").alias("xga"), has_xg.alias("has_xg"))
    away = F.struct(F.col("away_team").alias("team"), F.col("away_score").alias("gf"),
                    F.col("home_score").alias("ga"), F.col("xg_away").alias("xg"),
                    F.col("xg_home").alias("xga"), has_xg.alias("has_xg"))
    sides = deduped.select("league", "season", F.inline(F.array(home, away)))
    with_xg = F.col("has_xg")
    agg = sides.groupBy("league", "season", "team").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count(F.when(with_xg, 1)).alias("xg_matches"),
        F.sum(F.when(with_xg, F.col("gf"))).cast("bigint").alias("goals"),
        F.sum(F.when(with_xg, F.col("xg"))).alias("xg"),
        F.sum(F.when(with_xg, F.col("ga"))).cast("bigint").alias("goals_against"),
        F.sum(F.when(with_xg, F.col("xga"))).alias("xg_against"))
    return agg.select(
        "league", "season", "team", "matches", "xg_matches", "goals", "xg",
        (F.col("goals") - F.col("xg")).alias("goals_minus_xg"), "goals_against", "xg_against",
        (F.col("goals_against") - F.col("xg_against")).alias("conceded_minus_xga"))


def home_advantage_by_league(deduped: DataFrame) -> DataFrame:
    """Home and away results per league season: points and goals per match by side."""
    hw = F.count(F.when(F.col("home_score") > F.col("away_score"), 1))
    dr = F.count(F.when(F.col("home_score") == F.col("away_score"), 1))
    aw = F.count(F.when(F.col("home_score") < F.col("away_score"), 1))
    n = F.count(F.lit(1))
    agg = deduped.groupBy("league", "season").agg(
        n.alias("matches"), hw.alias("home_wins"), dr.alias("draws"), aw.alias("away_wins"),
        F.sum("home_score").cast("bigint").alias("home_goals"),
        F.sum("away_score").cast("bigint").alias("away_goals"))
    per = F.col("matches").cast("double")
    return agg.select(
        "league", "season", "matches", "home_wins", "draws", "away_wins",
        ((F.lit(3) * F.col("home_wins") + F.col("draws")) / per).alias("home_points_per_match"),
        ((F.lit(3) * F.col("away_wins") + F.col("draws")) / per).alias("away_points_per_match"),
        (F.col("home_goals") / per).alias("home_goals_per_match"),
        (F.col("away_goals") / per).alias("away_goals_per_match"))
