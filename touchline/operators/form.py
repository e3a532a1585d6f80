"""Form of both teams before each match, in the real order of play."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.history import match_points

MATCH_KEY = ["league", "season", "match_id"]
FORM = ("played", "points", "form5", "form10", "xg_diff_mean")


def latest_kickoffs(calendar: DataFrame) -> DataFrame:
    """The kick-off of every match as it was announced last; null while it has no date."""
    return calendar.groupBy(*MATCH_KEY).agg(
        F.max_by("kickoff_at", F.struct("listed_at", "entry_id")).alias("kickoff_at"))


def dated_matches(matches: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each match between two different teams with its kick-off, null if it has no date."""
    return (matches.filter("home_team != away_team")
            .select(*MATCH_KEY, "home_team", "away_team", "home_score", "away_score", "xg_home", "xg_away")
            .join(latest_kickoffs(calendar), MATCH_KEY, "left"))


def prematch_form(matches: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each match of ``matches`` (one row each) with both teams' form before its kick-off.

    Only matches of the same season with an earlier kick-off count, so a result never
    reaches its own row. A team season has a few dozen matches, which bounds the windows.
    """
    dated = dated_matches(matches, calendar)

    def side(own: str, other: str):
        diff = F.col(f"xg_{own}") - F.col(f"xg_{other}")
        return F.struct(F.lit(own).alias("side"), F.col(f"{own}_team").alias("team"),
                        match_points(F.col(f"{own}_score"), F.col(f"{other}_score")).alias("won"),
                        F.when(~F.isnan(diff), diff).alias("diff"))

    earlier = (Window.partitionBy("league", "season", "team").orderBy(F.unix_micros("kickoff_at"))
               .rangeBetween(Window.unboundedPreceding, -1))
    sides = (dated.filter(F.col("kickoff_at").isNotNull())
             .select(*MATCH_KEY, "kickoff_at", F.inline(F.array(side("home", "away"), side("away", "home"))))
             .withColumn("before", F.array_sort(F.collect_list(F.struct("kickoff_at", "match_id", "won")).over(earlier)))
             .withColumn("xg_diff_mean", F.avg("diff").over(earlier)))

    def points(last: int | None = None):
        rows = F.col("before") if last is None else F.slice(
            "before", F.greatest(F.size("before") - last + 1, F.lit(1)), last)
        return F.aggregate(rows, F.lit(0).cast("long"), lambda total, row: total + row["won"])

    form = sides.select(*MATCH_KEY, "side", F.struct(
        F.size("before").cast("long").alias("played"), points().alias("points"), points(5).alias("form5"),
        points(10).alias("form10"), "xg_diff_mean").alias("form"))
    both = form.groupBy(*MATCH_KEY).agg(
        *[F.first(F.when(F.col("side") == s, F.col("form")), ignorenulls=True).alias(s) for s in ("home", "away")])
    counts = [F.col(f"{s}.{c}").alias(f"{s}_{c}") for s in ("home", "away") for c in FORM[:-1]]
    return dated.join(both, MATCH_KEY, "left").select(
        *MATCH_KEY, "kickoff_at", "home_team", "away_team", "home_score", "away_score", *counts,
        *[F.col(f"{s}.xg_diff_mean").alias(f"{s}_xg_diff_mean") for s in ("home", "away")])
