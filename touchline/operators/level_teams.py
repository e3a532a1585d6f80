"""League tables that rank teams level on points by the matches among them."""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.history import match_points
from touchline.operators.matches import league_tables_from_matches

# Ship the functions below to Python workers by value: executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SEASON = ["league", "season"]


def order_level_teams(teams: list, meetings: dict, overall: dict) -> list:
    """``teams``, level on points, from first to last.

    ``meetings[team, opponent]`` holds points, goal difference and goals scored against that
    opponent. The first of the three that differs among ``teams`` splits them; each part that is
    still level starts again with the matches among its own teams. Teams that none of them
    separates follow ``overall``, goal difference and goals scored of the whole season, then name.
    """
    if len(teams) < 2:
        return teams
    among = {t: [sum(meetings[t, o][i] for o in teams if (t, o) in meetings) for i in range(3)] for t in teams}
    for i in range(3):
        values = sorted({among[t][i] for t in teams}, reverse=True)
        if len(values) > 1:
            return [t for v in values
                    for t in order_level_teams([x for x in teams if among[x][i] == v], meetings, overall)]
    return sorted(teams, key=lambda t: (-overall[t][0], -overall[t][1], t))


def _places(rows: pd.DataFrame) -> pd.DataFrame:
    overall = {r.team: (r.goal_difference, r.goals_for) for r in rows.itertuples()}
    met = rows[rows["opponent"].notna()]
    meetings = {(r.team, r.opponent): (r.won, r.goals, r.scored) for r in met.itertuples()}
    ordered = order_level_teams(sorted(overall), meetings, overall)
    first = rows.iloc[0]
    return pd.DataFrame({"league": first["league"], "season": first["season"], "team": ordered,
                         "place": range(1, len(ordered) + 1)})


def head_to_head_tables(matches: DataFrame) -> DataFrame:
    """Final tables by points; level teams are ranked by the matches among them.

    Only teams that share their points with another one are ordered in Python: one group holds
    the level teams of a league season with one row for each opponent they met among themselves.
    """
    table = league_tables_from_matches(matches).drop("rank")
    level = Window.partitionBy(*SEASON, "points")
    table = table.withColumn("level_teams", F.count(F.lit(1)).over(level))
    tied = table.filter("level_teams > 1").select(*SEASON, "team", "points", "goal_difference", "goals_for")

    def side(own: str, other: str):
        scored, conceded = F.col(f"{own}_score"), F.col(f"{other}_score")
        return F.struct(F.col(f"{own}_team").alias("team"), F.col(f"{other}_team").alias("opponent"),
                        match_points(scored, conceded).alias("won"), (scored - conceded).alias("goals"),
                        scored.alias("scored"))

    meetings = (matches.filter("home_team != away_team")
                .select(*SEASON, F.inline(F.array(side("home", "away"), side("away", "home"))))
                .groupBy(*SEASON, "team", "opponent")
                .agg(*[F.sum(c).alias(c) for c in ("won", "goals", "scored")]))
    opponents = tied.select(*SEASON, F.col("team").alias("opponent"), "points")
    among = meetings.join(tied.select(*SEASON, "team", "points"), [*SEASON, "team"]).join(
        opponents, [*SEASON, "opponent", "points"]).drop("points")
    places = (tied.join(among, [*SEASON, "team"], "left").groupBy(*SEASON, "points")
              .applyInPandas(_places, "league long, season string, team string, place int"))
    order = Window.partitionBy(*SEASON).orderBy(F.desc("points"), "place")
    return table.join(places, [*SEASON, "team"], "left").select(
        *SEASON, "team", "played", "goals_for", "goal_difference", "points", "level_teams",
        F.row_number().over(order).cast("int").alias("rank"))
