"""Team ratings from results: match-by-match ratings and opponent-adjusted strengths."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.form import dated_matches

# Ship the functions below to Python workers by value: executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

START_RATING = 1500.0
RATING_GAIN = 20.0
RATING_SPREAD = 400.0

RATED = ("league long, season string, match_id string, kickoff_us long, home_team string, away_team string, "
         "home_before double, away_before double, home_after double, away_after double")


def _rate_in_order(start: float, gain: float, spread: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        league, ratings = None, {}
        for batch in batches:
            rows = []
            for m in batch.itertuples(index=False):
                if m.league != league:
                    league, ratings = m.league, {}
                home, away = ratings.get(m.home_team, start), ratings.get(m.away_team, start)
                gained = gain * (m.outcome - 1.0 / (1.0 + 10.0 ** ((away - home) / spread)))
                ratings[m.home_team], ratings[m.away_team] = home + gained, away - gained
                rows.append((home, away, home + gained, away - gained))
            rated = pd.DataFrame(rows, columns=["home_before", "away_before", "home_after", "away_after"])
            yield pd.concat([batch.drop(columns="outcome"), rated], axis=1)

    return run


def match_ratings(matches: DataFrame, calendar: DataFrame, start: float = START_RATING,
                  gain: float = RATING_GAIN, spread: float = RATING_SPREAD) -> DataFrame:
    """Both teams' ratings before and after every dated match.

    A team starts at ``start`` and carries its rating from match to match, also across
    seasons. The winner takes from the loser ``gain`` times what the result exceeds its
    expected score by; ``spread`` points of difference mean odds of ten to one.

    Each match depends on the one before, so a league is rated in kick-off order by one
    task. That task reads its sorted rows as a stream and keeps one number per team.
    """
    outcome = F.when(F.col("home_score") > F.col("away_score"), 1.0).when(
        F.col("home_score") == F.col("away_score"), 0.5).otherwise(0.0)
    ordered = (dated_matches(matches, calendar).filter("kickoff_at IS NOT NULL")
               .select("league", "season", "match_id", F.unix_micros("kickoff_at").alias("kickoff_us"),
                       "home_team", "away_team", outcome.alias("outcome"))
               .repartition("league").sortWithinPartitions("league", "kickoff_us", "match_id", "season"))
    return ordered.mapInPandas(_rate_in_order(start, gain, spread), RATED).select(
        "league", "season", "match_id", F.timestamp_micros("kickoff_us").alias("kickoff_at"), "home_team",
        "away_team", "home_before", "away_before", "home_after", "away_after")


def _solve_strengths(pairs: pd.DataFrame) -> pd.DataFrame:
    """Strengths of one league season from its team pairs, each row ``matches`` meetings of
    ``team`` with ``opponent`` and the ``margin`` summed over them."""
    teams = sorted(set(pairs["team"]))
    place = {team: i for i, team in enumerate(teams)}
    own, other = pairs["team"].map(place).to_numpy(), pairs["opponent"].map(place).to_numpy()
    met = np.zeros((len(teams), len(teams)))
    np.add.at(met, (own, other), pairs["matches"].to_numpy())
    played = met.sum(axis=1)
    total = np.bincount(own, weights=pairs["margin"].to_numpy(), minlength=len(teams))
    # matches x strength - sum of the opponents' strengths = summed margin. Of all solutions the
    # shortest has sum 0 in every group of linked teams.
    strength = np.linalg.lstsq(np.diag(played) - met, total, rcond=None)[0]
    return pd.DataFrame({
        "league": pairs["league"].iloc[0], "season": pairs["season"].iloc[0], "team": teams,
        "matches": played.astype("int64"), "margin": total / played, "opposition": met @ strength / played,
        "strength": strength})


def opponent_adjusted_strengths(matches: DataFrame) -> DataFrame:
    """Each team's mean goal margin, corrected for home advantage and for the strength of the
    opponents it met, so that seasons with missing matches compare fairly.

    A team's strength is its margin plus the mean strength of its opponents. Matches are summed
    per pair of teams first, so the group that one task solves has at most one row per pair.
    """
    season = ["league", "season"]
    real = matches.filter("home_team != away_team")
    advantage = real.groupBy(*season).agg(F.avg(F.col("home_score") - F.col("away_score")).alias("_h"))
    goals = F.col("home_score") - F.col("away_score")
    sides = real.select(*season, F.inline(F.array(
        F.struct(F.col("home_team").alias("team"), F.col("away_team").alias("opponent"),
                 goals.alias("goals"), F.lit(-1).alias("at_home")),
        F.struct(F.col("away_team").alias("team"), F.col("home_team").alias("opponent"),
                 (-goals).alias("goals"), F.lit(1).alias("at_home")))))
    pairs = (sides.groupBy(*season, "team", "opponent")
             .agg(F.count(F.lit(1)).alias("matches"), F.sum("goals").alias("_g"), F.sum("at_home").alias("_s"))
             .join(advantage, season)
             .select(*season, "team", "opponent", "matches", (F.col("_g") + F.col("_s") * F.col("_h")).alias("margin")))
    return pairs.groupBy(*season).applyInPandas(
        _solve_strengths, "league long, season string, team string, matches long, margin double, "
                          "opposition double, strength double")
