"""Where a season in progress is heading: projected tables and the chances of each final place."""

from __future__ import annotations

import sys
import zlib

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.history import RELEGATION_MIN_RANK, TOP_TIER_MAX_RANK, tier_of

# Ship the functions below to Python workers by value: executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

K = ["league", "season", "team"]
SIMULATIONS = 40_000
BLOCK = 2_000

OUTCOMES = "league long, season string, team string, p_top5 double, p_mid double, p_releg double, expected_rank double"


def _team_forecasts(forecasts: DataFrame) -> DataFrame:
    """Each match of ``forecasts`` from both sides, with the points the team can expect."""
    def side(own: str, other: str):
        return F.struct(F.col(f"{own}_team").alias("team"),
                        (F.lit(3.0) * F.col(f"p_{own}") + F.col("p_draw")).alias("expected"))

    return forecasts.select("league", "season", F.inline(F.array(side("home", "away"), side("away", "home"))))


def projected_final_table(table: DataFrame, fixtures: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Points won so far plus the points expected from each match left, per team.

    Teams come from the current ``table`` and from ``fixtures``, so a league without a result has
    its table too. Level teams are ranked by name.
    """
    listed = fixtures.select("league", "season", F.explode(F.array("home_team", "away_team")).alias("team"))
    teams = table.select(*K).unionByName(listed).distinct()
    left = _team_forecasts(forecasts).groupBy(*K).agg(
        F.count(F.lit(1)).alias("remaining"), F.sum("expected").alias("_expected"))

    def or_zero(name: str, kind: str):
        return F.coalesce(F.col(name), F.lit(0)).cast(kind)

    out = (teams.join(table.select(*K, "played", "points"), K, "left").join(left, K, "left")
           .select(*K, *[or_zero(c, "long").alias(c) for c in ("played", "points", "remaining")],
                   (or_zero("points", "double") + or_zero("_expected", "double")).alias("expected_points")))
    order = Window.partitionBy("league", "season").orderBy(F.desc("expected_points"), "team")
    return (out.withColumn("projected_rank", F.row_number().over(order).cast("int"))
            .withColumn("projected_tier", tier_of(F.col("projected_rank"))))


def _play_out(simulations: int, seed: int):
    def run(key: tuple, teams: pd.DataFrame, matches: pd.DataFrame) -> pd.DataFrame:
        if teams.empty:
            return pd.DataFrame(columns=[*K, "p_top5", "p_mid", "p_releg", "expected_rank"])
        teams = teams.sort_values("team", key=lambda names: names.map(str.encode)).reset_index(drop=True)
        matches = matches.sort_values("match_id")
        place, n = {team: i for i, team in enumerate(teams["team"])}, len(teams)
        home, away = (matches[f"{side}_team"].map(place).to_numpy(dtype="int64") for side in ("home", "away"))
        win, not_lost = matches["p_home"].to_numpy(), (matches["p_home"] + matches["p_draw"]).to_numpy()
        # The same league always gets the same draws, also when a lost task runs again.
        draws = np.random.default_rng([seed, zlib.crc32(repr(key).encode())])
        placed = np.zeros((n, n))
        # Points won by each team in each match: a matrix that is zero but for its two teams.
        at_home, on_road = np.zeros((len(matches), n)), np.zeros((len(matches), n))
        at_home[np.arange(len(matches)), home] = 1
        on_road[np.arange(len(matches)), away] = 1
        for done in range(0, simulations, BLOCK):
            size = min(BLOCK, simulations - done)
            drawn = draws.random((size, len(matches)))
            home_won, home_safe = drawn < win, drawn < not_lost
            drawn_match = home_safe & ~home_won
            points = (teams["points"].to_numpy() + (3.0 * home_won + drawn_match) @ at_home
                      + (3.0 * ~home_safe + drawn_match) @ on_road)
            # Level teams rank by name, their order here.
            order = np.argsort(-points, axis=1, kind="stable")
            for rank in range(n):
                placed[:, rank] += np.bincount(order[:, rank], minlength=n)
        placed /= simulations
        top, releg = placed[:, :TOP_TIER_MAX_RANK].sum(axis=1), placed[:, RELEGATION_MIN_RANK - 1:].sum(axis=1)
        mid = placed[:, TOP_TIER_MAX_RANK:RELEGATION_MIN_RANK - 1].sum(axis=1)
        return teams[K].assign(p_top5=top, p_mid=mid, p_releg=releg, expected_rank=placed @ np.arange(1, n + 1))

    return run


def season_outcome_chances(projected: DataFrame, forecasts: DataFrame, simulations: int = SIMULATIONS,
                           seed: int = 42) -> DataFrame:
    """Chances of every team to end in the top places, the middle or the relegation places.

    Each league plays its remaining matches ``simulations`` times, every match by its own chances; at
    40,000 times a chance is off by 0.0025 (one standard error) at most. Leagues run in parallel. A group
    holds one row per team and per match left, which the round robin bounds.
    """
    league = ["league", "season"]
    matches = forecasts.select(*league, "match_id", "home_team", "away_team", "p_home", "p_draw")
    chances = (projected.select(*K, "points").groupBy(*league).cogroup(matches.groupBy(*league))
               .applyInPandas(_play_out(simulations, seed), OUTCOMES))
    return projected.select(*K, "points", "remaining").join(chances, K)
