"""A goal model of football matches, and the result chances that follow from it.

Goals are Poisson counts. A side's expected goals are its league's mean for home or away sides,
times the team's attack, times the opponent's defence: a Poisson regression with one attack and one
defence effect per team, drawn towards the league's mean so that few matches cannot say much.
Older seasons count less.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Ship the functions below to Python workers by value: executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SEASON_DECAY = 0.7      # weight of a season against the one after it
PRIOR_GOALS = 12.0      # expected goals' worth of league-average evidence for each team effect
PRIOR_MATCHES = 50.0    # matches' worth of all-league evidence for a league's scoring rates
ITERATIONS = 200
MAX_GOALS = 40          # the chance of more goals than this is far below 1e-12 for real teams
CHANCES = ("p_home", "p_draw", "p_away")

STRENGTHS = "league long, team string, attack double, defence double, home_rate double, away_rate double"


def _start_year(season: Column) -> Column:
    return F.substring(season, 1, 4).try_cast("int")


def _fit_league(home_mean: float, away_mean: float, prior_goals: float, prior_matches: float):
    def fit(pairs: pd.DataFrame) -> pd.DataFrame:
        teams = sorted(set(pairs["home_team"]) | set(pairs["away_team"]))
        place = {team: i for i, team in enumerate(teams)}
        home, away = pairs["home_team"].map(place).to_numpy(), pairs["away_team"].map(place).to_numpy()
        weight, n = pairs["weight"].to_numpy(), len(teams)
        home_goals, away_goals = pairs["home_goals"].to_numpy(), pairs["away_goals"].to_numpy()
        evidence = prior_matches + weight.sum()
        home_rate = (prior_matches * home_mean + home_goals.sum()) / evidence
        away_rate = (prior_matches * away_mean + away_goals.sum()) / evidence

        def per_team(by_home, by_away):
            return np.bincount(home, by_home, n) + np.bincount(away, by_away, n)

        scored, conceded = per_team(home_goals, away_goals), per_team(away_goals, home_goals)
        attack, defence = np.ones(n), np.ones(n)
        for _ in range(ITERATIONS):
            # Each step is the best attack for the given defence, then the reverse.
            before = attack
            attack = (prior_goals + scored) / (prior_goals + per_team(
                weight * home_rate * defence[away], weight * away_rate * defence[home]))
            defence = (prior_goals + conceded) / (prior_goals + per_team(
                weight * away_rate * attack[away], weight * home_rate * attack[home]))
            if np.abs(attack - before).max() < 1e-10:
                break
        return pd.DataFrame({"league": pairs["league"].iloc[0], "team": teams, "attack": attack,
                             "defence": defence, "home_rate": home_rate, "away_rate": away_rate})

    return fit


class GoalModel:
    """Team effects per league, and the scoring rates that hold where nothing is known."""

    def __init__(self, strengths: DataFrame, home_mean: float, away_mean: float):
        self.strengths, self.home_mean, self.away_mean = strengths, home_mean, away_mean

    def predict(self, fixtures: DataFrame) -> DataFrame:
        """``fixtures`` (league, home_team, away_team and more) with ``p_home``, ``p_draw`` and
        ``p_away``. A team without results counts as an average one of its league."""
        rates = self.strengths.groupBy("league").agg(F.first("home_rate").alias("_hr"), F.first("away_rate").alias("_ar"))
        out = fixtures.join(rates, "league", "left")
        for side in ("home", "away"):
            team = self.strengths.select("league", F.col("team").alias(f"{side}_team"),
                                         F.col("attack").alias(f"_{side}_att"), F.col("defence").alias(f"_{side}_def"))
            out = out.join(team, ["league", f"{side}_team"], "left")

        def known(name: str, otherwise: float = 1.0) -> Column:
            return F.coalesce(F.col(name), F.lit(otherwise))

        home = known("_hr", self.home_mean) * known("_home_att") * known("_away_def")
        away = known("_ar", self.away_mean) * known("_away_att") * known("_home_def")
        return (out.withColumn("_chances", result_chances(home, away))
                .select(*fixtures.columns, *[F.col("_chances")[c].alias(c) for c in CHANCES]))


def result_chances(home: Column, away: Column) -> Column:
    """Chances of a home win, a draw and an away win for two expected goal counts."""
    # One pass over k = 0, 1, ...: h and a are the chances of exactly k goals, below_h and
    # below_a those of fewer.
    def step(s: Column, k: Column) -> Column:
        h = F.when(k == 0, F.exp(-s["home"])).otherwise(s["h"] * s["home"] / k)
        a = F.when(k == 0, F.exp(-s["away"])).otherwise(s["a"] * s["away"] / k)
        return F.struct(
            s["home"].alias("home"), s["away"].alias("away"), h.alias("h"), a.alias("a"),
            (s["below_h"] + h).alias("below_h"), (s["below_a"] + a).alias("below_a"),
            (s["p_home"] + h * s["below_a"]).alias("p_home"), (s["p_draw"] + h * a).alias("p_draw"),
            (s["p_away"] + a * s["below_h"]).alias("p_away"))

    start = F.struct(home.alias("home"), away.alias("away"), *[
        F.lit(0.0).alias(c) for c in ("h", "a", "below_h", "below_a", *CHANCES)])

    def finish(s: Column) -> Column:
        total = s["p_home"] + s["p_draw"] + s["p_away"]
        return F.struct(*[(s[c] / total).alias(c) for c in CHANCES])

    return F.aggregate(F.sequence(F.lit(0), F.lit(MAX_GOALS)), start, step, finish)


def fit_goal_model(results: DataFrame, season: str, decay: float = SEASON_DECAY,
                   prior_goals: float = PRIOR_GOALS, prior_matches: float = PRIOR_MATCHES) -> GoalModel:
    """Fit attack and defence on ``results`` (league, season, teams and scores) to forecast matches
    of ``season``.

    Results are summed per league and pair of teams first, so the group that one task fits has at
    most one row per pair of teams, however many results there are.
    """
    weight = F.pow(F.lit(decay), F.lit(int(season[:4])) - _start_year(F.col("season")))
    rows = results.withColumn("_w", weight).filter(
        "home_team != away_team AND home_score IS NOT NULL AND away_score IS NOT NULL AND _w IS NOT NULL")
    pairs = rows.groupBy("league", "home_team", "away_team").agg(
        F.sum("_w").alias("weight"), F.sum(F.col("_w") * F.col("home_score")).alias("home_goals"),
        F.sum(F.col("_w") * F.col("away_score")).alias("away_goals"))
    mean = rows.agg(F.avg("home_score").alias("home"), F.avg("away_score").alias("away")).first()
    # Without any result, both sides are expected to score once.
    home_mean, away_mean = (1.0 if m is None else float(m) for m in (mean["home"], mean["away"]))
    strengths = pairs.groupBy("league").applyInPandas(
        _fit_league(home_mean, away_mean, prior_goals, prior_matches), STRENGTHS)
    return GoalModel(strengths, home_mean, away_mean)


def outcome() -> Column:
    """0 for a home win, 1 for a draw, 2 for an away win."""
    return F.when(F.col("home_score") > F.col("away_score"), 0).when(
        F.col("home_score") == F.col("away_score"), 1).otherwise(2)


def forecast_log_loss(results: DataFrame, season: str, **settings) -> DataFrame:
    """Mean log loss on the matches of ``season`` of a model fitted on earlier seasons only, and of
    the result shares of those seasons, which every useful model has to beat."""
    earlier, test = results.filter(F.col("season") < season), results.filter(F.col("season") == season)
    counts = {r["o"]: r["count"] for r in earlier.groupBy(outcome().alias("o")).count().collect()}
    total = sum(counts.values())
    share = F.array(*[F.lit(counts.get(o, 0) / total if total else 1 / 3) for o in range(3)])
    scored = fit_goal_model(earlier, season, **settings).predict(test)
    chance = F.get(F.array(*CHANCES), outcome())
    losses = scored.agg(F.count(F.lit(1)).alias("matches"), F.avg(-F.log(chance)).alias("goal_model"),
                        F.avg(-F.log(F.get(share, outcome()))).alias("result_shares"))
    return losses.select(F.lit(season).alias("season"), "matches", F.inline(F.array(*[
        F.struct(F.lit(name).alias("forecast"), F.col(name).alias("log_loss")) for name in ("goal_model", "result_shares")])))
