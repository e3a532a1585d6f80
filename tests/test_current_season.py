"""Forecasts, projections, the refetch queue and in-play statistics on made-up matches and pages."""

import datetime as dt
import itertools
import math

import pytest
from pyspark.sql import functions as F

from touchline.modeling import goals, outlook
from touchline.operators import fixtures as fx
from touchline.operators import pages as pg
from touchline.operators import relaunch
from touchline.sources.tables import read_table

START = dt.datetime(2025, 9, 1, 18)
FIXTURES = "league long, season string, match_id string, round int, home_team string, away_team string, kickoff_at timestamp"
PAGES = "page_id long, league long, season string, kind string, url string, fetched_at timestamp, html string"


def at(minutes):
    return START + dt.timedelta(minutes=minutes)


def page(page_id, match, minutes, shots=None):
    """A made-up statistics page; without ``shots`` it shows no statistics."""
    block = "" if shots is None else (
        f"<div data-testid='wcl-statistics'><p class='wcl-category_7qsgP'>Strzały łącznie</p>"
        f"<p class='wcl-homeValue_-iJBW'>{shots}</p><p class='wcl-awayValue_rQvxs'>1</p></div>")
    return (page_id, 1, "2025/26", "stats", f"https://x.test/mecz/pilka-nozna/{match}/#/a", at(minutes), f"<html>{block}</html>")


def test_latest_announcement_counts(spark):
    rows = [(1, "m", 1, at(0), at(-9)), (2, "m", 2, None, at(-5)), (3, "m", 3, at(60), at(-5)), (4, "n", 1, None, at(-5))]
    calendar = spark.createDataFrame([(e, 1, "2025/26", m, n, "A", "B", k, l) for e, m, n, k, l in rows],
                                     "entry_id long, league long, season string, match_id string, round int, "
                                     "home_team string, away_team string, kickoff_at timestamp, listed_at timestamp")
    got = {r.match_id: (r.round, r.kickoff_at) for r in fx.season_fixtures(calendar, "2025/26").collect()}
    assert got == {"m": (3, at(60)), "n": (1, None)}


def test_refetch_queue_reasons(spark):
    fixtures = spark.createDataFrame([(1, "2025/26", m, 1, "A", "B", k) for m, k in [
        ("never", at(0)), ("blank", at(0)), ("early", at(0)), ("done", at(0)), ("late", at(1000)), ("undated", None), ("DONE", at(0))]], FIXTURES)
    rows = [page(1, "blank", 500), page(2, "early", 119, 3), page(3, "early", 300), page(4, "done", 120, 5),
            page(5, "done", 200), page(6, "late", 1119, 2), page(4, "done", 120, 5)]
    got = {r.match_id: (r.reason, r.last_fetched_at) for r in
           fx.stats_refetch_queue(fixtures, spark.createDataFrame(rows, PAGES)).collect()}
    assert got == {"never": ("never_fetched", None), "DONE": ("never_fetched", None), "blank": ("no_statistics", at(500)),
                   "early": ("in_play_only", at(300))}


def test_timeline_shows_the_latest_page_up_to_each_minute(spark):
    fixtures = spark.createDataFrame([(1, "2025/26", m, 1, "A", "B", at(0) if m == "m" else None) for m in "mu"], FIXTURES)
    rows = [page(1, "m", -1, 9), page(3, "m", 20, 1), page(2, "m", 50, 2), page(5, "m", 75, "x"), page(6, "m", 75, 4),
            page(7, "m", 75, 3), page(8, "m", 106, 8), page(9, "u", 20, 1), page(2, "m", 50, 2)]
    got = {r.minute: (r.page_id, r.total_shots_home, r.xg_home) for r in
           fx.inplay_stats_timeline(fixtures, spark.createDataFrame(rows, PAGES)).collect()}
    assert got == {30: (3, 1, 0.0), 45: (3, 1, 0.0), 60: (2, 2, 0.0), 75: (7, 3, 0.0), 90: (7, 3, 0.0), 105: (7, 3, 0.0)}


def test_result_chances_equal_the_sums(spark):
    def poisson(rate, k):
        return math.exp(-rate) * rate ** k / math.factorial(k)

    rates = [(1.4, 1.1), (0.05, 3.9), (2.0, 2.0)]
    got = spark.createDataFrame(rates, "h double, a double").select("h", "a", goals.result_chances(F.col("h"), F.col("a")).alias("c")).collect()
    for r in got:
        both = {(i, j): poisson(r.h, i) * poisson(r.a, j) for i in range(40) for j in range(40)}
        want = [sum(p for (i, j), p in both.items() if s(i, j)) for s in (lambda i, j: i > j, lambda i, j: i == j, lambda i, j: i < j)]
        assert [r.c.p_home, r.c.p_draw, r.c.p_away] == pytest.approx(want, abs=1e-9)


def test_goal_model_beats_result_shares(spark, data_dir):
    from touchline.plans import stored

    losses = {r.forecast: r for r in goals.forecast_log_loss(stored.dedup_match_stats(spark, f"{data_dir}/sf0.1"), "2024/25").collect()}
    assert losses["goal_model"].matches > 1000
    assert losses["goal_model"].log_loss < losses["result_shares"].log_loss - 0.03


def test_unknown_teams_and_leagues_get_average_chances(spark):
    results = spark.createDataFrame([(1, "2024/25", "A", "B", 3, 0), (1, "2024/25", "B", "A", 0, 1)],
                                    "league long, season string, home_team string, away_team string, home_score int, away_score int")
    games = spark.createDataFrame([(1, "A", "B"), (1, "N", "M"), (2, "P", "Q")], "league long, home_team string, away_team string")
    for known in (results, results.limit(0)):
        got = {r.home_team: r for r in goals.fit_goal_model(known, "2025/26").predict(games).collect()}
        assert len(got) == 3 and all(abs(r.p_home + r.p_draw + r.p_away - 1) < 1e-9 for r in got.values())
    assert goals.fit_goal_model(results, "2025/26").predict(games).filter("home_team = 'A'").first().p_home > 0.5


def test_outcome_chances_equal_full_enumeration(spark):
    # Seven teams, so the top five leaves two out; four matches have 81 possible endings.
    teams = {"A": 9, "B": 8, "C": 8, "D": 7, "E": 6, "F": 6, "Ł": 5}
    games = [("A", "F", .5, .2, .3), ("E", "F", .2, .5, .3), ("Ł", "D", .6, .2, .2), ("Ł", "B", .1, .1, .8)]
    projected = spark.createDataFrame([(1, "s", t, p, 0) for t, p in teams.items()], "league long, season string, team string, points long, remaining long")
    forecasts = spark.createDataFrame([(1, "s", f"m{i}", *g) for i, g in enumerate(games)],
                                      "league long, season string, match_id string, home_team string, away_team string, "
                                      "p_home double, p_draw double, p_away double")
    top, mean = dict.fromkeys(teams, 0.0), dict.fromkeys(teams, 0.0)
    for ends in itertools.product(range(3), repeat=len(games)):
        points, chance = dict(teams), 1.0
        for (home, away, *p), end in zip(games, ends):
            chance *= p[end]
            points[home] += (3, 1, 0)[end]
            points[away] += (0, 1, 3)[end]
        for rank, team in enumerate(sorted(teams, key=lambda t: (-points[t], t)), start=1):
            top[team] += chance * (rank <= 5)
            mean[team] += chance * rank
    got = outlook.season_outcome_chances(projected, forecasts).collect()
    assert sum(r.p_top5 for r in got) == pytest.approx(5) and all(r.p_releg == 0 for r in got)
    for r in got:
        assert r.p_top5 == pytest.approx(top[r.team], abs=0.015)
        assert r.expected_rank == pytest.approx(mean[r.team], abs=0.05)


def test_projection_counts_points_and_chances(spark):
    table = spark.createDataFrame([(1, "s", "A", 2, 4), (1, "s", "B", 2, 3)], "league long, season string, team string, played long, points long")
    games = spark.createDataFrame([(1, "s", "A", "C", .5, .3, .2)], "league long, season string, home_team string, away_team string, p_home double, p_draw double, p_away double")
    got = {r.team: r for r in outlook.projected_final_table(table, games.select("league", "season", "home_team", "away_team"), games).collect()}
    assert got["A"].expected_points == pytest.approx(4 + 1.8) and got["C"].expected_points == pytest.approx(0.9)
    assert (got["B"].expected_points, got["B"].remaining, got["B"].projected_rank, got["C"].played) == (3.0, 0, 2, 0)


def test_renamed_classes_give_the_same_blocks(spark, sf001):
    """Stored pages whose class names are replaced by made-up ones, two for each."""
    pages = read_table(spark, sf001, "web_pages").filter("kind = 'stats'")
    names = {"wcl-category_7qsgP": "k1", "wcl-homeValue_-iJBW": "k2", "wcl-awayValue_rQvxs": "k3", "wcl-value_x": "k4"}
    renamed = pages
    for old, new in names.items():
        suffix = F.when(F.col("page_id") % 2 == 0, "a").otherwise("b")
        renamed = renamed.withColumn("html", F.replace("html", F.lit(old), F.concat(F.lit(new), suffix)))
    parts = relaunch.stat_page_parts(renamed).cache()
    classes = relaunch.learn_classes(parts, pg.match_stat_pivot(pages)).cache()
    assert {(r.class_name, r.role) for r in classes.collect()} == {
        (f"{k}{s}", role) for s in "ab" for k, role in (("k1", "label"), ("k2", "home_value"), ("k3", "away_value"))}
    got, want = relaunch.blocks_by_role(parts, classes), pg.stat_blocks(pages)
    assert got.columns == want.columns and got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0
