"""Corrected tier chances and error ranges against plain versions, and models against naive forecasts."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline.modeling import calibration
from touchline.plans import current_season, end_to_end
from touchline.plans import history as hp
from touchline.plans import models as mp
from touchline.plans import stored
from touchline.sources.tables import read_table

SCORED = "league long, season string, team string, p_top5 double, p_mid double, p_releg double, target int"


def isotonic(x, y):
    """Least-squares non-decreasing fit at each value of ``x``, by pooling neighbours that fall."""
    pools = [[[v], [b for a, b in zip(x, y) if a == v]] for v in sorted(set(x))]
    i = 0
    while i + 1 < len(pools):
        if np.mean(pools[i][1]) > np.mean(pools[i + 1][1]):
            after = pools.pop(i + 1)
            pools[i] = [pools[i][0] + after[0], pools[i][1] + after[1]]
            i = max(0, i - 1)
        else:
            i += 1
    return {v: np.mean(ys) for values, ys in pools for v in values}


def made_up_forecasts(spark, n, seed):
    draw = np.random.default_rng(seed)
    chances = np.round(draw.dirichlet([1, 1, 1], n), 1)
    return [(1, "s", f"t{i}", *map(float, c), int(draw.integers(3))) for i, c in enumerate(chances)]


def test_corrected_chances_are_isotonic_fits(spark):
    rows = made_up_forecasts(spark, 200, 5)
    earlier = spark.createDataFrame(rows, SCORED)
    got = calibration.calibrate(earlier, earlier).collect()
    fits = [isotonic([r[3 + t] for r in rows], [r[6] == t for r in rows]) for t in range(3)]
    assert len(got) == 200
    for r in got:
        fixed = [fits[t][r[f"raw_{c}"]] for t, c in enumerate(("top5", "mid", "releg"))]
        want = [f / sum(fixed) for f in fixed] if sum(fixed) else [r.raw_top5, r.raw_mid, r.raw_releg]
        assert [r.p_top5, r.p_mid, r.p_releg] == pytest.approx(want, abs=1e-9)


def test_chances_stay_without_earlier_forecasts(spark):
    scored = spark.createDataFrame(made_up_forecasts(spark, 20, 6), SCORED)
    for r in calibration.calibrate(scored, scored.limit(0)).collect():
        total = r.raw_top5 + r.raw_mid + r.raw_releg
        assert r.p_top5 == pytest.approx(r.raw_top5 / total) and r.predicted_tier in (0, 1, 2)


def exact_share(sample, metric, value, draws=6_000):
    """How often the metric of rows drawn with replacement is below ``value``."""
    draw = np.random.default_rng(1)
    return np.mean([metric(sample[draw.integers(len(sample), size=len(sample))]) < value for _ in range(draws)])


def test_models_beat_the_naive_forecasts(spark, data_dir):
    rows = {(r.forecast, r.metric): r for r in mp.forecast_error_ranges(spark, f"{data_dir}/sf0.1").collect()}
    assert len(rows) == 6 and all(r.low <= r.value <= r.high for r in rows.values())
    assert rows["tier_model", "weighted_f1"].value > rows["same_tier", "weighted_f1"].value
    assert rows["rank_model", "mae"].value < rows["same_rank", "mae"].value


def test_appended_current_matches_change_no_feature(spark, sf001):
    pages, values = read_table(spark, sf001, "web_pages"), read_table(spark, sf001, "team_market_values")
    matches = stored.dedup_match_stats(spark, sf001)
    teams = end_to_end.pg.current_season_table(end_to_end.pg.results_page_matches(pages)).select("league", "team").collect()
    # Made-up results of the season in progress, as ingestion would append them.
    new = matches.limit(1).withColumn("league", F.lit(teams[0].league)).withColumn("season", F.lit("2025/26")).withColumn(
        "home_team", F.lit(teams[0].team)).withColumn("away_team", F.lit(teams[1].team))
    before = end_to_end.current_team_features(pages, matches, values)
    after = end_to_end.current_team_features(pages, matches.unionByName(new), values)
    assert sorted(before.collect(), key=str) == sorted(after.collect(), key=str)


def test_goal_model_forecasts_cover_what_is_left(spark, sf001):
    state = current_season.SeasonState(spark, sf001, None, None)
    left, played = state.forecasts.count(), state.results.join(state.fixtures, ["league", "season", "match_id"]).count()
    assert left + played == state.fixtures.count() and left > 0
    table = state.projected_table().collect()
    assert sum(r.remaining for r in table) == 2 * left
    assert all(r.points <= r.expected_points <= r.points + 3 * r.remaining for r in table)
