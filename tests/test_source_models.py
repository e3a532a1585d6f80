"""Models fitted on the rebuilt history, against results counted from the stored matches."""

from collections import Counter

import pytest

from touchline.operators.matches import dedup_match_stats
from touchline.plans import end_to_end
from touchline.sources.tables import read_table


def test_forecast_from_source_tables_has_the_real_tiers(spark, sf001, tmp_path):
    points = Counter()
    for m in dedup_match_stats(read_table(spark, sf001, "match_stats")).where("season = '2024/25'").collect():
        margin = m.home_score - m.away_score
        points[m.league, m.home_team] += 3 if margin > 0 else int(margin == 0)
        points[m.league, m.away_team] += 3 if margin < 0 else int(margin == 0)
    tiers, place = {}, Counter()
    for league, team in sorted(points, key=lambda k: (k[0], -points[k], k[1])):
        place[league] += 1
        tiers[league, team] = 0 if place[league] <= 5 else 1 if place[league] <= 17 else 2
    rows = end_to_end.source_tier_forecast(spark, sf001, str(tmp_path / "merged"), str(tmp_path / "report")).collect()
    assert rows and all(r.season == "2024/25" for r in rows)
    assert {(r.league, r.team): r.target for r in rows} == {k: tiers[k] for k in ((r.league, r.team) for r in rows)}
    for r in rows:
        chances = (r.p_top5, r.p_mid, r.p_releg)
        assert sum(chances) == pytest.approx(1) and chances[r.predicted_tier] == max(chances)
    report = {r.row_label: r for r in spark.read.parquet(str(tmp_path / "report")).collect()}
    right = sum(r.predicted_tier == r.target for r in rows)
    assert report["accuracy"].f1 == pytest.approx(right / len(rows))
    assert right > max(Counter(r.target for r in rows).values())  # better than one tier for all


def test_rank_regression_from_source_tables_beats_the_mean(spark, sf001, tmp_path):
    found = end_to_end.source_rank_regression(spark, sf001, str(tmp_path / "merged"), str(tmp_path / "model")).first()
    assert found.n_test == -(-3 * found.n_profiles // 10)
    assert found.r2 > 0 and 0 < found.mae < 5  # the mean rank of 20 teams is off by 5
