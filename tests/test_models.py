import math
import os

from pyspark.sql import functions as F
from touchline.operators import pages as pg
from touchline.plans import end_to_end
from touchline.plans import history as hp
from touchline.plans import models as mp
from touchline.sources.tables import read_table


def test_walk_forward_rows(spark, data_dir):
    out = mp.walk_forward_from_team_matches(hp.team_matches(spark, os.path.join(data_dir, "sf0.01")),
                                            numTrees=10).collect()
    per = [r for r in out if r.cutoff is not None]
    assert [r.cutoff for r in sorted(per, key=lambda r: r.cutoff)] == [5, 10, 15, 20, 25, 30]
    assert all(0.0 <= r.weighted_f1 <= 1.0 for r in per)
    mean = [r for r in out if r.cutoff is None][0]
    assert math.isclose(mean.weighted_f1, sum(r.weighted_f1 for r in per) / 6)


def test_next_season_forecast_covers_current_teams(spark, sf001):
    out = end_to_end.next_season_tier_forecast(spark, sf001).collect()
    teams = (pg.current_season_table(pg.results_page_matches(read_table(spark, sf001, "web_pages")))
             .filter(F.col("season") == "2025/26").select("league", "team").collect())
    assert {(r.league, r.team) for r in out} == {(r.league, r.team) for r in teams}
    for r in out:
        probs = (r.p_top5, r.p_mid, r.p_releg)
        assert all(0.0 <= p <= 1.0 for p in probs) and abs(sum(probs) - 1.0) < 1e-9
        assert r.predicted_tier == probs.index(max(probs))
