import os

import pytest

from touchline.plans import history as jobs
from touchline.plans import history_sql as sql
from tests.oracle import assert_same

CASES = [
    (jobs.season_blocks, sql.SEASON_BLOCKS_SQL),
    (jobs.possession_numeric, sql.POSSESSION_NUMERIC_SQL),
    (jobs.team_matches, sql.TEAM_MATCHES_SQL),
    (jobs.season_points, sql.SEASON_POINTS_SQL),
    (jobs.season_tier_ratings, sql.SEASON_TIER_RATINGS_SQL),
    (jobs.starting_ratings, sql.STARTING_RATINGS_SQL),
    (jobs.squad_profile_last3, sql.SQUAD_PROFILE_LAST3_SQL),
    (jobs.preseason_features, sql.PRESEASON_FEATURES_SQL),
    (jobs.rolling_form, sql.ROLLING_FORM_SQL),
    (jobs.rolling_training_table, sql.ROLLING_TRAINING_TABLE_SQL),
    (jobs.team_prior_tier_rates, sql.TEAM_PRIOR_TIER_RATES_SQL),
    (jobs.team_match_counts, sql.TEAM_MATCH_COUNTS_SQL),
    (jobs.home_profiles, sql.HOME_PROFILES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, folder, job, query):
    root = os.path.join(data_dir, folder)
    assert_same(job(spark, root), root, query)
