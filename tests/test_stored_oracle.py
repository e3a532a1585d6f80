import os

import duckdb
import pytest

from touchline.plans import stored as jobs
from touchline.plans import stored_sql as sql
from tests.oracle import assert_same

CASES = [
    (jobs.dedup_match_stats, sql.DEDUP_MATCH_STATS_SQL),
    (jobs.repeated_match_rows, sql.REPEATED_MATCH_ROWS_SQL),
    (jobs.stacked_seasons, sql.STACKED_SEASONS_SQL),
    (jobs.season_coverage, sql.SEASON_COVERAGE_SQL),
    (jobs.league_tables_from_matches, sql.LEAGUE_TABLES_FROM_MATCHES_SQL),
    (jobs.typed_standings, sql.TYPED_STANDINGS_SQL),
    (jobs.standings_reconciliation, sql.STANDINGS_RECONCILIATION_SQL),
    (jobs.unmatched_team_names, sql.UNMATCHED_TEAM_NAMES_SQL),
    (jobs.merge_season_tables, sql.MERGE_SEASON_TABLES_SQL),
    (jobs.xg_finishing_by_team, sql.XG_FINISHING_BY_TEAM_SQL),
    (jobs.home_advantage_by_league, sql.HOME_ADVANTAGE_BY_LEAGUE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, folder, job, query):
    root = os.path.join(data_dir, folder)
    assert_same(job(spark, root), root, query)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_xg_quartiles_within_rank_bound(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    got = {(r.league, r.season): r for r in jobs.league_xg_quantiles(spark, root).collect()}
    con = duckdb.connect()
    con.execute(f"CREATE VIEW match_stats AS SELECT * FROM read_parquet('{root}/match_stats.parquet')")
    exact = con.execute("WITH " + sql.DEDUP_CTE + """
        SELECT league, season, list_sort(list(x)) FROM (
          SELECT league, season, xg_home AS x FROM dedup UNION ALL
          SELECT league, season, xg_away FROM dedup) GROUP BY league, season""").fetchall()
    assert len(exact) == len(got)
    for league, season, values in exact:
        row = got[(league, season)]
        n = len(values)
        assert row.n == n
        for q, v in ((0.25, row.xg_q25), (0.5, row.xg_q50), (0.75, row.xg_q75)):
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            slack = 0.01 * n + 1
            assert positions and any(abs(p - q * n) <= slack for p in positions), (league, season, q)
