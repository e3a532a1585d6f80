import os

import duckdb
import pytest

from touchline.plans import crawl, models
from touchline.plans import crawl_sql, models_sql
from tests.oracle import assert_same

CASES = [
    (crawl.latest_page_per_url, crawl_sql.LATEST_PAGE_PER_URL_SQL),
    (crawl.page_kind_coverage, crawl_sql.PAGE_KIND_COVERAGE_SQL),
    (crawl.page_lateness, crawl_sql.PAGE_LATENESS_SQL),
    (models.persistence_baseline_report, models_sql.PERSISTENCE_BASELINE_REPORT_SQL),
    (models.previous_rank_baseline_metrics, models_sql.PREVIOUS_RANK_BASELINE_METRICS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, folder, job, query):
    root = os.path.join(data_dir, folder)
    assert_same(job(spark, root), root, query)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_matches_within_five_percent(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    got = {r.league: r for r in crawl.fetched_matches_distinct_approx(spark, root).collect()}
    exact = duckdb.connect().execute(f"""
        SELECT league, COUNT(*), COUNT(DISTINCT regexp_extract(url, '/pilka-nozna/([^/]*)', 1))
        FROM read_parquet('{root}/web_pages.parquet') WHERE kind = 'stats' GROUP BY league""").fetchall()
    assert len(exact) == len(got)
    for league, pages, distinct in exact:
        assert got[league].pages == pages
        assert abs(got[league].approx_matches - distinct) <= 0.05 * distinct
