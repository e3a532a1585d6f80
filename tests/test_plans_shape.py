"""Physical-plan properties the jobs rely on at scale."""

import os

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema

from touchline.operators import crawl as cr
from touchline.operators import pages as pg
from touchline.operators.extract import (
    META, RESULTS_SCHEMA, ROWS_AT_ONCE, _page_rows, extract_results, extract_stat_pages, in_small_batches, results_rows)
from touchline.plans import crawl, history, models, stored
from touchline.sources.tables import read_table
from touchline.streaming.pages import page_stream


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_page_scans_push_kind_filter_and_prune_columns(spark, sf001):
    pages = read_table(spark, sf001, "web_pages")
    plan = _plan(pg.stat_blocks(pages))
    assert "EqualTo(kind,stats)" in plan
    plan = _plan(cr.fetched_matches_distinct_approx(pages))
    assert "EqualTo(kind,stats)" in plan and "html" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_pages_are_dealt_out_before_parsing(spark, sf001):
    pages = read_table(spark, sf001, "web_pages")
    assert "hashpartitioning(page_id" in _plan(pg.stat_blocks(pages))


def test_newest_page_per_url_moves_html_by_url_only(spark, sf001):
    plan = _plan(cr.latest_page_per_url(read_table(spark, sf001, "web_pages")))
    by_page = [line for line in plan.splitlines() if "Exchange hashpartitioning(url" in line and "page_id" in line.split("]")[0]]
    assert "partial_max_by" in plan
    # The exchange that counts distinct pages has no max_by, so no html, below it.
    for line in by_page:
        below = plan[plan.index(line):].split("FileScan")[1].split("\n")[0]
        assert "html" not in below


def test_no_cartesian_or_nested_loop_joins(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    for job in (history.season_tier_ratings, history.rolling_training_table, stored.merged_history,
                stored.unmatched_team_names, crawl.page_lateness, models.holdout_split):
        plan = _plan(job(spark, root))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, job.__name__


def test_streamed_pages_are_dealt_out_before_parsing(spark, tmp_path):
    stream = page_stream(spark, str(tmp_path), files_per_batch=1)
    plan = extract_stat_pages(stream)._jdf.queryExecution().analyzed().toString()
    assert "RepartitionByExpression [page_id" in plan


def test_statistics_are_read_and_typed_once(spark, sf001):
    pages = read_table(spark, sf001, "web_pages")
    plan = pg.typed_stats(pg.page_pivot(extract_stat_pages(pages)))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("filter(blocks") == len(pg.WANTED_STATS)
    assert plan.count("RLIKE") <= 2 * len(pg.STAT_COLUMNS)


def test_parsed_rows_leave_a_worker_in_small_batches(spark):
    page = "<div class='event__match'></div>" * 300
    pages = spark.range(0, 100, 1, 1).selectExpr(
        "id AS page_id", "1L AS league", "'2025/26' AS season", "timestamp_seconds(0) AS fetched_at", "'u' AS url",
        f'"{page}" AS html', "'results' AS kind")
    sizes = []
    found = extract_results(pages)
    assert found.count() == 30_000
    arrow = to_arrow_schema(RESULTS_SCHEMA)
    rows = [{"html": page} | dict.fromkeys(META)] * 100
    for batch in in_small_batches(_page_rows(results_rows), arrow)([pa.RecordBatch.from_pylist(rows)]):
        sizes.append(len(batch))
    assert sum(sizes) == 30_000 and max(sizes) <= ROWS_AT_ONCE + 300
