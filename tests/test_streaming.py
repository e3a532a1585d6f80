"""Streaming jobs give the batch results, whatever the batch boundaries, and a
restarted query counts nothing twice."""

import os
import re

import pytest
from pyspark.sql import functions as F

from touchline.operators import pages as pg
from touchline.operators.extract import extract_stat_pages
from touchline.plans import ingest
from touchline.sources.tables import read_table, scan_table, to_stored_layout
from touchline.sources.schemas import MATCH_STATS
from touchline.streaming import pages as sp
from touchline.streaming.pages_sql import PAGE_FETCH_WINDOWS_SQL
from tests.oracle import assert_same

FETCH_WINDOWS_SQL = PAGE_FETCH_WINDOWS_SQL


def land(spark, root, folder, parts=4):
    """Write the pages of ``root`` into ``folder`` as ``parts`` files in page_id order;
    returns the list of file groups so a test can land them in steps."""
    pages = to_stored_layout(read_table(spark, root, "web_pages"), "web_pages")
    ids = sorted(r.page_id for r in pages.select("page_id").distinct().collect())
    cuts = [ids[len(ids) * i // parts] for i in range(1, parts)]
    edges = [None, *cuts, None]
    chunks = []
    for lo, hi in zip(edges, edges[1:]):
        part = pages
        if lo is not None:
            part = part.filter(F.col("page_id") >= lo)
        if hi is not None:
            part = part.filter(F.col("page_id") < hi)
        chunks.append(part)
    return chunks


def run(spark, chunks, folder, start, steps, **options):
    """Land the chunks in ``steps`` groups, running the query to completion after each."""
    landing, table, ckpt = (os.path.join(folder, n) for n in ("landing", "table", "ckpt"))
    for group in steps:
        for i in group:
            chunks[i].coalesce(1).write.mode("append").parquet(landing)
        q = start(sp.page_stream(spark, landing, files_per_batch=1), table, ckpt, **options)
        q.awaitTermination()
    return table


@pytest.fixture(scope="module")
def odd_root(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.mark.parametrize("steps,compact", [([[0, 1, 2, 3]], 10), ([[0, 1], [2, 3]], 10), ([[0, 1], [2, 3]], 1),
                                           ([[0, 1, 2, 3]], 3)],
                         ids=["one_run", "restart", "compact_each_batch", "compact_every_three"])
def test_fetch_windows_match_sql(spark, odd_root, tmp_path, steps, compact):
    chunks = land(spark, odd_root, tmp_path)
    table = run(spark, chunks, str(tmp_path), sp.start_fetch_windows, steps, compact_every=compact)
    assert_same(sp.fetch_windows_table(spark, table), odd_root, FETCH_WINDOWS_SQL)


def test_latest_standings_equal_batch(spark, odd_root, tmp_path):
    chunks = land(spark, odd_root, tmp_path)
    table = run(spark, chunks, str(tmp_path), sp.start_latest_standings, [[0, 1], [2, 3]])
    got = sp.latest_standings_table(spark, table)
    rows = pg.accepted_standings(read_table(spark, odd_root, "web_pages"))
    value = F.struct(*[c for c in sp.TABLE_COLUMNS if c not in sp.TABLE_KEY])
    want = (rows.groupBy(*sp.TABLE_KEY).agg(F.max_by(value, pg.latest_order()).alias("r"))
            .select(*[F.col(c) if c in sp.TABLE_KEY else F.col(f"r.{c}") for c in sp.TABLE_COLUMNS]))
    assert sorted(got.collect()) == sorted(want.collect())


def test_live_latest_equal_batch(spark, odd_root, tmp_path):
    chunks = land(spark, odd_root, tmp_path)
    table = run(spark, chunks, str(tmp_path), sp.start_live_latest, [[0], [1, 2], [3]])
    got = sp.live_latest_table(spark, table)
    snaps = pg.typed_stat_snapshots(read_table(spark, odd_root, "web_pages"))
    value = F.struct("page_id", "fetched_at", *pg.STAT_COLUMNS)
    want = (snaps.groupBy(*sp.MATCH_KEY).agg(F.max_by(value, pg.latest_order()).alias("r"),
                                              F.count_distinct("page_id").alias("snapshots"))
            .select(*sp.MATCH_KEY, "r.page_id", "r.fetched_at", "snapshots",
                    *[F.col(f"r.{c}").alias(c) for c in pg.STAT_COLUMNS]))
    key = lambda r: (r.league, r.season, r.match_id)
    assert sorted(got.collect(), key=key) == sorted(want.collect(), key=key)


def test_stream_ingest_equals_batch_ingest(spark, odd_root, tmp_path):
    stored = read_table(spark, odd_root, "match_stats")
    chunks = land(spark, odd_root, tmp_path)

    def start(pages, table, ckpt, **options):
        return sp.start_match_ingest(pages, stored, table, ckpt, **options)

    table = run(spark, chunks, str(tmp_path / "s"), start, [[0, 1], [2], [3]], compact_every=2)
    got = sp.ingested_matches_table(spark, table)
    copy = str(tmp_path / "match_stats")
    to_stored_layout(stored, "match_stats").write.parquet(copy)
    want = ingest.ingest_match_pages(spark, read_table(spark, odd_root, "web_pages"), copy,
                                     str(tmp_path / "rejects"))
    cols = [c for c in sp.MATCH_COLUMNS if c != "id"]
    assert sorted(got.select(*cols).collect()) == sorted(want.select(*cols).collect())
    top = {(r.league, r.season): r.m for r in stored.groupBy("league", "season").agg(F.max("id").alias("m")).collect()}
    rows = got.collect()
    seen = set()
    for r in rows:
        assert r.id > top.get((r.league, r.season), 0)
        assert (r.league, r.season, r.id) not in seen
        seen.add((r.league, r.season, r.id))


def test_batch_ingest_is_idempotent(spark, odd_root, tmp_path):
    copy = str(tmp_path / "match_stats")
    to_stored_layout(read_table(spark, odd_root, "match_stats"), "match_stats").write.parquet(copy)
    pages = read_table(spark, odd_root, "web_pages")
    first = ingest.ingest_match_pages(spark, pages, copy, str(tmp_path / "r1")).count()
    after_first = scan_table(spark, copy, MATCH_STATS).count()
    second = ingest.ingest_match_pages(spark, pages, copy, str(tmp_path / "r2")).count()
    assert first > 0 and second == 0
    assert scan_table(spark, copy, MATCH_STATS).count() == after_first
    stored = scan_table(spark, copy, MATCH_STATS)
    assert stored.select("rid").distinct().count() == after_first


def test_batches_are_parsed_in_no_more_tasks_than_keep_all_cores_busy(spark, tmp_path):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        parsed = extract_stat_pages(sp.page_stream(spark, str(tmp_path)))
        plan = parsed._jdf.queryExecution().analyzed().toString()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert re.search(r"RepartitionByExpression \[page_id#\d+L?\], (\d+)", plan)[1] == str(4 * spark.sparkContext.defaultParallelism)
