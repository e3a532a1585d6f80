import datetime as dt
import os

from pyspark.sql import functions as F

from touchline.operators import pages as pg
from touchline.plans import ingest
from touchline.sources.schemas import TEAM_MARKET_VALUES, WEB_PAGES
from touchline.sources.tables import read_table, scan_table, to_stored_layout, utc_instant, utc_wallclock


def test_standings_ingest_appends_each_page_once(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "odd")
    copy = str(tmp_path / "standings")
    stored = to_stored_layout(read_table(spark, root, "standings"), "standings")
    stored.write.parquet(copy)
    before = stored.count()
    pages = read_table(spark, root, "web_pages")
    accepted = ingest.ingest_standings_pages(spark, pages, copy, str(tmp_path / "rej1"))
    n = accepted.count()
    after = scan_table(spark, copy, ingest.STANDINGS_WITH_PAGE)
    assert after.count() == before + n
    again = ingest.ingest_standings_pages(spark, pages, copy, str(tmp_path / "rej2"))
    assert again.count() == n
    assert scan_table(spark, copy, ingest.STANDINGS_WITH_PAGE).count() == before + n
    new_rows = after.filter(F.col("page_id").isNotNull())
    assert new_rows.filter(~F.col("goals_for").rlike(":")).count() == 0
    rejected = spark.read.parquet(str(tmp_path / "rej1")).select("page_id")
    assert new_rows.join(rejected, "page_id").count() == 0


def test_market_values_replace_only_their_batches(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "odd")
    copy = str(tmp_path / "values")
    stored = to_stored_layout(read_table(spark, root, "team_market_values"), "team_market_values")
    stored.write.partitionBy("league", "season").parquet(copy)
    pages = read_table(spark, root, "web_pages")
    rows = ingest.load_market_value_pages(spark, pages, copy, str(tmp_path / "rej"))
    batches = {(r.league, r.season) for r in rows.select("league", "season").distinct().collect()}
    assert batches
    table = scan_table(spark, copy, TEAM_MARKET_VALUES)
    for (league, season), n in {(r.league, r.season): r["count"] for r in
                                table.groupBy("league", "season").count().collect()}.items():
        if (league, season) in batches:
            assert n == rows.filter((F.col("league") == league) & (F.col("season") == season)).count()
        else:
            assert n == stored.filter((F.col("league") == league) & (F.col("season") == season)).count()
    latest = pg.latest_market_values(pages).select("page_id").distinct().count()
    assert latest == len(batches)


def _value_page(page_id, league, fetched_at, *rows):
    """A made-up squad-value page; each row is (club, age, mean value, total value)."""
    body = "".join(f"<tr><td>1</td><td><a>{club}</a></td><td></td><td>{age}</td><td></td><td>{mean}</td>"
                   f"<td>{total}</td></tr>" for club, age, mean, total in rows)
    html = f"<table class='items'><tbody>{body}</tbody></table>"
    return (page_id, league, "2025/26", "values", "https://wartosci.example.test/x/", fetched_at, html)


def test_newest_value_page_without_readable_rows_empties_its_batch(spark, tmp_path):
    table, rejects = str(tmp_path / "values"), str(tmp_path / "rejects")
    stored = [(league, "2025/26", "Old", 25.0, 1.0, 20.0) for league in (1, 2, 3)]
    (spark.createDataFrame(stored, TEAM_MARKET_VALUES).write.partitionBy("league", "season").parquet(table))
    good, bad = ("Club", "26,4", "1,00 mln €", "20,00 mln €"), ("Club", "?", "1,00 mln €", "20,00 mln €")
    day = dt.datetime(2026, 1, 1)
    pages = spark.createDataFrame([
        _value_page(1, 1, day, good), _value_page(2, 1, day + dt.timedelta(days=1), bad, bad),
        _value_page(3, 2, day, good)], WEB_PAGES).withColumn("fetched_at", utc_instant(F.col("fetched_at")))
    ingest.load_market_value_pages(spark, pages, table, rejects)
    left = {(r.league, r.team) for r in scan_table(spark, table, TEAM_MARKET_VALUES).collect()}
    assert left == {(2, "Club"), (3, "Old")}
    assert sorted((r.page_id, r.pos, r.reason) for r in spark.read.parquet(rejects).collect()) == [
        (2, 1, "age"), (2, 2, "age")]


def test_times_survive_a_clock_change_of_the_session_zone(spark):
    """Warsaw's clocks went back on 2025-10-26, so two UTC hours share a local hour."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Warsaw")
    try:
        times = [dt.datetime(2025, 10, 26, hour, 30, 1, 5) for hour in (0, 1)]
        pages = spark.createDataFrame([_value_page(i, 1, t, ("A", "1", "-", "-")) for i, t in enumerate(times)], WEB_PAGES)
        pages = pages.withColumn("fetched_at", utc_instant(F.col("fetched_at")))
        parsed = pg.market_value_page_rows(pages).select("page_id", F.unix_micros("fetched_at"),
                                                         utc_wallclock(F.col("fetched_at")))
        want = [(i, int(t.replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000 + 5, t) for i, t in enumerate(times)]
        assert sorted(tuple(r) for r in parsed.collect()) == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
