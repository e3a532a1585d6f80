"""Ingestion jobs: stored pages to rows appended to (or replacing parts of) the stored
tables.

Each job computes its new rows, materialises them in the checkpoint folder, and only
then writes, so the write does not re-read a table it is changing. Every write is one
job commit: a failed run leaves nothing behind, and a rerun or restart skips what a
finished run already stored (matches by key, league tables by page id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.operators import pages as pg
from touchline.operators.sequence import exact_position
from touchline.session import cut_lineage, work_path
from touchline.sources.schemas import MATCH_STATS, STANDINGS, TEAM_MARKET_VALUES, struct
from touchline.sources.tables import append_table, clear_partition, replace_partitions, scan_table, utc_wallclock, write_table

MATCH_KEY = ["league", "season", "match_id"]
INGESTED_MATCH_COLUMNS = [
    "league", "season", "id", "match_id", "home_team", "away_team", "home_score", "away_score",
    *pg.STAT_COLUMNS]
# Stored league tables carry the page they came from, so a restart can skip it.
STANDINGS_WITH_PAGE = struct(", ".join(f"{f.name} {f.dataType.simpleString()}" for f in STANDINGS.fields)
                             + ", page_id bigint")


def assign_match_ids(new: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Number new matches 1, 2, ... per league season by match id, continuing after the
    largest ``id`` already stored there (0 if none). A league season holds at most its
    round robin of matches, so the numbering window is small."""
    order = Window.partitionBy("league", "season").orderBy("match_id")
    number = F.row_number().over(order)
    if existing is None:
        return new.withColumn("id", number.cast("bigint"))
    top = existing.groupBy("league", "season").agg(F.max("id").alias("_top"))
    return (new.join(top, ["league", "season"], "left")
            .withColumn("id", (F.coalesce(F.col("_top"), F.lit(0)) + number).cast("bigint"))
            .drop("_top"))


def new_match_rows(pages: DataFrame, stored: DataFrame, rpm: DataFrame | None = None,
                   pivot: DataFrame | None = None) -> DataFrame:
    """Listed matches with valid statistics that ``stored`` does not hold yet, each
    given an id above the largest stored id of its league season."""
    candidates = pg.page_matches(pages, rpm, pivot)
    new = candidates.join(stored.select(*MATCH_KEY).distinct(), MATCH_KEY, "left_anti")
    return assign_match_ids(new, stored).select(*INGESTED_MATCH_COLUMNS)


def ingest_match_pages(spark: SparkSession, pages: DataFrame, match_stats_path: str,
                       rejects_path: str | None = None) -> DataFrame:
    """Append the new 2025/26 matches built from stored pages to ``match_stats`` and
    record the listed matches that could not be typed; return the appended matches."""
    stored = scan_table(spark, match_stats_path, MATCH_STATS)
    rpm = cut_lineage(pg.results_page_matches(pages))
    pivot = cut_lineage(pg.match_stat_pivot(pages))
    new = cut_lineage(new_match_rows(pages, stored, rpm, pivot))
    rid_base = stored.agg(F.coalesce(F.max("rid"), F.lit(0)).alias("b")).first()["b"]
    keyed = new.withColumn("_k", F.xxhash64(*MATCH_KEY))
    numbered = exact_position(keyed, [], "_k", tiebreak=MATCH_KEY, name="_pos", spacing="width")
    loaded = utc_wallclock(F.current_timestamp())
    rows = numbered.select((F.lit(rid_base) + F.col("_pos")).alias("rid"), "*").withColumn("loaded_at", loaded)
    append_table(rows.select(*[f.name for f in MATCH_STATS.fields]), match_stats_path)
    write_table(pg.match_page_rejects(pages, rpm, pivot), rejects_path or work_path(spark, "match_page_rejects"))
    return new


def ingest_standings_pages(spark: SparkSession, pages: DataFrame, standings_path: str,
                           rejects_path: str | None = None) -> DataFrame:
    """Append the rows of accepted league-table pages not stored yet to ``standings``
    (goals cell as text), quarantine rejected pages, and return every accepted row."""
    verdicts = cut_lineage(pg.standings_page_verdicts(pages))
    accepted = pg.accepted_rows(verdicts).drop("pos")
    stored = scan_table(spark, standings_path, STANDINGS_WITH_PAGE)
    fresh = accepted.join(stored.filter(F.col("page_id").isNotNull()).select("page_id").distinct(),
                          "page_id", "left_anti")
    layout = [f.name for f in STANDINGS.fields]
    out = fresh.withColumn("goals_for", F.col("goals_raw")).select(*layout, "page_id")
    append_table(out, standings_path)
    rejects = verdicts.filter(F.col("reason").isNotNull()).select(
        "page_id", "league", "season", "fetched_at", "reason", "bad_pos")
    write_table(rejects, rejects_path or work_path(spark, "standings_page_rejects"))
    return accepted


def load_market_value_pages(spark: SparkSession, pages: DataFrame, values_path: str,
                            rejects_path: str | None = None) -> DataFrame:
    """Replace each (league, season) batch of squad values with the typed rows of its
    latest value page; report that page's unreadable rows. A batch whose page has no
    readable row ends up empty. ``values_path`` is a table partitioned by league and season."""
    newest = cut_lineage(pg.newest_value_pages(pages))
    good, bad = pg.typed_value_rows(newest)
    rows = cut_lineage(good.select("league", "season", "page_id", "pos", "team", "avg_age",
                                   "market_value_avg_mil_eur", "market_value_total_mil_eur"))
    layout = [f.name for f in TEAM_MARKET_VALUES.fields]
    replace_partitions(rows.select(*layout), values_path, ["league", "season"])
    batch = ["league", "season"]
    for emptied in newest.select(*batch).join(rows.select(*batch), batch, "left_anti").toLocalIterator():
        clear_partition(spark, values_path, emptied.asDict(), struct(", ".join(
            f"{f.name} {f.dataType.simpleString()}" for f in TEAM_MARKET_VALUES.fields if f.name not in batch)))
    write_table(pg.value_rejects(bad), rejects_path or work_path(spark, "market_value_rejects"))
    return rows
