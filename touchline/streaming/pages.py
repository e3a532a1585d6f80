"""Structured Streaming jobs over fetched pages as they arrive.

Pages land as Parquet files in a folder (arrival order is ``page_id`` order); each
job reads them with ``readStream`` and a declared schema. Page parsing and typing
are the batch operators, which are page-local and therefore stateless; the state is
one streaming aggregation keyed by the output's key (plus a ``page_id`` de-duplication
where a page must count once). Results go to an upsert log (``upsert_log``) through
``foreachBatch``; progress is in the checkpoint folder, so a restarted query resumes
from the last committed batch and replays at most that batch, idempotently.

Late pages: every aggregation keeps the greatest (``fetched_at``, ``page_id``) or a
count, so a page counts whenever it arrives and batch boundaries do not change the
final table. No watermark is set by default, because no page may be dropped however
late it comes; the state is keyed (per page, match, team or hour window), spreads over
the cluster and lives in the RocksDB state store. ``page_lateness`` measures how late
pages really arrive; the fetch-window job takes an allowed lateness to bound its state
with a watermark when late arrivals are known to be bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from touchline.operators import pages as pg
from touchline.operators.extract import extract_results, extract_standings_pages, extract_stat_pages
from touchline.sources.schemas import WEB_PAGES
from touchline.session import cut_lineage, work_path
from touchline.sources.tables import utc_instant
from touchline.streaming import upsert_log

MATCH_KEY = ["league", "season", "match_id"]
TABLE_KEY = ["league", "season", "team_name"]
WINDOW_KEY = ["league", "kind", "window_start"]


def page_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Pages arriving in ``landing`` as a stream, with the stored table's schema."""
    reader = spark.readStream.schema(WEB_PAGES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing).withColumn("fetched_at", utc_instant(F.col("fetched_at")))


def _start(stateful: DataFrame, sink, checkpoint: str, name: str) -> StreamingQuery:
    return (stateful.writeStream.outputMode("update").foreachBatch(sink)
            .option("checkpointLocation", checkpoint).queryName(name)
            .trigger(availableNow=True).start())


COMPACT_EVERY = 10


# ---- hourly fetch volume -------------------------------------------------------------

FETCH_WINDOW_SCHEMA = T.StructType([
    T.StructField("league", T.LongType()), T.StructField("kind", T.StringType()),
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("pages", T.LongType()), T.StructField("html_chars", T.LongType())])


def fetch_windows(pages: DataFrame, width: str = "1 hour") -> DataFrame:
    """Distinct pages and their html characters per league, kind and fetch-time window.

    Every page counts however late it arrives, so the ids of all pages seen stay in the
    stream's state.
    """
    slim = pages.select("page_id", "league", "kind", "fetched_at",
                        F.coalesce(F.length("html"), F.lit(0)).cast("long").alias("chars"))
    once = slim.dropDuplicates(["page_id"])
    agg = once.groupBy("league", "kind", F.window("fetched_at", width).alias("w")).agg(
        F.count(F.lit(1)).alias("pages"), F.sum("chars").alias("html_chars"))
    return agg.select("league", "kind", F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), "pages", "html_chars")


def start_fetch_windows(pages: DataFrame, table: str, checkpoint: str,
                        compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    sink = upsert_log.sink(table, FETCH_WINDOW_SCHEMA, WINDOW_KEY, compact_every)
    return _start(fetch_windows(pages), sink, checkpoint, "page_fetch_windows")


def fetch_windows_table(spark: SparkSession, table: str) -> DataFrame:
    return upsert_log.current(spark, table, FETCH_WINDOW_SCHEMA, WINDOW_KEY)


# ---- latest league table per team ------------------------------------------------------

TABLE_COLUMNS = ["page_id", "fetched_at", "league", "season", "rank", "team_name", "matches_played",
                 "wins", "draws", "losses", "goals_for", "goals_against", "goal_difference", "points"]
TABLE_ROW_SCHEMA = T.StructType([
    T.StructField(c, t) for c, t in zip(TABLE_COLUMNS, [
        T.LongType(), T.TimestampType(), T.LongType(), T.StringType(), T.IntegerType(), T.StringType(),
        *[T.IntegerType()] * 8])])


def latest_table_rows(pages: DataFrame) -> DataFrame:
    """Per team, the row of the accepted league-table page with the greatest
    (fetched_at, page_id); rejected pages never take part."""
    rows = pg.accepted_rows(pg.standings_page_verdict(extract_standings_pages(pages)))
    value = F.struct(*[c for c in TABLE_COLUMNS if c not in TABLE_KEY])
    agg = rows.groupBy(*TABLE_KEY).agg(F.max_by(value, pg.latest_order()).alias("_r"))
    return agg.select(*[F.col(c) if c in TABLE_KEY else F.col(f"_r.{c}") for c in TABLE_COLUMNS])


def start_latest_standings(pages: DataFrame, table: str, checkpoint: str,
                           compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    sink = upsert_log.sink(table, TABLE_ROW_SCHEMA, TABLE_KEY, compact_every)
    return _start(latest_table_rows(pages), sink, checkpoint, "latest_standings_upsert")


def latest_standings_table(spark: SparkSession, table: str) -> DataFrame:
    return upsert_log.current(spark, table, TABLE_ROW_SCHEMA, TABLE_KEY).select(*TABLE_COLUMNS)


# ---- latest live statistics per match -------------------------------------------------

LIVE_COLUMNS = ["league", "season", "match_id", "page_id", "fetched_at", "snapshots", *pg.STAT_COLUMNS]


def _live_schema() -> T.StructType:
    types = {"league": T.LongType(), "season": T.StringType(), "match_id": T.StringType(),
             "page_id": T.LongType(), "fetched_at": T.TimestampType(), "snapshots": T.LongType()}
    for c in pg.STAT_COLUMNS:
        types[c] = (T.DoubleType() if c.startswith("xg") else
                    T.StringType() if c.startswith("possession") else T.IntegerType())
    return T.StructType([T.StructField(c, types[c]) for c in LIVE_COLUMNS])


LIVE_SCHEMA = _live_schema()


def live_latest(pages: DataFrame) -> DataFrame:
    """Per match, the typed statistics of its latest page and the number of distinct
    pages seen; an unreadable latest page keeps the row with NULL statistics."""
    typed = pg.typed_stats(pg.page_pivot(extract_stat_pages(pages)))
    once = typed.dropDuplicates(["page_id"])
    value = F.struct("page_id", "fetched_at", *pg.STAT_COLUMNS)
    agg = once.groupBy(*MATCH_KEY).agg(F.max_by(value, pg.latest_order()).alias("_r"),
                                       F.count(F.lit(1)).alias("snapshots"))
    return agg.select(*MATCH_KEY, "_r.page_id", "_r.fetched_at", "snapshots",
                      *[F.col(f"_r.{c}").alias(c) for c in pg.STAT_COLUMNS])


def start_live_latest(pages: DataFrame, table: str, checkpoint: str,
                      compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    sink = upsert_log.sink(table, LIVE_SCHEMA, MATCH_KEY, compact_every)
    return _start(live_latest(pages), sink, checkpoint, "live_latest_match_stats")


def live_latest_table(spark: SparkSession, table: str) -> DataFrame:
    return upsert_log.current(spark, table, LIVE_SCHEMA, MATCH_KEY).select(*LIVE_COLUMNS)


# ---- match ingestion ------------------------------------------------------------------

MATCH_COLUMNS = ["league", "season", "id", "match_id", "home_team", "away_team", "home_score",
                 "away_score", *pg.STAT_COLUMNS]
LISTING_FIELDS = ["home_team", "away_team", "home_score", "away_score"]


def _match_schema() -> T.StructType:
    types = dict(league=T.LongType(), season=T.StringType(), id=T.LongType(), match_id=T.StringType(),
                 home_team=T.StringType(), away_team=T.StringType(), home_score=T.IntegerType(),
                 away_score=T.IntegerType())
    for f in LIVE_SCHEMA.fields:
        if f.name in pg.STAT_COLUMNS:
            types[f.name] = f.dataType
    return T.StructType([T.StructField(c, types[c]) for c in MATCH_COLUMNS])


MATCH_SCHEMA = _match_schema()


def match_events(pages: DataFrame) -> DataFrame:
    """Per match, the latest listing (results pages) and the latest typed statistics
    (statistics pages), each by (fetched_at, page_id)."""
    listing = pg.typed_results(extract_results(pages)).filter(F.col("match_id").isNotNull()).select(
        *MATCH_KEY, F.lit(True).alias("_is_listing"),
        F.struct(F.col("fetched_at"), F.col("page_id"), -F.col("pos")).alias("_ord"),
        F.struct(*LISTING_FIELDS).alias("_listing"),
        F.lit(None).cast(T.StructType([T.StructField("valid", T.BooleanType())] + [
            T.StructField(c, MATCH_SCHEMA[c].dataType) for c in pg.STAT_COLUMNS])).alias("_stats"))
    typed = pg.typed_stats(pg.page_pivot(extract_stat_pages(pages))).select(
        *MATCH_KEY, F.lit(False).alias("_is_listing"),
        F.struct(F.col("fetched_at"), F.col("page_id"), F.lit(0)).alias("_ord"),
        F.lit(None).cast(T.StructType([T.StructField(c, MATCH_SCHEMA[c].dataType)
                                       for c in LISTING_FIELDS])).alias("_listing"),
        F.struct("valid", *pg.STAT_COLUMNS).alias("_stats"))
    both = listing.unionByName(typed)
    return both.groupBy(*MATCH_KEY).agg(
        F.max_by("_listing", F.when(F.col("_is_listing"), F.col("_ord"))).alias("listing"),
        F.max_by("_stats", F.when(~F.col("_is_listing"), F.col("_ord"))).alias("stats"))


def _match_sink(table: str, stored_matches: DataFrame, compact_every: int):
    """Upsert changed matches: a match with a listing and readable latest statistics
    is stored (keeping an id once given), any other changed match is removed."""

    # The stored table does not change during a run: read it once, not for every batch.
    stored_keys = cut_lineage(stored_matches.select(*MATCH_KEY).distinct())
    top_stored = cut_lineage(stored_matches.groupBy("league", "season").agg(F.max("id").alias("_s")))

    def sink(batch: DataFrame, batch_id: int) -> None:
        # The batch comes out of stateful work and is read several times below. A stream's own session
        # has no adaptive execution, so the small joins below run in the session of the stored table.
        spark = stored_matches.sparkSession
        stored_batch = work_path(spark, "match_batches")
        batch.write.parquet(stored_batch)
        batch = spark.read.schema(batch.schema).parquet(stored_batch)
        # Only the batch's league seasons matter (ids are per league season); the semi
        # join is pushed below the latest-row aggregation, so untouched keys are skipped.
        seasons = batch.select("league", "season").distinct()
        log = upsert_log.current(spark, table, MATCH_SCHEMA, MATCH_KEY, keep_deleted=True).join(
            seasons, ["league", "season"], "left_semi")
        changed = batch.join(stored_keys, MATCH_KEY, "left_anti")
        keep = F.col("listing").isNotNull() & F.col("stats").isNotNull() & F.col("stats.valid")
        rows = changed.select(
            *MATCH_KEY, (~keep).alias(upsert_log.DELETED),
            *[F.col(f"listing.{c}").alias(c) for c in LISTING_FIELDS],
            *[F.col(f"stats.{c}").alias(c) for c in pg.STAT_COLUMNS])
        known = log.select(*MATCH_KEY, F.col("id").alias("_known"))
        top_log = log.groupBy("league", "season").agg(F.max("id").alias("_l"))
        w = F.row_number().over(Window.partitionBy("league", "season", "_known_null").orderBy("match_id"))
        rows = (rows.join(known, MATCH_KEY, "left")
                .join(top_stored, ["league", "season"], "left")
                .join(top_log, ["league", "season"], "left")
                .withColumn("_known_null", F.col("_known").isNull()))
        base = F.greatest(F.coalesce(F.col("_s"), F.lit(0)), F.coalesce(F.col("_l"), F.lit(0)))
        rows = rows.withColumn("id", F.when(F.col("_known").isNotNull(), F.col("_known"))
                               .otherwise(base + w).cast("long"))
        # Materialised before the write: the rows are computed from the table being written.
        rows = cut_lineage(rows.select(*MATCH_COLUMNS, upsert_log.DELETED))
        upsert_log.write_batch(rows, table, batch_id)
        upsert_log.maybe_compact(spark, table, MATCH_SCHEMA, MATCH_KEY, batch_id, compact_every)

    return sink


def start_match_ingest(pages: DataFrame, stored_matches: DataFrame, table: str,
                       checkpoint: str, compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    return _start(match_events(pages), _match_sink(table, stored_matches, compact_every), checkpoint,
                  "stream_ingest_match_pages")


def ingested_matches_table(spark: SparkSession, table: str) -> DataFrame:
    return upsert_log.current(spark, table, MATCH_SCHEMA, MATCH_KEY).select(*MATCH_COLUMNS)
