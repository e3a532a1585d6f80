"""The match calendar of a season: what is left to play, what to fetch again, and how matches
stood during play."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.text import stats_match_id
from touchline.operators.extract import extract_stat_pages
from touchline.operators.pages import MATCH_KEY, STAT_COLUMNS, latest_order, stats_url, typed_stat_snapshots

# A match and its breaks are over this long after kick-off.
MATCH_MINUTES = 120
TIMELINE_MINUTES = (15, 30, 45, 60, 75, 90, 105)


def season_fixtures(calendar: DataFrame, season: str) -> DataFrame:
    """Every match of ``season`` as it was announced last; ``kickoff_at`` is null while undated."""
    row = F.struct("round", "home_team", "away_team", "kickoff_at")
    return (calendar.filter(F.col("season") == season).groupBy(*MATCH_KEY)
            .agg(F.max_by(row, F.struct("listed_at", "entry_id")).alias("_r")).select(*MATCH_KEY, "_r.*"))


def remaining_matches(fixtures: DataFrame, results: DataFrame) -> DataFrame:
    """Fixtures without a result, postponed ones with a past date included."""
    return fixtures.join(results.select(*MATCH_KEY).distinct(), MATCH_KEY, "left_anti")


def _minutes_after(start: Column, minutes: Column) -> Column:
    """``minutes`` of clock time after ``start``, in microseconds."""
    return F.unix_micros(start) + minutes.cast("long") * 60_000_000


def stats_refetch_queue(fixtures: DataFrame, pages: DataFrame) -> DataFrame:
    """Played matches whose final statistics were never captured, with the reason.

    The newest fetch of any page stands for the present. A match is due once it must be over and no
    page with statistics was fetched since. Pages are summed per match before the join, so a
    match that was polled a thousand times costs one row.
    """
    now = F.lit(pages.agg(F.max(F.unix_micros("fetched_at"))).first()[0])
    fetched = (extract_stat_pages(pages)
               .select("league", "season", stats_match_id(F.col("url")).alias("match_id"), "fetched_at", "has_label")
               .groupBy(*MATCH_KEY)
               .agg(F.max("fetched_at").alias("last_fetched_at"),
                    F.max(F.when(F.col("has_label"), F.col("fetched_at"))).alias("_with_stats")))
    over = _minutes_after(F.col("kickoff_at"), F.lit(MATCH_MINUTES))
    captured = F.coalesce(F.unix_micros("_with_stats") >= over, F.lit(False))
    reason = (F.when(F.col("last_fetched_at").isNull(), "never_fetched")
              .when(F.col("_with_stats").isNull(), "no_statistics").otherwise("in_play_only"))
    return fixtures.filter(over <= now).join(fetched, MATCH_KEY, "left").filter(~captured).select(
        *MATCH_KEY, "kickoff_at", stats_url(F.col("match_id")).alias("stats_url"), reason.alias("reason"),
        "last_fetched_at")


def inplay_stats_timeline(fixtures: DataFrame, pages: DataFrame, minutes: tuple = TIMELINE_MINUTES) -> DataFrame:
    """How each match stood at set minutes after kick-off: the latest valid statistics fetched since
    kick-off and up to that minute.

    Most pages are fetched after the match. Pages outside the play are left out before any html is
    parsed, by a join on ``page_id`` that reads only addresses and times.
    """
    kickoffs = fixtures.filter("kickoff_at IS NOT NULL").select(*MATCH_KEY, "kickoff_at")
    in_play = F.unix_micros("fetched_at").between(
        F.unix_micros("kickoff_at"), _minutes_after(F.col("kickoff_at"), F.lit(max(minutes))))
    polled = (pages.filter("kind = 'stats'")
              .select("page_id", "league", "season", stats_match_id(F.col("url")).alias("match_id"), "fetched_at")
              .join(kickoffs, MATCH_KEY).filter(in_play).select("page_id"))
    snapshots = (typed_stat_snapshots(pages.join(polled, "page_id", "left_semi")).filter("valid")
                 .join(kickoffs, MATCH_KEY))
    known_at = (snapshots.withColumn("minute", F.explode(F.array(*[F.lit(m) for m in minutes])))
                .filter(F.unix_micros("fetched_at").between(
                    F.unix_micros("kickoff_at"), _minutes_after(F.col("kickoff_at"), F.col("minute")))))
    row = F.struct("kickoff_at", "page_id", "fetched_at", *STAT_COLUMNS)
    return (known_at.groupBy(*MATCH_KEY, "minute").agg(F.max_by(row, latest_order()).alias("_r"))
            .select(*MATCH_KEY, "minute", "_r.*"))
