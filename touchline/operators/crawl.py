"""Crawl monitoring over the raw fetched pages.

Pages of the flagship league are polled during its matches, so one league (and one
url) can hold a large share of all rows. Every aggregate here is map-side combinable
(counts, min/max, ``max_by``, HyperLogLog sketches), and the arrival-order scan is
computed range by range, so no task receives a whole league or the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.text import stats_match_id
from touchline.operators.sequence import running_aggregate

PAGE_FIELDS = ("page_id", "league", "season", "kind", "fetched_at", "html")


def usable_html(col="html"):
    return F.col(col).isNotNull() & (F.length(col) > 0)


def latest_page_per_url(pages: DataFrame) -> DataFrame:
    """Newest usable copy of every url and the number of distinct fetches of it."""
    row = F.struct(*[F.col(c) for c in PAGE_FIELDS])
    order = F.when(usable_html(), F.struct(F.col("fetched_at"), F.col("page_id")))
    # Counting distinct pages in the same aggregate would shuffle the html of every page.
    newest = pages.groupBy("url").agg(F.max_by(row, order).alias("_r")).filter(F.col("_r").isNotNull())
    fetches = pages.groupBy("url").agg(F.count_distinct("page_id").alias("fetches"))
    return newest.join(fetches, "url").select(
        "url", "_r.page_id", "_r.league", "_r.season", "_r.kind", "_r.fetched_at", "_r.html", "fetches")


def page_kind_coverage(pages: DataFrame) -> DataFrame:
    """Pages, deliveries, urls, empty pages and fetch range per league, season, kind."""
    return pages.groupBy("league", "season", "kind").agg(
        F.count_distinct("page_id").alias("pages"),
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("url").alias("urls"),
        F.count_distinct(F.when(~usable_html(), F.col("page_id"))).alias("empty_pages"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"))


def page_lateness(pages: DataFrame) -> DataFrame:
    """Pages whose fetch time is earlier than that of some page that arrived before them
    (smaller ``page_id``), with how late they are in microseconds."""
    distinct = pages.select("page_id", "league", "kind", "fetched_at").dropDuplicates(["page_id"])
    scanned = running_aggregate(distinct, [], "page_id", F.col("fetched_at"), "max", "prior_max",
                                inclusive=False, spacing="width")
    late = scanned.filter(F.col("fetched_at") < F.col("prior_max"))
    return late.select("page_id", "league", "kind", "fetched_at", "prior_max",
                       (F.unix_micros("prior_max") - F.unix_micros("fetched_at")).alias("lateness_us"))


def fetched_matches_distinct_approx(pages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Statistics page rows and an approximate count of distinct matches per league.

    HyperLogLog++ sketches are merged map-side, so polled repeats cost one register
    update each and never inflate the estimate.
    """
    stats = pages.filter(F.col("kind") == "stats").select(
        "league", stats_match_id(F.col("url")).alias("match"))
    return stats.groupBy("league").agg(
        F.count(F.lit(1)).alias("pages"),
        F.approx_count_distinct("match", rsd).alias("approx_matches"))
