"""Crawl monitoring jobs over the ``web_pages`` table of a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import crawl as cr
from touchline.operators import pages as pg
from touchline.session import work_path
from touchline.sources.tables import read_table, write_table


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "web_pages")


def unparseable_pages(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine list of pages that cannot yield data for their kind."""
    return pg.unparseable_pages(_pages(spark, root))


def latest_page_per_url(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Write and return the crawl compacted to the newest usable copy per url."""
    return write_table(cr.latest_page_per_url(_pages(spark, root)),
                       out_path or work_path(spark, "latest_page_per_url"))


def page_kind_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Crawl coverage per league, season and page kind."""
    return cr.page_kind_coverage(_pages(spark, root))


def page_lateness(spark: SparkSession, root: str) -> DataFrame:
    """Late pages in arrival order, to size event-time windows."""
    return cr.page_lateness(_pages(spark, root))


def fetched_matches_distinct_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct matches with fetched statistics pages per league."""
    return cr.fetched_matches_distinct_approx(_pages(spark, root))
