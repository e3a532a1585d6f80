"""Extraction jobs over the stored pages of a table folder: results lists, statistics
pages, league-table pages and squad-value pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import pages as pg
from touchline.operators import relaunch as rl
from touchline.session import cut_lineage, work_path
from touchline.sources.tables import read_table, write_table


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "web_pages")


def results_page_matches(spark: SparkSession, root: str) -> DataFrame:
    """Every match listed on stored results pages."""
    return pg.results_page_matches(_pages(spark, root))


def match_stats_urls(spark: SparkSession, root: str) -> DataFrame:
    """Statistics page address of each listed match and whether it was fetched."""
    pages = _pages(spark, root)
    return pg.match_stats_urls(pg.results_page_matches(pages), pages)


def stat_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Every statistics block of stored statistics pages."""
    return pg.stat_blocks(_pages(spark, root))


def match_stat_pivot(spark: SparkSession, root: str) -> DataFrame:
    """The seven wanted statistics of each statistics page as text."""
    return pg.match_stat_pivot(_pages(spark, root))


def typed_stat_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Typed statistics of every statistics page fetch."""
    return pg.typed_stat_snapshots(_pages(spark, root))


def match_page_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Listed matches that get no typed statistics, with the reason."""
    return pg.match_page_rejects(_pages(spark, root))


def standings_page_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows of stored league-table pages."""
    return pg.standings_page_rows(_pages(spark, root))


def standings_page_rejects(spark: SparkSession, root: str) -> DataFrame:
    """League-table pages rejected as a whole."""
    return pg.standings_page_rejects(_pages(spark, root))


def market_value_page_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw club rows of stored squad-value pages."""
    return pg.market_value_page_rows(_pages(spark, root))


def parsed_market_values(spark: SparkSession, root: str) -> DataFrame:
    """Typed squad values from every stored value page."""
    return pg.parsed_market_values(_pages(spark, root))


def market_value_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Squad-value rows whose text cannot be read."""
    return pg.market_value_rejects(_pages(spark, root))


def current_season_table(spark: SparkSession, root: str) -> DataFrame:
    """Live league table of each league from its newest results page."""
    return pg.current_season_table(cut_lineage(pg.results_page_matches(_pages(spark, root))))


def relaunch_stat_blocks(spark: SparkSession, root: str, classes_path: str | None = None,
                         rejects_path: str | None = None) -> DataFrame:
    """Statistics blocks of pages whose class names changed. The names learned and their roles are
    written to ``classes_path``, pages with blocks that gave no row to ``rejects_path``."""
    parts = cut_lineage(rl.stat_page_parts(read_table(spark, root, "relaunch_pages")))
    classes = write_table(rl.learn_classes(parts, pg.match_stat_pivot(_pages(spark, root))),
                          classes_path or work_path(spark, "relaunch_classes"))
    blocks = cut_lineage(rl.blocks_by_role(parts, classes))
    write_table(rl.pages_without_rows(parts, blocks), rejects_path or work_path(spark, "relaunch_pages_without_rows"))
    return blocks
