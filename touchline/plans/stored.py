"""Jobs over the stored source tables: match statistics, standings and squad values.

Jobs that produce a table write it (to ``out_path``, or to a fresh folder under the
session's checkpoint folder) and return a scan of what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import form as fm
from touchline.operators import level_teams
from touchline.operators import matches as mt
from touchline.operators import merge as mg
from touchline.operators import names as nm
from touchline.operators import ratings as rt
from touchline.operators import standings as sd
from touchline.session import cut_lineage, work_path
from touchline.sources.tables import read_table, write_table


def dedup_match_stats(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Write and return one stored copy per match."""
    deduped = mt.dedup_match_stats(read_table(spark, root, "match_stats"))
    return write_table(deduped, out_path or work_path(spark, "dedup_match_stats"))


def repeated_match_rows(spark: SparkSession, root: str) -> DataFrame:
    """Audit of matches stored more than once."""
    return mt.repeated_match_rows(read_table(spark, root, "match_stats"))


def stacked_seasons(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows with their position in the newest-first stacked layout."""
    return mt.stacked_seasons(read_table(spark, root, "match_stats"))


def season_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Completeness of every stored league season."""
    return mt.season_coverage(read_table(spark, root, "match_stats"))


def league_tables_from_matches(spark: SparkSession, root: str) -> DataFrame:
    """League tables rebuilt from de-duplicated stored matches."""
    return mt.league_tables_from_matches(mt.dedup_match_stats(read_table(spark, root, "match_stats")))


def league_xg_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate xG quartiles per league season."""
    return mt.league_xg_quantiles(mt.dedup_match_stats(read_table(spark, root, "match_stats")))


def xg_finishing_by_team(spark: SparkSession, root: str) -> DataFrame:
    """Goals against expected goals per team season, from one copy of every match."""
    return mt.xg_finishing_by_team(mt.dedup_match_stats(read_table(spark, root, "match_stats")))


def home_advantage_by_league(spark: SparkSession, root: str) -> DataFrame:
    """Home and away points and goals per match per league season."""
    return mt.home_advantage_by_league(mt.dedup_match_stats(read_table(spark, root, "match_stats")))


def typed_standings(spark: SparkSession, root: str) -> DataFrame:
    """Stored tables with the goals cell split."""
    return sd.typed_standings(read_table(spark, root, "standings"))


def standings_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Scraped final tables against tables rebuilt from stored matches."""
    derived = league_tables_from_matches(spark, root)
    return sd.standings_reconciliation(read_table(spark, root, "standings"), derived)


def unmatched_team_names(spark: SparkSession, root: str) -> DataFrame:
    """Club names that fail to join between matches and squad values."""
    return mg.unmatched_team_names(read_table(spark, root, "match_stats"),
                                   read_table(spark, root, "team_market_values"))


def merged_history(spark: SparkSession, root: str) -> DataFrame:
    """The merged history as a plan (not written)."""
    return mg.merge_season_tables(read_table(spark, root, "match_stats"),
                                  read_table(spark, root, "standings"),
                                  read_table(spark, root, "team_market_values"))


def merge_season_tables(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Write the merged history partitioned by season and return a scan of it."""
    return write_table(merged_history(spark, root),
                       out_path or work_path(spark, "merged_history"), partition_by=["season"])


def prematch_form(spark: SparkSession, root: str) -> DataFrame:
    """Each stored match with both teams' form just before kick-off."""
    return fm.prematch_form(mt.dedup_match_stats(read_table(spark, root, "match_stats")),
                            read_table(spark, root, "match_calendar"))


def match_elo_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Both teams' ratings before and after every stored match, in the real order of play."""
    return rt.match_ratings(mt.dedup_match_stats(read_table(spark, root, "match_stats")),
                            read_table(spark, root, "match_calendar"))


def opponent_adjusted_strengths(spark: SparkSession, root: str) -> DataFrame:
    """Each team's goal margin of a season, corrected for the opponents it met."""
    return rt.opponent_adjusted_strengths(mt.dedup_match_stats(read_table(spark, root, "match_stats")))


def head_to_head_tables(spark: SparkSession, root: str) -> DataFrame:
    """Final tables that rank level teams by the matches among them."""
    return level_teams.head_to_head_tables(cut_lineage(mt.dedup_match_stats(read_table(spark, root, "match_stats"))))


def team_name_aliases(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """The results site's name of every squad-value name. Also writes the merged history
    with squad values looked up through these aliases."""
    matches, values = read_table(spark, root, "match_stats"), read_table(spark, root, "team_market_values")
    aliases = cut_lineage(nm.team_name_aliases(matches, values))
    named = aliases.filter("team IS NOT NULL").select("league", "season", F.col("value_name").alias("team"), F.col("team").alias("club"))
    renamed = values.join(named, ["league", "season", "team"], "left").withColumn("team", F.coalesce("club", "team")).drop("club")
    write_table(mg.merge_season_tables(matches, read_table(spark, root, "standings"), renamed),
                out_path or work_path(spark, "merged_history_with_aliases"), partition_by=["season"])
    return aliases
