"""Jobs over the season in progress: forecasts of the matches left, projected tables, pages to fetch
again, and statistics during play."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from touchline.modeling import goals, outlook
from touchline.operators import fixtures as fx
from touchline.operators import pages as pg
from touchline.operators.matches import MATCH_KEY, dedup_match_stats
from touchline.plans.end_to_end import CURRENT_SEASON
from touchline.session import cut_lineage, work_path
from touchline.sources.tables import read_table, write_table

LOG = logging.getLogger(__name__)
LAST_FINISHED_SEASON = "2024/25"
RESULT = [*MATCH_KEY, "home_team", "away_team", "home_score", "away_score"]


class SeasonState:
    """The current season's fixtures and results, and the forecasts of what is left."""

    def __init__(self, spark: SparkSession, root: str, forecast_path: str | None, report_path: str | None):
        pages = read_table(spark, root, "web_pages")
        listed = pg.newest_results(pg.results_page_matches(pages))
        self.results = cut_lineage(listed.filter(listed.season == CURRENT_SEASON))
        self.fixtures = cut_lineage(fx.season_fixtures(read_table(spark, root, "match_calendar"), CURRENT_SEASON))
        stored = cut_lineage(dedup_match_stats(read_table(spark, root, "match_stats")).select(*RESULT))
        write_table(log_losses(stored), report_path or work_path(spark, "match_forecast_log_loss"))
        # Current matches may be stored already; each counts once.
        known = stored.join(self.results.select(*MATCH_KEY), MATCH_KEY, "left_anti").unionByName(
            self.results.select(*RESULT))
        left = fx.remaining_matches(self.fixtures, self.results)
        forecasts = goals.fit_goal_model(known, CURRENT_SEASON).predict(left).select(
            *MATCH_KEY, "round", "home_team", "away_team", "kickoff_at", *goals.CHANCES)
        self.forecasts = write_table(forecasts, forecast_path or work_path(spark, "match_forecasts"))

    def projected_table(self) -> DataFrame:
        return outlook.projected_final_table(pg.table_of_results(self.results), self.fixtures, self.forecasts)


def log_losses(stored: DataFrame) -> DataFrame:
    """Log loss on the last finished season of the goal model and of plain result shares, also logged."""
    losses = cut_lineage(goals.forecast_log_loss(stored, LAST_FINISHED_SEASON))
    for row in losses.collect():
        LOG.warning("%s: log loss of %s over %d matches: %s", row.season, row.forecast, row.matches, row.log_loss)
    return losses


def remaining_match_forecast(spark: SparkSession, root: str, forecast_path: str | None = None,
                             report_path: str | None = None) -> DataFrame:
    """Chances of a home win, a draw and an away win for every match not yet played. How good such
    forecasts were for the last finished season is written to ``report_path``."""
    return SeasonState(spark, root, forecast_path, report_path).forecasts


def projected_final_table(spark: SparkSession, root: str, forecast_path: str | None = None) -> DataFrame:
    """Every league's final table as the results so far and the match forecasts make it likely. The
    forecasts used are written to ``forecast_path``."""
    return SeasonState(spark, root, forecast_path, None).projected_table()


def season_outcome_chances(spark: SparkSession, root: str, forecast_path: str | None = None) -> DataFrame:
    """Chances of every team to end in the top five, the middle or the relegation places. The match
    forecasts used are written to ``forecast_path``."""
    state = SeasonState(spark, root, forecast_path, None)
    return outlook.season_outcome_chances(cut_lineage(state.projected_table()), state.forecasts)


def stats_refetch_queue(spark: SparkSession, root: str) -> DataFrame:
    """Played matches whose final statistics are still to be fetched."""
    fixtures = fx.season_fixtures(read_table(spark, root, "match_calendar"), CURRENT_SEASON)
    return fx.stats_refetch_queue(fixtures, read_table(spark, root, "web_pages"))


def inplay_stats_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of each match at set minutes after kick-off."""
    fixtures = cut_lineage(fx.season_fixtures(read_table(spark, root, "match_calendar"), CURRENT_SEASON))
    return fx.inplay_stats_timeline(fixtures, read_table(spark, root, "web_pages"))
