"""End-to-end jobs from the stored source tables (and pages) to model results.

The merged history is rebuilt from ``match_stats``, ``standings`` and
``team_market_values`` and written first; the models then read the written table,
which carries its season, so no season recovery is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.modeling import tier as tr
from touchline.operators import features as feat
from touchline.operators import history as hist
from touchline.operators import pages as pg
from touchline.operators.matches import dedup_match_stats, league_tables_from_matches
from touchline.plans import history as hp
from touchline.plans import models as mp
from touchline.plans import stored as sp
from touchline.session import cut_lineage, work_path
from touchline.sources.tables import read_table, write_table

K = ["league", "season", "team"]
CURRENT_SEASON = "2025/26"


def source_tier_forecast(spark: SparkSession, root: str, merged_path: str | None = None,
                         report_path: str | None = None) -> DataFrame:
    """Merge the source tables, then fit and score the pre-season tier model on them;
    the test-season classification report is stored next to the forecast."""
    merged = sp.merge_season_tables(spark, root, merged_path)
    scored = cut_lineage(tr.forecast_rows(mp.preseason_scored(hist.team_matches(merged))))
    write_table(tr.tier_report(scored), report_path or work_path(spark, "source_tier_report"))
    return scored


def source_rank_regression(spark: SparkSession, root: str, merged_path: str | None = None,
                           model_path: str | None = None) -> DataFrame:
    """Merge the source tables, then fit, save and evaluate the final-rank forest."""
    merged = sp.merge_season_tables(spark, root, merged_path)
    return mp.rank_regression_from_profiles(spark, feat.home_profiles(merged), model_path)


def current_team_features(pages: DataFrame, matches: DataFrame, stored_values: DataFrame,
                          season: str = CURRENT_SEASON) -> DataFrame:
    """Features of every team on the current season's newest results page.

    Its rating and tier history come from finished seasons of ``matches`` (one row each), where level
    teams are ranked by name. Its squad figures come from the league's newest squad-value page, or from
    ``stored_values`` where there is none; a name that the value site writes differently keeps nulls.
    """
    teams = pg.current_season_table(pg.results_page_matches(pages)).filter(F.col("season") == season).select(*K)
    finished = league_tables_from_matches(matches.filter(F.col("season") < season))
    ranked = hist.season_ranks(finished.select(*K, F.col("points").alias("points_total")))
    ratings = hist.starting_ratings(ranked).select(*K, "elo_start")
    history = ranked.withColumn("tier", hist.tier_of(F.col("rank"))).groupBy("league", "team").agg(
        F.count(F.lit(1)).alias("_k"),
        *[F.count(F.when(F.col("tier") == t, 1)).alias(f"_c{t}") for t in range(3)])
    rates = history.select(
        "league", "team",
        *[((F.col(f"_c{t}") + F.lit(1.0 / 3.0)) / (F.col("_k") + F.lit(1.0))).alias(name)
          for t, name in enumerate(tr.TEAM_FEATURES)])
    fetched = cut_lineage(pg.newest_value_pages(pages.filter(F.col("season") == season)))
    figures = [*K, "market_value_total_mil_eur", "avg_age"]
    kept = stored_values.filter(F.col("season") == season).join(fetched.select("league", "season"), ["league", "season"], "left_anti")
    values = (pg.typed_value_rows(fetched)[0].select(*figures).unionByName(kept.select(*figures))
              .groupBy(*K)
              .agg(F.count(F.lit(1)).alias("_n"), F.first("market_value_total_mil_eur").alias("market_value_mil"),
                   F.first("avg_age").alias("avg_age"))
              .filter(F.col("_n") == 1).drop("_n"))
    out = (teams.join(ratings, K, "left").join(rates, ["league", "team"], "left")
           .join(values, K, "left"))
    third = F.lit(1.0 / 3.0)
    return out.select(*K, *[F.coalesce(F.col(c), third).alias(c) for c in tr.TEAM_FEATURES],
                      "market_value_mil", "avg_age", "elo_start")


def next_season_tier_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Tier forecast for the teams of the season in progress.

    The model is fitted on every finished season of the merged history (pre-season features with tier
    history, labels from final ranks) and applied to the current season's teams.
    """
    merged = read_table(spark, root, "all_merged_data")
    training = mp.tier_rows_from_team_matches(hp.merged_team_matches(merged))
    model = tr.fit_tier_model(training, tr.PRESEASON_FEATURES)
    current = cut_lineage(current_team_features(
        read_table(spark, root, "web_pages"), dedup_match_stats(read_table(spark, root, "match_stats")),
        read_table(spark, root, "team_market_values")))
    return model.transform(current).select(*K, "market_value_mil", "avg_age", "elo_start",
                                           *tr.PROBABILITY_COLUMNS, "predicted_tier")
