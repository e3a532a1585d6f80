"""Model jobs over the merged history: tier forecasts, their reports, the walk-forward
refit, naive baselines, and the final-rank regressor.

The tier jobs train on 2021/22-2023/24 and test on 2024/25; the season split never
moves. Training tables are materialised once in the checkpoint folder, so repeated
fits and scoring do not recompute the feature plan and survive lost executors.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.text import next_season
from touchline.modeling import bootstrap, calibration
from touchline.modeling import rank as rk
from touchline.modeling import tier as tr
from touchline.modeling.evaluation import classification_report, holdout_split as split_rows, regression_metrics
from touchline.operators import features as feat
from touchline.operators import history as hist
from touchline.plans import history as hp
from touchline.session import cut_lineage, work_path
from touchline.sources.tables import write_table

LOG = logging.getLogger(__name__)
K = ["league", "season", "team"]
PROFILE_KEY = ["league", "team_name_home", "points_home"]
BASELINE_SEASONS = ("2022/23", "2023/24", "2024/25")
WALK_FORWARD_CUTOFFS = (5, 10, 15, 20, 25, 30)


def tier_rows_from_team_matches(tm: DataFrame) -> DataFrame:
    """Pre-season features with the team's tier history, materialised."""
    tm = cut_lineage(tm)
    tiers = hp.tier_ratings_from_team_matches(tm)
    rows = tr.with_team_history(hp.preseason_from_team_matches(tm), feat.prior_tier_rates(tiers))
    return cut_lineage(rows)


def preseason_scored(tm: DataFrame, algorithm: str = "forest", **params) -> DataFrame:
    return tr.forecast(tier_rows_from_team_matches(tm), tr.PRESEASON_FEATURES, algorithm, **params)


def preseason_tier_forecast(spark: SparkSession, root: str, report_path: str | None = None) -> DataFrame:
    """Tier probabilities of every 2024/25 team from a model fitted on the three
    earlier seasons; the classification report is stored next to it."""
    scored = cut_lineage(tr.forecast_rows(preseason_scored(hp.team_matches(spark, root))))
    write_table(tr.tier_report(scored), report_path or work_path(spark, "preseason_tier_report"))
    return scored


def calibrated_tier_forecast(spark: SparkSession, root: str, loss_path: str | None = None) -> DataFrame:
    """The pre-season forecast for 2024/25 with chances corrected by how the same kind of forecast for
    2023/24 turned out. The log loss before and after is written to ``loss_path`` and logged."""
    rows = tier_rows_from_team_matches(hp.team_matches(spark, root))
    scored = tr.forecast_rows(tr.forecast(rows, tr.PRESEASON_FEATURES))
    *fitted_on, corrected_by = tr.TRAIN_SEASONS
    earlier = tr.forecast_rows(tr.forecast(rows, tr.PRESEASON_FEATURES, train_seasons=fitted_on, test_season=corrected_by)
                               if has_seasons(rows, fitted_on) else rows.limit(0).select(
        "*", *[F.lit(0.0).alias(c) for c in tr.PROBABILITY_COLUMNS], F.lit(0).alias("predicted_tier")))
    out = cut_lineage(calibration.calibrate(cut_lineage(scored), cut_lineage(earlier)))
    loss = write_table(calibration.tier_log_loss(out), loss_path or work_path(spark, "calibration_log_loss"))
    LOG.warning("log loss of the tier forecast: %s", loss.first())
    return out


def has_seasons(rows: DataFrame, seasons) -> bool:
    """Whether a model can be fitted on ``seasons``."""
    return bool(rows.filter(F.col("season").isin(list(seasons)) & F.col("target").isNotNull()).head(1))


def preseason_tier_report(spark: SparkSession, root: str) -> DataFrame:
    """Classification report of the pre-season tier model on 2024/25."""
    return tr.tier_report(cut_lineage(tr.forecast_rows(preseason_scored(hp.team_matches(spark, root)))))


def top_contenders(spark: SparkSession, root: str) -> DataFrame:
    """Per league, the ten 2024/25 teams most likely to finish in the top five."""
    scored = cut_lineage(tr.forecast_rows(preseason_scored(hp.team_matches(spark, root))))
    return tr.top_contenders(scored)


def walk_forward_from_team_matches(tm: DataFrame, algorithm: str = "forest",
                                   cutoffs=WALK_FORWARD_CUTOFFS, **params) -> DataFrame:
    tm = cut_lineage(tm)
    tiers = hp.tier_ratings_from_team_matches(tm)
    table = feat.rolling_training_table(feat.rolling_form(tm, cutoffs), hp.preseason_from_team_matches(tm))
    rows = cut_lineage(tr.with_team_history(table, feat.prior_tier_rates(tiers)))

    def at_cutoff(c: int) -> DataFrame:
        scored = tr.forecast(rows.filter(F.col("cutoff") == c), tr.ROLLING_FEATURES, algorithm, **params)
        report = tr.tier_report(scored)
        return cut_lineage(report.filter(F.col("row_label") == "weighted avg").select(
            F.lit(int(c)).alias("cutoff"), F.col("support").alias("n_test"),
            F.col("f1").alias("weighted_f1")))

    # The fits are independent: submit them together so the cluster runs them side by side.
    with ThreadPoolExecutor(max_workers=len(cutoffs)) as pool:
        parts = list(pool.map(at_cutoff, cutoffs))
    per_cutoff = parts[0]
    for part in parts[1:]:
        per_cutoff = per_cutoff.unionByName(part)
    per_cutoff = cut_lineage(per_cutoff)
    mean = per_cutoff.agg(F.avg("weighted_f1").alias("weighted_f1")).select(
        F.lit(None).cast("int").alias("cutoff"), F.lit(None).cast("bigint").alias("n_test"), "weighted_f1")
    return per_cutoff.unionByName(mean)


def walk_forward_tier_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Weighted F1 of the tier model refitted at six in-season cutoffs, and the mean."""
    return walk_forward_from_team_matches(hp.team_matches(spark, root))


def same_tier_forecast(spark: SparkSession, root: str) -> DataFrame:
    """The forecast "same tier as last season" (1 if none) for 2024/25, next to the true tier."""
    tiers = cut_lineage(hp.season_tier_ratings(spark, root))
    prev = tiers.select("league", next_season(F.col("season")).alias("season"), "team",
                        F.col("tier").alias("prev_tier"))
    test = tiers.filter(F.col("season") == tr.TEST_SEASON).join(prev, K, "left")
    return test.select(F.col("tier").alias("label"), F.coalesce(F.col("prev_tier"), F.lit(1)).alias("prediction"))


def persistence_baseline_report(spark: SparkSession, root: str) -> DataFrame:
    """Report of the forecast "same tier as last season" on 2024/25."""
    return classification_report(same_tier_forecast(spark, root))


def same_rank_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each team's rank next to its rank the season before, where it has one."""
    tm = hp.team_matches(spark, root)
    ranked = hist.season_ranks(hist.season_points(tm))
    prev = hist.starting_ratings(ranked).select(*K, "prev_rank")
    return ranked.filter(F.col("season").isin(list(BASELINE_SEASONS))).join(prev, K, "inner")


def previous_rank_baseline_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Error of predicting a team's rank by its rank the season before."""
    rows = cut_lineage(same_rank_forecast(spark, root))
    by_season = regression_metrics(rows, "rank", "prev_rank", ["season"])
    overall = regression_metrics(rows, "rank", "prev_rank").select(
        F.lit(None).cast("string").alias("season"), "n", "mae", "r2")
    return by_season.unionByName(overall)


def holdout_from_profiles(profiles: DataFrame) -> DataFrame:
    """Seeded 70/30 split; the profiles are materialised once because the split reads
    them three times (hash ranges, row count, positions)."""
    return split_rows(cut_lineage(profiles), PROFILE_KEY, 0.30, 40)


def holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """Seeded 70/30 split of the home profiles."""
    return holdout_from_profiles(hp.home_profiles(spark, root)).select(*PROFILE_KEY, "is_test")


def rank_regression_from_profiles(spark: SparkSession, profiles: DataFrame,
                                  model_path: str | None = None, **params) -> DataFrame:
    split = cut_lineage(holdout_from_profiles(profiles))
    model = rk.fit_rank_regressor(split.filter(~F.col("is_test")), **params)
    rk.save_model(model, model_path or work_path(spark, "rank_model"))
    return rk.rank_regression_summary(split, model)


def final_rank_regression(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Fit the final-rank forest on the training profiles, save it, and report the
    held-out MAE and R squared."""
    return rank_regression_from_profiles(spark, hp.home_profiles(spark, root), model_path)


def forecast_error_ranges(spark: SparkSession, root: str) -> DataFrame:
    """95 % ranges of the published scores of both models and of the naive forecasts they have to beat.

    Each score is taken again and again over rows drawn at random with replacement.
    """
    scored = tr.forecast_rows(preseason_scored(hp.team_matches(spark, root))).filter("target IS NOT NULL")
    split = cut_lineage(holdout_from_profiles(hp.home_profiles(spark, root)))
    model = rk.fit_rank_regressor(split.filter(~F.col("is_test")))
    ranked = rk.predict_ranks(model, split.filter("is_test"))
    tiers = {"tier_model": scored.select(F.col("target").alias("label"), F.col("predicted_tier").alias("prediction")),
             "same_tier": same_tier_forecast(spark, root)}
    ranks = {"rank_model": ranked.select(F.col(rk.RANK_LABEL).alias("label"), "prediction"),
             "same_rank": same_rank_forecast(spark, root).select(F.col("rank").alias("label"), F.col("prev_rank").alias("prediction"))}
    parts = []
    for name, rows in tiers.items():
        rows = cut_lineage(rows)
        f1 = classification_report(rows).filter("row_label = 'weighted avg'").select(F.col("support").alias("n"), F.col("f1").alias("value"))
        parts.append((name, "weighted_f1", f1, bootstrap.weighted_f1_range(rows)))
    for name, rows in ranks.items():
        rows = cut_lineage(rows)
        metrics = regression_metrics(rows)
        parts += [(name, m, metrics.select("n", F.col(m).alias("value")), found)
                  for m, found in bootstrap.regression_ranges(rows).items()]
    return error_range_rows(spark, parts)


def error_range_rows(spark: SparkSession, parts: list[tuple[str, str, DataFrame, DataFrame]]) -> DataFrame:
    """One row per forecast and metric from its one-row score and range; all null without rows."""
    rows = []
    for forecast, metric, score, found in parts:
        one, ends = score.first(), found.first()
        n = one["n"] if one and one["n"] else 0
        rows.append((forecast, metric, n, *((float(one["value"]), ends["low"], ends["high"]) if n else (None,) * 3)))
    return spark.createDataFrame(rows, "forecast string, metric string, n long, value double, low double, high double")
