"""Correct tier chances by how often earlier forecasts of that size came true."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.modeling.tier import K, PROBABILITY_COLUMNS, most_likely_tier

RAW_COLUMNS = ("raw_top5", "raw_mid", "raw_releg")
LEAST_CHANCE = 0.001


def calibrate(scored: DataFrame, earlier: DataFrame) -> DataFrame:
    """``scored`` forecasts with corrected chances; the uncorrected ones are in ``raw_*``.

    For each tier an isotonic regression of the outcomes on the forecast chances of ``earlier``, a
    season that is over, gives the correction. The three corrected chances are scaled to sum to 1.
    Without earlier forecasts, or where all corrected chances are 0, the raw chances stay.
    """
    out = scored.select(*K, *[F.col(c).alias(r) for c, r in zip(PROBABILITY_COLUMNS, RAW_COLUMNS)], "target")
    fixed = [F.col(r) for r in RAW_COLUMNS]
    known = earlier.filter("target IS NOT NULL")
    if known.head(1):
        for tier, (chance, raw) in enumerate(zip(PROBABILITY_COLUMNS, RAW_COLUMNS)):
            rows = known.select(array_to_vector(F.array(chance)).alias("features"),
                                (F.col("target") == tier).cast("double").alias("label"))
            model = IsotonicRegression(predictionCol=f"_{chance}").fit(rows)
            out = model.transform(out.withColumn("features", array_to_vector(F.array(raw)))).drop("features")
        fixed = [F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col(f"_{c}"))) for c in PROBABILITY_COLUMNS]
    total = fixed[0] + fixed[1] + fixed[2]
    out = out.select(*K, *RAW_COLUMNS, *[F.when(total > 0, f / total).otherwise(F.col(r)).alias(c)
                                         for f, r, c in zip(fixed, RAW_COLUMNS, PROBABILITY_COLUMNS)], "target")
    return out.select(*K, *RAW_COLUMNS, *PROBABILITY_COLUMNS, most_likely_tier().alias("predicted_tier"), "target")


def tier_log_loss(calibrated: DataFrame) -> DataFrame:
    """Mean log loss of the raw and the corrected chances; tiny chances count as 0.001."""
    def loss(columns: tuple):
        return F.avg(-F.log(F.greatest(F.get(F.array(*columns), F.col("target")), F.lit(LEAST_CHANCE))))

    return calibrated.filter("target IS NOT NULL").agg(
        F.count(F.lit(1)).alias("n"), loss(RAW_COLUMNS).alias("before"), loss(PROBABILITY_COLUMNS).alias("after"))
