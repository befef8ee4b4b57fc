"""Turning model scores into true fraud probabilities."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession, functions as F

from cardrisk.ml import model as ML
from cardrisk.operators.ordering import TEST, VALIDATION
from cardrisk.plans import modeling
from cardrisk.plans.features import typed_history
from cardrisk.session import cut_lineage, path_exists

SCORE = "fraud_probability"


def fit_calibration(scored: DataFrame) -> IsotonicRegressionModel | None:
    """The best mapping from score to label that never falls; None without labelled rows.

    Rows with equal scores are added up first, so the fit sees distinct scores.
    """
    known = scored.where("is_fraud is not null").groupBy(SCORE).agg(F.avg("is_fraud").alias("label"), F.count(F.lit(1)).cast("double").alias("weight"))
    if known.isEmpty():
        return None
    return IsotonicRegression(featuresCol=SCORE, labelCol="label", weightCol="weight", predictionCol="true_probability").fit(known)


def calibrate_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of validation and test rows with their true probability and expected loss; the mapping is saved with the model bundle."""
    bundle = modeling.current_bundle(spark, data_dir)
    matrix, _, _ = modeling.model_inputs(spark, data_dir)
    rows = matrix.filter(F.col("split").isin(VALIDATION, TEST))
    scored = cut_lineage(ML.score(bundle.model, rows, ["trans_num", "split", "is_fraud"]).drop("margin"))
    mapping = fit_calibration(scored.where(F.col("split") == VALIDATION))
    if mapping is None:
        scored = scored.withColumn("true_probability", F.lit(None).cast("double"))
    else:
        path = f"{bundle.path(modeling.registry_dir(spark, data_dir))}/calibration"
        if not path_exists(spark, path):
            mapping.save(path)
        scored = mapping.transform(scored)
    # The matrix has amounts with gaps filled; a loss needs the real one.
    amounts = typed_history(spark, data_dir, ["trans_num", "amt"]).dropDuplicates(["trans_num"])
    out = scored.join(amounts, "trans_num", "left").withColumn("expected_loss", F.col("true_probability") * F.col("amt"))
    return out.select("trans_num", "split", "is_fraud", SCORE, "true_probability", "expected_loss")
