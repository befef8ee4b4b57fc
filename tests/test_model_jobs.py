"""Laws of the jobs around the model, on the small tables."""

import pytest
from pyspark.sql import functions as F

from cardrisk import schema as S
from cardrisk.operators.metrics import roc_auc
from cardrisk.plans import modeling
from cardrisk.plans.training import split_summary_job
from cardrisk.streaming.scoring import score_stream_job


@pytest.fixture(scope="module")
def retrained(spark, small_dir):
    return modeling.weekly_retrain_job(spark, small_dir).first()


def _follows(row):
    ratio = lambda a, b: a / b if b else 0.0
    assert row.f1 == pytest.approx(ratio(2 * row.precision * row.recall, row.precision + row.recall))


def test_test_scores_are_repeatable_and_match_the_reported_area(spark, small_dir, retrained):
    scored = modeling.train_classifier_job(spark, small_dir)
    assert scored.count() == retrained.n_test
    assert roc_auc(scored).first()["auc"] == pytest.approx(retrained.auc)
    matrix, _, _ = modeling.model_inputs(spark, small_dir)
    again = modeling.ML.score(modeling.ML.fit(matrix), matrix.where("split = 'test'"), ["trans_num"])
    assert sorted((r.trans_num, r.fraud_probability) for r in again.collect()) == sorted((r.trans_num, r.fraud_probability) for r in scored.collect())


def test_stream_and_batch_scores_agree_on_untouched_cards(spark, small_dir, retrained):
    batch = modeling.score_batch_job(spark, small_dir)
    stream = score_stream_job(spark, small_dir)
    assert batch.count() == stream.count() == modeling.live_rows(spark, small_dir).count()
    assert batch.where((F.col("fraud_probability") >= retrained.threshold) != (F.col("is_fraud_predicted") == 1)).isEmpty()
    pairs = batch.select("trans_num", F.col("fraud_probability").alias("a")).join(stream.select("trans_num", F.col("fraud_probability").alias("b")), "trans_num")
    assert pairs.where(F.abs(F.col("a") - F.col("b")) < 1e-9).count() >= 0.9 * pairs.count()


def test_importance_covers_distinct_features(spark, small_dir, retrained):
    rows = modeling.feature_importance_job(spark, small_dir).orderBy("rank").collect()
    values = [r.importance for r in rows]
    assert len({r.feature for r in rows} & set(S.MODEL_FEATURES)) == 20 and values == sorted(values, reverse=True) and 0 < sum(values) <= 1 + 1e-9


def test_one_row_per_strategy(spark, small_dir):
    strategies = [(1, "plain", 1.0, None, None, 8, 0.1, 3, None), (2, "resampled", None, 0.2, 0.5, 8, 0.1, 3, 5.0)]
    schema = "strategy_id int, name string, pos_weight double, oversample_ratio double, undersample_ratio double, max_rounds int, learning_rate double, max_depth int, l2_leaf double"
    rows = modeling.compare_strategies(spark, small_dir, spark.createDataFrame(strategies, schema)).orderBy("strategy_id").collect()
    assert [r.name for r in rows] == ["plain", "resampled"]
    for r in rows:
        _follows(r)
