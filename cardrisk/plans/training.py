"""Splitting, lookups, imputation and the training feature matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cardrisk import schema as S
from cardrisk.operators import impute as I
from cardrisk.operators import profiling as P
from cardrisk.operators.lookups import attach_lookups, fit_lookups, risk_rate_tables, save_lookups
from cardrisk.operators.ordering import TRAIN, VALIDATION, label_splits, time_series_folds, time_split
from cardrisk.operators.velocity import card_velocity
from cardrisk.plans.features import feature_frame, history, typed_history
from cardrisk.session import cut_lineage


def time_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chronological 70/15/15 split by row position in time order."""
    df = time_split(typed_history(spark, data_dir, ["trans_num", "unix_time"]))
    return df.select("row_index", "trans_num", "unix_time", "split")


def time_series_folds_job(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Expanding-window folds over the history in time order."""
    counted = history(spark, data_dir).select("trans_num").agg(F.count(F.lit(1)).alias("n"))
    return time_series_folds(counted, k)


def split_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and frauds per split."""
    return P.split_summary(label_splits(typed_history(spark, data_dir, ["trans_num", "unix_time", "is_fraud"])))


def risk_rate_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate and volume per category, merchant and state over the whole history."""
    return risk_rate_tables(typed_history(spark, data_dir, ["category", "merchant", "state", "is_fraud"]))


def attach_risk_lookups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train-split lookups attached to every row."""
    df = label_splits(typed_history(spark, data_dir, ["trans_num", "unix_time", "category", "merchant", "state", "is_fraud"]))
    lookups = save_lookups(fit_lookups(df.filter(F.col("split") == TRAIN)))
    out = attach_lookups(df, lookups)
    return out.select("trans_num", "split", *S.LOOKUP_COLUMNS)


TRAINING_COLUMNS = ["trans_num", "unix_time", "is_fraud", *S.BASE_NUMERIC_FEATURES, *S.CATEGORICAL_FEATURES]


def split_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """What models learn from the history, with ``split``; saved, as every user reads it several times."""
    featured = feature_frame(history(spark, data_dir)).select(*TRAINING_COLUMNS)
    return cut_lineage(label_splits(featured, counted=typed_history(spark, data_dir, ["trans_num", "unix_time"])))


def impute_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows with missing inputs filled by exact column medians.

    The feature frame is saved once, since the median passes and the output
    all read it.
    """
    df = cut_lineage(feature_frame(history(spark, data_dir)).select("trans_num", *S.BASE_NUMERIC_FEATURES, *S.CATEGORICAL_FEATURES))
    fills = I.fit_fill_values(df, S.BASE_NUMERIC_FEATURES)
    out = I.apply_fill_values(df, fills, S.BASE_NUMERIC_FEATURES, S.CATEGORICAL_FEATURES)
    return out.select("trans_num", *S.BASE_NUMERIC_FEATURES, *S.CATEGORICAL_FEATURES)


def impute_features_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows with missing inputs filled by approximate column medians."""
    df = cut_lineage(feature_frame(history(spark, data_dir)).select("trans_num", *S.BASE_NUMERIC_FEATURES, *S.CATEGORICAL_FEATURES))
    fills = I.fit_fill_values(df, S.BASE_NUMERIC_FEATURES, exact=False)
    out = I.apply_fill_values(df, fills, S.BASE_NUMERIC_FEATURES, S.CATEGORICAL_FEATURES)
    return out.select("trans_num", *S.BASE_NUMERIC_FEATURES, *S.CATEGORICAL_FEATURES)


def impute_validation_from_train_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation rows' seconds-since-last-transaction, filled with the train median."""
    # Only what this one feature is made of is read, shuffled and saved.
    typed = typed_history(spark, data_dir, ["trans_num", "cc_num", "unix_time", "amt", "merchant"])
    df = cut_lineage(time_split(card_velocity(typed).select("trans_num", "unix_time", "time_since_last_txn"), counted=typed))
    fills = I.fit_fill_values(df.filter(F.col("split") == TRAIN), ["time_since_last_txn"])
    out = I.apply_fill_values(df.filter(F.col("split") == VALIDATION), fills, ["time_since_last_txn"], [])
    return out.select("trans_num", "time_since_last_txn")


def training_matrix(featured_split: DataFrame) -> tuple[DataFrame, dict[str, DataFrame], DataFrame]:
    """Model inputs learned from train only: (matrix, lookups, fill values).

    ``featured_split`` has the columns of :func:`split_features` and is read
    several times, so it should be saved.  Lookups and
    median fills come from the train split and apply to every row, so test
    labels can change no feature.
    """
    train = featured_split.filter(F.col("split") == TRAIN)
    lookups = save_lookups(fit_lookups(train))
    with_lookups = attach_lookups(featured_split, lookups)
    fills = I.fit_fill_values(with_lookups.filter(F.col("split") == TRAIN), S.BASE_NUMERIC_FEATURES + S.LOOKUP_COLUMNS,
                              zero_fill=[c for c in S.LOOKUP_COLUMNS if c.endswith("_rate")])
    matrix = I.apply_fill_values(with_lookups, fills, S.NUMERIC_FEATURES, S.CATEGORICAL_FEATURES)
    return matrix.select("trans_num", "unix_time", "split", "is_fraud", *S.MODEL_FEATURES), lookups, fills


def training_feature_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 model features per transaction with split and label."""
    matrix, _, _ = training_matrix(split_features(spark, data_dir))
    return matrix.select("trans_num", "split", "is_fraud", *S.MODEL_FEATURES)
