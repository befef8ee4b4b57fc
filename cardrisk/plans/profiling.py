"""Profiling jobs over the transaction history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cardrisk.operators import profiling as P
from cardrisk.operators.features import add_calendar
from cardrisk.plans.features import feature_frame, history, typed_history


def table_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of the history."""
    return P.table_summary(history(spark, data_dir))


def label_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and percentage per typed label value."""
    return P.label_distribution(typed_history(spark, data_dir, ["is_fraud"]))


def imbalance_ratio_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legitimate-to-fraud ratio, used as a class weight."""
    return P.imbalance_ratio(typed_history(spark, data_dir, ["is_fraud"]))


def category_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume and fraud rate per category text."""
    return P.category_stats(typed_history(spark, data_dir, ["category", "is_fraud"]))


def top_fraud_categories_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k categories with the highest fraud rate."""
    return P.top_categories(category_stats_job(spark, data_dir), k)


def null_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the feature table."""
    return P.null_counts(feature_frame(history(spark, data_dir)))


def amount_histogram_job(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Fifty equal-width amount bins per label over each label's own range."""
    return P.amount_histogram(typed_history(spark, data_dir, ["amt", "is_fraud"]), bins)


def amount_quantiles_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate amount quartiles and 99th percentile per category and label."""
    return P.amount_quantiles(typed_history(spark, data_dir, ["category", "is_fraud", "amt"]))


def fraud_rate_by_hour_weekday_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate and volume by local weekday and hour."""
    df = add_calendar(typed_history(spark, data_dir, ["trans_date", "trans_time", "is_fraud"]))
    return P.fraud_rate_by_hour_weekday(df)


def amount_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount mean, spread and gamma fit per category."""
    return P.amount_profile(typed_history(spark, data_dir, ["category", "amt"]))


def segment_share_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed shares per stored segment by category, weekday and half of day."""
    df = add_calendar(history(spark, data_dir).select("profile", "category", "trans_date", "trans_time"))
    half = F.when(F.col("hour") < 12, F.lit("AM")).when(F.col("hour").isNotNull(), F.lit("PM"))
    return P.share_profile(df, "profile", {
        "category": F.col("category"),
        "weekday": F.col("day_of_week").cast("string"),
        "half_day": half,
    })


def lake_partition_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, labelled frauds and distinct cards per transaction date."""
    return P.date_partition_counts(history(spark, data_dir).select("trans_date", "is_fraud", "cc_num"))

