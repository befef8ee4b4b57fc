"""Record jobs: scans, label removal, de-duplication and enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardrisk.operators import records as R
from cardrisk.plans.features import history
from cardrisk.sources.lake import date_range, read_table


def date_range_scan_job(spark: SparkSession, data_dir: str, lo: str = "2025-03-01", hi: str = "2025-03-31") -> DataFrame:
    """History rows whose transaction date lies in ``[lo, hi]``."""
    return date_range(history(spark, data_dir), lo, hi)


def strip_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows without the fraud label."""
    return R.strip_label(history(spark, data_dir))


def deduplicate_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per transaction number."""
    return R.deduplicate(history(spark, data_dir))


def exclude_fraud_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rows plus legitimate rows outside their card's fraud days."""
    return R.exclude_fraud_days(history(spark, data_dir))


def enrich_with_customer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions rebuilt into full rows from the card-holder records."""
    return R.enrich_with_customer(history(spark, data_dir), read_table(spark, data_dir, "card_holders"))
