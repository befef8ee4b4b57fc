"""Feature jobs over the transaction history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cardrisk import schema as S
from cardrisk.operators.features import add_calendar, add_distances, cast_transactions, row_features
from cardrisk.operators.track_record import INPUTS, track_record
from cardrisk.operators.velocity import card_velocity
from cardrisk.sources.lake import overwrite_table, read_raw_transactions, table_path

FEATURE_TABLE = "fraud_features"


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled transaction history as raw text."""
    return read_raw_transactions(spark, table_path(data_dir, "txn_lake"))


def feature_frame(raw: DataFrame) -> DataFrame:
    """Typed raw columns plus calendar, distance and velocity features (38 columns)."""
    featured = card_velocity(row_features(raw))
    return featured.select(*S.FEATURE_TABLE_COLUMNS)


def cast_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type the history's numeric text columns."""
    return cast_transactions(history(spark, data_dir))


def calendar_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local event timestamp, hour, weekday and month per transaction."""
    df = add_calendar(history(spark, data_dir).select("trans_num", "trans_date", "trans_time"))
    return df.select("trans_num", *S.CALENDAR_COLUMNS)


def euclidean_distance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home-to-merchant distance in degrees per transaction."""
    cols = ["trans_num", "lat", "long", "merch_lat", "merch_long"]
    df = add_distances(cast_transactions(history(spark, data_dir).select(*cols)))
    return df.select("trans_num", "distance")


def haversine_distance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home-to-merchant great-circle distance in kilometres per transaction."""
    cols = ["trans_num", "lat", "long", "merch_lat", "merch_long"]
    df = add_distances(cast_transactions(history(spark, data_dir).select(*cols)))
    return df.select("trans_num", "haversine_distance")


def card_velocity_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-card trailing-window velocity features for every transaction."""
    cols = ["trans_num", "cc_num", "unix_time", "amt", "merchant"]
    df = card_velocity(cast_transactions(history(spark, data_dir).select(*cols)))
    return df.select("trans_num", "cc_num", "unix_time", *S.VELOCITY_COLUMNS)


def build_feature_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table and save it as the named table ``fraud_features``."""
    return overwrite_table(feature_frame(history(spark, data_dir)), FEATURE_TABLE, spark)


def typed_history(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The history typed as by :func:`cast_transactions`, pruned to ``columns`` first."""
    raw = history(spark, data_dir)
    if columns:
        raw = raw.select(*columns)
    return cast_transactions(raw)


def card_history_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction against the card's own past and the merchant's fraud record so far."""
    return track_record(typed_history(spark, data_dir, INPUTS))
