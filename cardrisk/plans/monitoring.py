"""Jobs that watch the history and the live feed for changes and for stolen card data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cardrisk.functions.messages import decode_values
from cardrisk.operators.drift import distribution_shift
from cardrisk.operators.exposure import purchase_points
from cardrisk.operators.features import cast_transactions
from cardrisk.operators.ordering import TRAIN, time_split
from cardrisk.operators.velocity import card_velocity
from cardrisk.plans.features import typed_history
from cardrisk.schema import VELOCITY_COLUMNS
from cardrisk.sources.lake import table_path
from cardrisk.sources.messages import message_batch

_VELOCITY_INPUTS = ["trans_num", "cc_num", "unix_time", "amt", "merchant"]


def monday(unix_time: Column) -> Column:
    """The Monday, in UTC, on or before a time in epoch seconds."""
    day = F.floor(unix_time / 86400).cast("int")
    # Day 0 was a Thursday.
    return F.date_add(F.lit("1970-01-01").cast("date"), day - F.pmod(day + 3, F.lit(7)))


def card_velocity_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week of live transactions and velocity feature, how far its distribution moved from the train split's."""
    train = time_split(card_velocity(typed_history(spark, data_dir, _VELOCITY_INPUTS))).where(F.col("split") == TRAIN)
    live = cast_transactions(decode_values(message_batch(spark, table_path(data_dir, "txn_messages")))).select(*_VELOCITY_INPUTS)
    live = card_velocity(live.where("cc_num is not null and unix_time is not null"))
    live = live.withColumn("week_start", monday(F.col("unix_time"))).select("week_start", *VELOCITY_COLUMNS)
    return distribution_shift(train.select(*VELOCITY_COLUMNS), live, VELOCITY_COLUMNS, "week_start")


def common_purchase_points_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants by how often their customers suffered fraud within 30 days of a visit."""
    return purchase_points(typed_history(spark, data_dir, ["cc_num", "merchant", "unix_time", "is_fraud"]))
