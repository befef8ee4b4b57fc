"""Continuous scoring of live transactions with the current model bundle.

The live stream gets the same inputs the model was trained on: typed
columns, calendar parts and distances (row-wise), per-card velocity (kept in
state across micro-batches), and the bundle's risk lookups and fill values
(stream-static joins).  The bundle's pipeline then scores each row and the
bundle's cutoff flags it.  Rows are appended to a Parquet sink with a
checkpoint, so a restart resumes where the last committed batch ended and
no row is lost or written twice; alerts are the flagged rows of that sink.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F

from cardrisk import schema as S
from cardrisk.ml import bundle as B
from cardrisk.operators import impute as I
from cardrisk.plans.modeling import current_bundle, score_with_bundle
from cardrisk.session import path_exists
from cardrisk.sources.lake import table_path
from cardrisk.streaming.jobs import BATCH_SIZE, attach_lookups_to_stream, decoded_stream, drain, job_folder, live_row_features
from cardrisk.streaming.velocity import STATE_LAYOUT

RECORD_SCHEMA = ("batch_id bigint, scored_at timestamp, n_messages bigint, n_alerts bigint, first_msg_ts timestamp, last_msg_ts timestamp, "
                 "median_lag_s double, max_lag_s double")
SCORED_COLUMNS = ["trans_num", "fraud_probability", "is_fraud_predicted"]


def score_stream(raw: DataFrame, bundle: B.Bundle, keep: list[str] | None = None) -> DataFrame:
    """Scored live rows: trans_num, fraud_probability, is_fraud_predicted, the bundle's version, and ``keep``."""
    featured = attach_lookups_to_stream(live_row_features(raw, keep), bundle.lookups)
    filled = I.apply_fill_values(featured, bundle.fills, S.NUMERIC_FEATURES, S.CATEGORICAL_FEATURES)
    B.require_features(filled, bundle.features)
    return score_with_bundle(filled, bundle, ["trans_num", *(keep or [])]).withColumn("bundle_version", F.lit(bundle.version))


def alerts(scored_path: str, spark: SparkSession) -> DataFrame:
    """The flagged rows of a scored sink."""
    return spark.read.parquet(scored_path).filter(F.col("is_fraud_predicted") == 1)


def score_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the live topic with the lake's current bundle until drained; return every scored row."""
    bundle = current_bundle(spark, data_dir)
    scored = score_stream(decoded_stream(spark, table_path(data_dir, "txn_messages"), max_per_trigger=BATCH_SIZE), bundle)
    return spark.read.parquet(drain(spark, scored, "scored-stream", data_dir, depends=STATE_LAYOUT)).select(*SCORED_COLUMNS)


def batch_record(scored: DataFrame, number: int, scored_at: datetime.datetime) -> DataFrame:
    """One row about a scored micro-batch: its messages, alerts and lag; none if it is empty."""
    at = F.lit(scored_at)
    lag = at.cast("double") - F.col("msg_ts").cast("double")
    counted = scored.agg(
        F.count(F.lit(1)).alias("n_messages"), F.count_if(F.col("is_fraud_predicted") == 1).alias("n_alerts"),
        F.min("msg_ts").alias("first_msg_ts"), F.max("msg_ts").alias("last_msg_ts"), F.median(lag).alias("median_lag_s"), F.max(lag).alias("max_lag_s"),
    )
    return counted.where("n_messages > 0").select(
        F.lit(number).cast("long").alias("batch_id"), at.alias("scored_at"), "n_messages", "n_alerts", "first_msg_ts", "last_msg_ts", "median_lag_s", "max_lag_s")


def score_and_record(stream: DataFrame, folder: str, poll: str | None = None) -> None:
    """Save every scored micro-batch, and one record about it, below ``folder``.

    Both have the micro-batch's number in their path.  A micro-batch that is
    repeated after a stop replaces what its first attempt left, and one whose
    record was written is not touched again.
    """
    def save(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        record = f"{folder}/records/batch={number}"
        if path_exists(spark, f"{record}/_SUCCESS"):
            return
        scored = f"{folder}/scored/batch={number}"
        batch.write.mode("overwrite").parquet(scored)
        now = datetime.datetime.now(datetime.timezone.utc)
        batch_record(spark.read.parquet(scored), number, now).coalesce(1).write.mode("overwrite").parquet(record)

    trigger = {"processingTime": poll} if poll else {"availableNow": True}
    stream.writeStream.foreachBatch(save).option("checkpointLocation", f"{folder}/progress").trigger(**trigger).start().awaitTermination()


def stream_score_latency_job(spark: SparkSession, data_dir: str, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Scoring lag and alert count of each micro-batch of the live stream, over all runs so far."""
    bundle = current_bundle(spark, data_dir)
    raw = decoded_stream(spark, table_path(data_dir, "txn_messages"), keep=["msg_ts"], max_per_trigger=batch_size)
    folder = job_folder(spark, "score-latency", data_dir, depends=STATE_LAYOUT)
    score_and_record(score_stream(raw, bundle, keep=["msg_ts"]), folder)
    return spark.read.schema(RECORD_SCHEMA).parquet(f"{folder}/records/batch=*")
