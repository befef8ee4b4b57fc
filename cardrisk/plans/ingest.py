"""Ingestion jobs: shard files into live batches, and rows into messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from cardrisk import schema as S
from cardrisk.functions.messages import encode_rows
from cardrisk.session import fresh_dir
from cardrisk.sources.lake import read_table
from cardrisk.sources.messages import publish
from cardrisk.sources.shards import (
    drop_malformed, parse_shard_lines, shard_data_lines,
)
from cardrisk.plans.features import history

BATCH_CAP = 500

# Fields are plain text between separators: no quotes, and spaces are kept.
FILE_FORMAT = {
    "sep": "|", "header": "true", "quote": "\u0000", "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def merge_live_shards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every shard's data lines, headers dropped, duplicates kept."""
    return shard_data_lines(read_table(spark, data_dir, "shard_lines"))


def drop_malformed_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard data lines with enough separators for a full row."""
    return drop_malformed(merge_live_shards_job(spark, data_dir))


def read_delimited_shards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard data lines split into the 26 raw text columns."""
    return parse_shard_lines(merge_live_shards_job(spark, data_dir))


def live_batches(lines: DataFrame, cap: int = BATCH_CAP, seed: int = 42) -> DataFrame:
    """Unlabelled live batches from shard lines: one batch per transaction date, at most ``cap`` rows.

    Lines are merged, malformed ones dropped and the label removed.  Which
    lines a full batch keeps is a seeded hash draw over each line's position;
    the ``row_number() <= cap`` filter is planned as a group limit applied on
    the map side before the shuffle, so a large date moves at most ``cap``
    rows per task.
    """
    kept = drop_malformed(shard_data_lines(lines))
    rows = parse_shard_lines(kept)
    draw = F.xxhash64(F.lit(seed), F.col("file_name"), F.col("line_no"))
    w = Window.partitionBy("trans_date").orderBy(draw, F.col("file_name"), F.col("line_no"))
    capped = rows.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= cap)
    return capped.select(*S.LIVE_COLUMNS, F.col("trans_date").alias("batch_date"))


def write_live_batches(batches: DataFrame, folder: str) -> None:
    """Write one pipe-delimited file with a header per batch, in a folder per batch date."""
    batches.repartition("batch_date").write.partitionBy("batch_date").options(**FILE_FORMAT).csv(folder)


def read_live_batches(spark: SparkSession, folder: str) -> DataFrame:
    """The batches that :func:`write_live_batches` wrote, with empty fields as null."""
    schema = ", ".join(f"`{c}` string" for c in [*S.LIVE_COLUMNS, "batch_date"])
    return spark.read.schema(schema).options(**FILE_FORMAT).csv(folder)


def prepare_live_batches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write shard files as unlabelled live batches of at most 500 rows per date, and return what the files hold."""
    folder = fresh_dir(spark, "live-batches")
    write_live_batches(live_batches(read_table(spark, data_dir, "shard_lines")), folder)
    return read_live_batches(spark, folder)


def publish_history_messages_job(spark: SparkSession, data_dir: str, topic: str = "history",
                                 kafka_servers: str | None = None) -> DataFrame:
    """Publish one JSON message per history row to the backfill topic, and return the messages.

    Without ``kafka_servers`` the topic is a new folder of Parquet message files.
    """
    messages = encode_rows(history(spark, data_dir))
    if kafka_servers:
        publish(messages, topic, kafka_servers)
        return messages
    folder = fresh_dir(spark, f"topic-{topic}")
    publish(messages, topic, path=folder)
    return spark.read.parquet(folder)
