"""Message topics: the live feed and the history backfill topic.

A topic is read as a DataFrame of (msg_partition, msg_offset, msg_ts,
msg_key, msg_value).  The transport is a parameter: Kafka in production,
or a folder of Parquet message files with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cardrisk import schema as S

# Producer settings for publishing: acknowledgement from all replicas,
# compressed batches and retried sends.
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.compression.type": "gzip",
    "kafka.retries": "5",
    "kafka.batch.size": "16384",
    "kafka.linger.ms": "5",
}


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("partition").alias("msg_partition"), F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_ts"), F.col("key").alias("msg_key"), F.col("value").alias("msg_value"),
    )


def watch_pattern(path: str) -> str:
    """A glob that matches ``path`` itself, whether it is one file or a folder.

    File stream sources watch folders or glob patterns; wrapping the last
    character in a character class makes a plain table path a pattern.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def message_stream(spark: SparkSession, path: str | None = None, kafka_servers: str | None = None,
                   topic: str | None = None, max_per_trigger: int | None = None) -> DataFrame:
    """A streaming topic read from the earliest offset.

    With ``kafka_servers`` it subscribes to ``topic`` and tolerates offsets
    lost to retention; otherwise it watches ``path`` for Parquet message
    files.  ``max_per_trigger`` bounds a micro-batch: offsets, or bytes of
    files.  The rest follows in further ones.
    """
    if kafka_servers:
        reader = (
            spark.readStream.format("kafka").option("kafka.bootstrap.servers", kafka_servers)
            .option("subscribe", topic).option("startingOffsets", "earliest").option("failOnDataLoss", "false")
        )
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
        return _from_kafka(reader.load())
    reader = spark.readStream.schema(S.MESSAGE_SCHEMA)
    if max_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_per_trigger))
    return reader.parquet(watch_pattern(path))


def message_batch(spark: SparkSession, path: str | None = None, kafka_servers: str | None = None,
                  topic: str | None = None) -> DataFrame:
    """Everything currently in a topic, as a batch."""
    if kafka_servers:
        df = (
            spark.read.format("kafka").option("kafka.bootstrap.servers", kafka_servers).option("subscribe", topic)
            .option("startingOffsets", "earliest").option("endingOffsets", "latest").option("failOnDataLoss", "false")
            .load()
        )
        return _from_kafka(df)
    return spark.read.schema(S.MESSAGE_SCHEMA).parquet(path)


def publish(messages: DataFrame, topic: str, kafka_servers: str | None = None, path: str | None = None) -> None:
    """Send (msg_key, msg_value) rows to a topic, or append them as message files under ``path``."""
    if kafka_servers:
        out = messages.select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
        writer = out.write.format("kafka").option("kafka.bootstrap.servers", kafka_servers).option("topic", topic)
        for k, v in PRODUCER_OPTIONS.items():
            writer = writer.option(k, v)
        writer.save()
        return
    messages.write.mode("append").parquet(path)
