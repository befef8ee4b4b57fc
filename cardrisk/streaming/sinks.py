"""Running a stream into a Parquet sink with a checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame


def start_parquet_sink(stream: DataFrame, path: str, checkpoint: str, partition_by: list[str] | None = None,
                       trigger: str | None = "30 seconds", available_now: bool = False,
                       max_records_per_file: int | None = None, query_name: str | None = None):
    """Start appending a stream to Parquet files under ``path``.

    ``available_now`` processes what is present and stops (the backfill and
    catch-up mode); otherwise the query runs on a processing-time trigger.
    The checkpoint makes a restart resume without losing or repeating rows.
    """
    writer = stream.writeStream.format("parquet").outputMode("append").option("path", path).option(
        "checkpointLocation", checkpoint
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def drain_to_parquet(stream: DataFrame, path: str, checkpoint: str, partition_by: list[str] | None = None,
                     max_records_per_file: int | None = None) -> None:
    """Process everything available now into the sink, then stop."""
    query = start_parquet_sink(stream, path, checkpoint, partition_by, available_now=True,
                               max_records_per_file=max_records_per_file)
    query.awaitTermination()
    if query.exception():
        raise query.exception()
