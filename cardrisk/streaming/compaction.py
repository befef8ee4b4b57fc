"""Merging the many small files that the live stream leaves in each date folder of the lake.

The stream goes on appending files, and readers may be at work, so no file is
changed in place.  A compaction writes a new version beside the stream's files:
the merged rows, and the list of stream files that they stand for.  A version
counts once its marker is written, which happens in one step at the end.  Readers
take the newest such version and add the stream files that it does not list, so
they see every row exactly once at any time, also after a compaction that failed.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, functions as F

from cardrisk import schema as S
from cardrisk.session import cut_lineage, list_files, path_exists
from cardrisk.sources.lake import table_path
from cardrisk.streaming.jobs import EMPTY_DATE, decoded_stream, drain

FILE_BYTES = 128 << 20
COUNTS_SCHEMA = "trans_date string, n_rows bigint, files_before bigint, files_after bigint"


def newest_version(spark: SparkSession, versions: str) -> str | None:
    """The folder of the newest complete version below ``versions``."""
    if not path_exists(spark, f"{versions}/done"):
        return None
    return spark.read.text(f"{versions}/done").agg(F.max("value")).first()[0]


def read_live_lake(spark: SparkSession, lake: str, versions: str, details: bool = False) -> DataFrame:
    """All rows of the lake, with the date text as folders spell it; ``details`` adds each row's file and its size."""
    details = [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_size").alias("_size")] if details else []
    version = newest_version(spark, versions)
    # Only files of finished micro-batches are listed here.
    files = set(spark.read.schema(S.RAW_SCHEMA).parquet(lake).inputFiles())
    covered = {r.value for r in spark.read.text(f"{version}/covers").collect()} if version else set()
    parts = []
    if version:
        parts.append(spark.read.schema(S.RAW_SCHEMA).parquet(f"{version}/rows"))
    if files - covered:
        # Spark lists files as URLs but reads plain paths; they differ where a date has a slash.
        rest = [unquote(f) for f in sorted(files - covered)]
        parts.append(spark.read.schema(S.RAW_SCHEMA).option("basePath", lake).parquet(*rest))
    if not parts:
        return spark.createDataFrame([], S.RAW_SCHEMA).select(S.RAW_COLUMNS)
    parts = [p.select(*S.RAW_COLUMNS, *details) for p in parts]
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def compact(spark: SparkSession, lake: str, versions: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Rewrite each date's rows into as few files of about ``file_bytes`` as they need; rows and files per date.

    Nothing is written if every date has as few files as it needs.
    """
    files = read_live_lake(spark, lake, versions, details=True).groupBy("trans_date", "_file", "_size").agg(F.count(F.lit(1)).alias("n"))
    wanted = F.greatest(F.ceil(F.sum("_size") / file_bytes), F.lit(1)).cast("long")
    before = cut_lineage(files.groupBy("trans_date").agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("files_before"), wanted.alias("_wanted")))
    if before.where("files_before > _wanted").isEmpty():
        return before.select("trans_date", "n_rows", "files_before", F.col("files_before").alias("files_after"))

    covers = sorted(spark.read.schema(S.RAW_SCHEMA).parquet(lake).inputFiles())
    version = f"{versions}/{len(list_files(spark, f'{versions}/done')):06d}-{uuid.uuid4().hex[:8]}"
    rows = read_live_lake(spark, lake, versions)
    sizes = before.select(F.col("trans_date").alias("_date"), "_wanted")
    rows = rows.join(F.broadcast(sizes), F.col("trans_date").eqNullSafe(F.col("_date"))).drop("_date")
    # Each pair of a date and a part goes to one task, which writes one file for it.
    part = F.pmod(F.xxhash64(*S.RAW_COLUMNS), F.col("_wanted"))
    rows.repartition("trans_date", part).select(S.RAW_COLUMNS).write.partitionBy("trans_date").parquet(f"{version}/rows")
    spark.createDataFrame([(f,) for f in covers], "value string").coalesce(1).write.text(f"{version}/covers")
    after = spark.read.schema(S.RAW_SCHEMA).parquet(f"{version}/rows").groupBy("trans_date").agg(
        F.count(F.lit(1)).alias("_n"), F.count_distinct("_metadata.file_path").alias("files_after"))
    after = cut_lineage(after.withColumnRenamed("trans_date", "_date"))
    out = before.join(after, F.col("trans_date").eqNullSafe(F.col("_date")), "left")
    if not out.where("_n is null or _n <> n_rows").isEmpty():
        raise RuntimeError(f"{version} does not hold the rows that it was made from; it stays unused")
    spark.createDataFrame([(version,)], "value string").coalesce(1).write.mode("append").text(f"{versions}/done")
    return out.select("trans_date", "n_rows", "files_before", "files_after")


def compact_live_lake_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the live lake up to date, compact it, and return rows and files per transaction date."""
    date = F.col("trans_date")
    stream = decoded_stream(spark, table_path(data_dir, "txn_messages"))
    lake = drain(spark, stream.withColumn("trans_date", F.when(date == "", EMPTY_DATE).otherwise(date)), "live-lake", data_dir, partition_by=["trans_date"])
    counts = compact(spark, lake, f"{lake.removesuffix('/output')}/versions")
    return counts.withColumn("trans_date", F.when(date == EMPTY_DATE, "").otherwise(date))
