"""The Parquet lake: reading tables, date-range scans and named-table sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cardrisk import schema as S
from cardrisk.functions.calendar import parse_date
from cardrisk.session import shared_dir


def table_path(data_dir: str, name: str) -> str:
    """Location of a table stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of the lake folder ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_raw_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Raw transactions as 26 text columns in landing order.

    Works for a single file and for a lake partitioned by ``trans_date`` (the
    partition column is read back as text, never inferred as a date).
    """
    return spark.read.schema(S.RAW_SCHEMA).parquet(path).select(*S.RAW_COLUMNS)


def date_range(df: DataFrame, lo: str, hi: str, date_col: str = "trans_date") -> DataFrame:
    """Rows whose date text is a valid ``yyyy-MM-dd`` date in ``[lo, hi]``.

    The text comparison comes first so that it reaches the scan: on a lake
    partitioned by date it prunes partitions, on a flat file it skips row
    groups.  Valid ``yyyy-MM-dd`` text sorts like the dates it names.
    """
    text = F.col(date_col)
    in_range = (text >= F.lit(lo)) & (text <= F.lit(hi))
    valid = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & parse_date(text).isNotNull()
    return df.filter(in_range).filter(valid)


def overwrite_table(df: DataFrame, name: str, spark: SparkSession | None = None, path: str | None = None) -> DataFrame:
    """Replace the named catalog table with ``df`` and return the saved table.

    The table's files live below the shared folder unless ``path`` is given,
    so every executor can read them.
    """
    spark = spark or df.sparkSession
    location = path or f"{shared_dir(spark)}/tables/{name}"
    df.write.mode("overwrite").format("parquet").option("path", location).saveAsTable(name)
    return spark.table(name)


def append_table(df: DataFrame, name: str, spark: SparkSession | None = None, path: str | None = None) -> DataFrame:
    """Append ``df`` to the files of the named catalog table and register it when absent.

    The files outlive the session's catalog, so rows of earlier sessions stay.
    """
    spark = spark or df.sparkSession
    location = path or f"{shared_dir(spark)}/tables/{name}"
    df.write.mode("append").parquet(location)
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path=location, source="parquet")
    spark.catalog.refreshTable(name)
    return spark.table(name)
