"""The dimensional warehouse: transactions as facts, with card, merchant, category and date dimensions.

Keys are numbers handed out once for each distinct text.  Every load gives keys
only to texts without one, above all that exist, so earlier keys never change.
New texts are numbered in many tasks at once.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, functions as F

from cardrisk.functions.calendar import parse_date
from cardrisk.operators.ordering import number_rows
from cardrisk.plans.features import typed_history
from cardrisk.schema import CUSTOMER_COLUMNS
from cardrisk.session import cut_lineage, path_exists, shared_dir
from cardrisk.sources.lake import overwrite_table, read_table, table_path

KEYED = {"card": "cc_num", "merchant": "merchant", "category": "category"}


def new_keys(texts: DataFrame, known: DataFrame) -> DataFrame:
    """``text`` and ``key`` of the distinct non-null texts that ``known`` lacks, numbered on from its highest key."""
    missing = texts.where("text is not null").distinct().join(known, "text", "left_anti").withColumn("_h", F.xxhash64("text"))
    highest = known.agg(F.max("key")).first()[0] or 0
    numbered = number_rows(cut_lineage(missing), order=["_h", "text"], coarse=F.shiftright(F.col("_h"), 52), fine=[F.shiftright(F.col("_h"), 40)], name="_n")
    return numbered.select("text", (F.col("_n") + highest).alias("key"))


def load_keys(spark: SparkSession, folder: str, texts: DataFrame) -> DataFrame:
    """All keys so far, after giving new texts of one column their own and saving them below ``folder``."""
    schema = "text string, key bigint"
    known = spark.read.schema(schema).parquet(folder) if path_exists(spark, f"{folder}/_SUCCESS") else spark.createDataFrame([], schema)
    new_keys(texts, known).write.mode("append").parquet(folder)
    return spark.read.schema(schema).parquet(folder)


def date_key(text: str):
    """A date text as the number yyyymmdd; null unless it is a real yyyy-MM-dd date."""
    valid = F.col(text).rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & parse_date(F.col(text)).isNotNull()
    return F.when(valid, F.regexp_replace(text, "-", "").cast("int"))


def transaction_star_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse: save the dimension tables and the fact table, and return the facts."""
    columns = ["trans_num", "trans_date", *KEYED.values(), "amt", "is_fraud"]
    facts = cut_lineage(typed_history(spark, data_dir, columns).dropDuplicates(["trans_num"]).withColumn("date_key", date_key("trans_date")))
    lake = hashlib.sha1(table_path(data_dir, "txn_lake").encode()).hexdigest()[:12]
    for name, column in KEYED.items():
        keys = load_keys(spark, f"{shared_dir(spark)}/warehouse/{lake}/{name}", facts.select(F.col(column).alias("text")))
        facts = facts.join(keys.select(F.col("text").alias(column), F.col("key").alias(f"{name}_key")), column, "left")
        dimension = keys.select(F.col("key").alias(f"{name}_key"), F.col("text").alias(column))
        if name == "card":
            holders = read_table(spark, data_dir, "card_holders").select(CUSTOMER_COLUMNS).dropDuplicates(["cc_num"])
            dimension = dimension.join(holders, "cc_num", "left").select("card_key", *CUSTOMER_COLUMNS)
        overwrite_table(dimension, f"dim_{name}", spark)
    dates = facts.where("date_key is not null").select("date_key", parse_date(F.col("trans_date")).alias("date")).distinct()
    overwrite_table(dates, "dim_date", spark)
    return overwrite_table(facts.select("trans_num", "date_key", *[f"{n}_key" for n in KEYED], "amt", "is_fraud"), "fact_transactions", spark)
