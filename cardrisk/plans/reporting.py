"""Tables for people outside the fraud team: the dashboard, one consolidated table, and a copy that is safe to share."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cardrisk import schema as S
from cardrisk.functions.calendar import parse_date
from cardrisk.functions.messages import decode_values
from cardrisk.operators.features import cast_transactions
from cardrisk.plans.features import typed_history
from cardrisk.plans.ingest import drop_malformed_lines_job
from cardrisk.session import cut_lineage, path_exists, shared_dir
from cardrisk.sources.lake import overwrite_table, read_table, table_path
from cardrisk.sources.messages import message_batch
from cardrisk.sources.shards import parse_shard_lines

#: Cards that must share what is told about a holder.
LEAST_ALIKE = 5


def real_date(col: str) -> Column:
    """A real yyyy-MM-dd date; null for any other text."""
    return F.when(F.col(col).rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), parse_date(F.col(col)))


def fraud_cube(typed: DataFrame) -> DataFrame:
    """Fraud figures for every combination of month, state and category that occurs, and every subtotal.

    A null key is a group of its own unless the row totals over that column.
    Distinct cards are counted after transactions were added up per card, so no
    task holds the cards of a large subtotal.
    """
    keys = ["month", "state", "category"]
    fraud = F.col("is_fraud") == 1
    amount = F.coalesce("amt", F.lit(0.0))
    per_card = typed.withColumn("month", F.trunc(real_date("trans_date"), "month")).groupBy(*keys, "cc_num").agg(
        F.count(F.lit(1)).alias("txns"), F.sum(amount).alias("spend"), F.count_if(fraud).alias("fraud_txns"),
        F.sum(F.when(fraud, amount).otherwise(0.0)).alias("fraud_amt"), F.count("is_fraud").alias("labelled"))
    # Which keys a row keeps: all eight choices of the three.
    choices = F.array(*[F.struct(*[F.lit(bool(i >> k & 1)).alias(f"all_{name}") for k, name in enumerate(("months", "states", "categories"))]) for i in range(8)])
    spread = per_card.withColumn("_c", F.explode(choices)).select(
        "_c.*", *[F.when(~F.col(f"_c.{total}"), F.col(k)).alias(k) for k, total in zip(keys, ("all_months", "all_states", "all_categories"))],
        "cc_num", "txns", "spend", "fraud_txns", "fraud_amt", "labelled")
    group = ["all_months", "all_states", "all_categories", *keys]
    sums = ["txns", "spend", "fraud_txns", "fraud_amt", "labelled"]
    cards = spread.groupBy(*group, "cc_num").agg(*[F.sum(c).alias(c) for c in sums])
    known = F.col("cc_num").isNotNull()
    out = cards.groupBy(*group).agg(*[F.sum(c).alias(c) for c in sums], F.count_if(known).alias("cards"), F.count_if(known & (F.col("fraud_txns") > 0)).alias("fraud_cards"))
    return out.select(*group, "txns", "cards", "spend", "fraud_txns", "fraud_cards", "fraud_amt", F.try_divide("fraud_txns", "labelled").alias("fraud_rate"))


def fraud_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly fraud figures by state and category with every subtotal, saved as the dashboard's table."""
    rows = typed_history(spark, data_dir, ["trans_num", "cc_num", "trans_date", "state", "category", "amt", "is_fraud"])
    return overwrite_table(fraud_cube(rows.dropDuplicates(["trans_num"])), "fraud_dashboard", spark)


def consolidate(sources: list[tuple[str, DataFrame, list[str]]]) -> DataFrame:
    """One typed row per transaction number out of several sources, each given with its name and what its rows are ordered by.

    The first source that has a number gives the row, except for the label,
    which is the first one that any row has.
    """
    parts = []
    for rank, (name, rows, order) in enumerate(sources):
        typed = cast_transactions(rows)
        row = F.struct(*[F.col(c) if c in typed.columns else F.lit(None).cast(S.TYPED_SCHEMA[c].dataType).alias(c) for c in S.RAW_COLUMNS], F.lit(name).alias("source"))
        # Places are compared as text: numbers are padded, and the order of texts is that of their bytes.
        place = F.array(F.lit(str(rank)), *[F.lpad(F.col(c).cast("string"), 20, "0") if dict(typed.dtypes)[c] in ("int", "bigint") else F.col(c).cast("string") for c in order])
        parts.append(typed.where("trans_num is not null").select("trans_num", F.concat_ws("\u0000", place).alias("_place"), row.alias("_row")))
    both = parts[0]
    for p in parts[1:]:
        both = both.unionByName(p)
    label = F.col("_row.is_fraud")
    first = both.groupBy("trans_num").agg(F.min_by("_row", "_place").alias("_row"), F.min_by(label, F.when(label.isNotNull(), F.col("_place"))).alias("_label"))
    return first.select("_row.*", "_label").withColumn("is_fraud", F.col("_label")).drop("_label")


def consolidate_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """History, live messages and shard files in one typed table, partitioned by transaction date."""
    order = ["msg_ts", "msg_partition", "msg_offset"]
    live = decode_values(message_batch(spark, table_path(data_dir, "txn_messages")), keep=order).withColumn("msg_ts", F.unix_micros("msg_ts"))
    out = cut_lineage(consolidate([
        ("history", read_table(spark, data_dir, "txn_lake"), []), ("live", live, order),
        ("files", parse_shard_lines(drop_malformed_lines_job(spark, data_dir)), ["file_name", "line_no"]),
    ]))
    # Spark files empty text and null in one folder, so an empty date gets a name.
    filed = out.withColumn("trans_date", F.when(F.col("trans_date") == "", "empty").otherwise(F.col("trans_date")))
    filed.write.mode("overwrite").partitionBy("trans_date").option("path", f"{shared_dir(spark)}/tables/all_transactions").saveAsTable("all_transactions")
    return out


def shared_secret(spark: SparkSession) -> str:
    """The key of card tokens: made once, and kept beside the jobs' other lasting files, never in a table."""
    folder = f"{shared_dir(spark)}/secrets/card-tokens"
    if not path_exists(spark, f"{folder}/_SUCCESS"):
        spark.createDataFrame([(secrets.token_hex(32),)], "value string").coalesce(1).write.text(folder)
    return spark.read.text(folder).first()[0]


def generalised_holders(holders: DataFrame, least: int = LEAST_ALIKE) -> DataFrame:
    """``cc_num``, ``gender``, ``birth_decade`` and ``area``, told only where at least ``least`` cards agree in all three.

    The area starts as the zip code.  Cards that too few others resemble try
    again among themselves with a wider one: three digits of it, the state, none.
    """
    decade = (F.floor(F.year(real_date("dob")) / 10) * 10).cast("int")
    left = holders.dropDuplicates(["cc_num"]).select("cc_num", "gender", decade.alias("birth_decade"), "zip", "state")
    found = []
    for area in (F.col("zip"), F.substring("zip", 1, 3), F.col("state"), F.lit(None).cast("string")):
        left = cut_lineage(left.withColumn("area", area))
        told = ["gender", "birth_decade", "area"]
        common = left.groupBy(*told).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= least).select(*[F.col(c).alias(f"_{c}") for c in told])
        same = F.col("gender").eqNullSafe(F.col("_gender")) & F.col("birth_decade").eqNullSafe(F.col("_birth_decade")) & F.col("area").eqNullSafe(F.col("_area"))
        common = cut_lineage(common)
        found.append(left.join(common, same, "left_semi").select("cc_num", *told))
        left = left.join(common, same, "left_anti")
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out


def share_safe_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history without names, numbers and addresses, saved as a table that analysts may use."""
    columns = ["trans_num", "cc_num", "trans_date", "trans_time", "category", "merchant", "amt", "is_fraud"]
    rows = typed_history(spark, data_dir, columns).dropDuplicates(["trans_num"])
    rows = rows.join(generalised_holders(read_table(spark, data_dir, "card_holders")), "cc_num", "left")
    # The key goes before and after the number, so that tokens can't be extended or guessed without it.
    key = F.lit(shared_secret(spark))
    token = F.sha2(F.concat(key, F.sha2(F.concat(key, F.col("cc_num")), 256)), 256)
    return overwrite_table(rows.select("trans_num", token.alias("card_token"), "gender", "birth_decade", "area", *columns[2:]), "shared_history", spark)
