"""Merchants whose customers suffer fraud soon after their visit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from cardrisk.session import cut_lineage

DAY = 86400


def next_fraud(df: DataFrame) -> DataFrame:
    """Add ``next_fraud``: the time of the card's first fraud after each row, however late.

    A later fraud of the same day is found within the card's day, any other one
    on a table of one row per card and day.  So a very busy card is spread over
    its days, and no row is joined with the card's other rows.
    """
    fraud = F.when(F.col("is_fraud") == 1, F.col("unix_time"))
    rows = df.withColumn("_day", F.floor(F.col("unix_time") / DAY))
    later_days = Window.partitionBy("cc_num").orderBy("_day").rowsBetween(1, Window.unboundedFollowing)
    days = rows.groupBy("cc_num", "_day").agg(F.min(fraud).alias("_first")).withColumn("_next_day", F.min("_first").over(later_days)).drop("_first")
    later = Window.partitionBy("cc_num", "_day").orderBy(-F.col("unix_time")).rangeBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("_same_day", F.min(fraud).over(later)).join(days, ["cc_num", "_day"]).withColumn(
        "next_fraud", F.coalesce("_same_day", "_next_day")).drop("_day", "_same_day", "_next_day")


def purchase_points(typed: DataFrame, within: int = 30 * DAY) -> DataFrame:
    """Per merchant with a visit: cards, cards with fraud within ``within`` seconds of a visit, their rate and its lift.

    A visit is a row labelled 0 with a merchant and a time.  Rows without a card
    are left out.  The lift compares with the rate over all merchants taken as
    one, and is null where that is 0.
    """
    rows = typed.where("cc_num is not null and unix_time is not null and is_fraud is not null").select("cc_num", "merchant", "unix_time", "is_fraud")
    visits = next_fraud(rows).where("is_fraud = 0 and merchant is not null")
    hit = F.coalesce(F.col("next_fraud") <= F.col("unix_time") + within, F.lit(False)).cast("int")
    pairs = cut_lineage(visits.groupBy("merchant", "cc_num").agg(F.max(hit).alias("hit")))
    cards, hits = pairs.groupBy("cc_num").agg(F.max("hit").alias("hit")).agg(F.count(F.lit(1)), F.sum("hit")).first()
    out = pairs.groupBy("merchant").agg(F.count(F.lit(1)).alias("cards"), F.sum("hit").cast("long").alias("hit_cards"))
    out = out.withColumn("hit_rate", F.col("hit_cards") / F.col("cards"))
    return out.withColumn("lift", F.col("hit_rate") / F.lit(hits / cards) if hits else F.lit(None).cast("double"))
