"""What blocking a card after its first alert would have saved and cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cardrisk.session import cut_lineage


def block_savings(replayed: DataFrame) -> DataFrame:
    """Per card with an alert or a fraud: its first alert, frauds prevented and legitimate spending refused.

    ``replayed`` has ``cc_num``, ``trans_num``, ``position`` (the order of the
    replay), ``amt``, ``is_fraud`` and ``alert``.  The first alert still goes
    through; everything after it is refused.  Null amounts count 0.  Both steps
    are sums and minima, so a busy card's rows are added up in many tasks.
    """
    rows = cut_lineage(replayed)
    first = rows.where("alert").groupBy("cc_num").agg(F.min(F.struct("position", "trans_num")).alias("_first"))
    first = cut_lineage(first).withColumnRenamed("cc_num", "_card")
    both = rows.join(first, F.col("cc_num").eqNullSafe(F.col("_card")), "left")
    refused = F.coalesce(F.col("position") > F.col("_first.position"), F.lit(False))
    amount, fraud, legitimate = F.coalesce("amt", F.lit(0.0)), F.col("is_fraud") == 1, F.col("is_fraud") == 0
    total = lambda condition: F.sum(F.when(condition, amount).otherwise(0.0))
    out = both.groupBy("cc_num").agg(
        F.max("_first.trans_num").alias("first_alert"), total(fraud).alias("fraud_amt"), total(fraud & refused).alias("fraud_amt_saved"),
        total(legitimate & refused).alias("legit_amt_refused"), F.count_if(legitimate & refused).alias("legit_txns_refused"), F.count_if(fraud).alias("_frauds"),
    )
    return out.where("first_alert is not null or _frauds > 0").drop("_frauds")
