"""Row-preserving record operations: label removal, de-duplication,
fraud-day exclusion and customer enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cardrisk import schema as S
from cardrisk.session import cut_lineage, send_if_few


def strip_label(df: DataFrame, label: str = "is_fraud") -> DataFrame:
    """Drop the label so rows look like live traffic; a no-op when it is absent."""
    return df.drop(label) if label in df.columns else df


def deduplicate(df: DataFrame, key: str = "trans_num") -> DataFrame:
    """One row per distinct non-null key; rows with a null key pass through.

    Rows sharing a key are copies, so any one may stand for them.  The
    aggregation keeps one row per key on the map side before shuffling.
    """
    keyed = df.filter(F.col(key).isNotNull()).dropDuplicates([key])
    return keyed.unionByName(df.filter(F.col(key).isNull()))


def exclude_fraud_days(raw: DataFrame, label_typed: str = "_label") -> DataFrame:
    """Keep every fraud row and drop legitimate rows on a card's fraud days.

    A fraud day is a non-null ``(cc_num, trans_date)`` pair with a row
    labelled 1.  The fraud-day set is saved first: while it is small, the
    anti join sends it to all executors and moves no transaction.
    """
    from cardrisk.functions.parse import parse_int

    typed = raw.withColumn(label_typed, parse_int(F.col("is_fraud")))
    fraud = typed.filter(F.col(label_typed) == 1)
    days = (
        fraud.filter(F.col("cc_num").isNotNull() & F.col("trans_date").isNotNull())
        .select("cc_num", "trans_date").distinct()
    )
    days = send_if_few(cut_lineage(days), 500_000)
    others = typed.filter((F.col(label_typed) != 1) | F.col(label_typed).isNull())
    kept = others.join(days, on=["cc_num", "trans_date"], how="left_anti")
    return fraud.select(*raw.columns).unionByName(kept.select(*raw.columns))


def enrich_with_customer(txns: DataFrame, customers: DataFrame) -> DataFrame:
    """Full 26-column rows from transaction columns and the card-holder record.

    An inner equi-join on the card number text; adaptive execution splits a
    very busy card's partition when the customer side is too large to
    broadcast.
    """
    t = txns.select("cc_num", *S.TRANSACTION_COLUMNS)
    c = customers.select(*S.CUSTOMER_COLUMNS).dropDuplicates(["cc_num"])
    joined = t.join(c, on="cc_num", how="inner")
    return joined.select(*S.RAW_COLUMNS)
