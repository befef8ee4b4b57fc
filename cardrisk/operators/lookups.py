"""Historical risk lookups: fraud rate and volume per category, merchant and state.

Rates are the mean of non-null labels; counts include every row with the key.
Keys are compared as exact text, and a key that is unseen or null gets nulls
(no smoothing).  Lookups are learned on one frame (usually the train split)
and applied to any other.

The lookup tables are aggregates, so their size follows the number of
distinct keys, not rows.  They are saved before they are joined: Spark then
knows their size when it plans, and broadcasts them while they are small
instead of shuffling every row on a few busy keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cardrisk.session import fresh_dir

# Lookup name -> (key column, rate column, count column or None).
LOOKUPS = {
    "category": ("category", "category_fraud_rate", "category_txn_count"),
    "merchant": ("merchant", "merchant_fraud_rate", "merchant_txn_count"),
    "state": ("state", "state_fraud_rate", None),
}


def lookup_table(df: DataFrame, name: str, label: str = "is_fraud") -> DataFrame:
    """One lookup: key text, fraud rate and row count; null keys left out."""
    key, rate, count = LOOKUPS[name]
    out = df.filter(F.col(key).isNotNull()).groupBy(key).agg(
        F.avg(F.col(label).cast("double")).alias(rate),
        F.count(F.lit(1)).alias("_count"),
    )
    if count:
        return out.withColumnRenamed("_count", count)
    return out.drop("_count")


def risk_rate_tables(df: DataFrame, label: str = "is_fraud") -> DataFrame:
    """All three lookups in long form: lookup, key_value, fraud_rate, txn_count."""
    parts = []
    for name, (key, rate, count) in LOOKUPS.items():
        agg = df.filter(F.col(key).isNotNull()).groupBy(key).agg(
            F.avg(F.col(label).cast("double")).alias("fraud_rate"),
            F.count(F.lit(1)).alias("txn_count"),
        )
        parts.append(agg.select(
            F.lit(name).alias("lookup"),
            F.col(key).alias("key_value"),
            "fraud_rate",
            F.col("txn_count") if count else F.lit(None).cast("long").alias("txn_count"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fit_lookups(train: DataFrame, label: str = "is_fraud") -> dict[str, DataFrame]:
    """Learn the three lookup tables from ``train``."""
    return {name: lookup_table(train, name, label) for name in LOOKUPS}


def save_lookups(lookups: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The lookups written to the shared folder and read back."""
    out = {}
    for name, table in lookups.items():
        path = fresh_dir(table.sparkSession, f"lookup-{name}")
        table.write.parquet(path)
        out[name] = table.sparkSession.read.parquet(path)
    return out


def attach_lookups(df: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Left-join the learned lookups onto every row by exact key text."""
    out = df
    for name, table in lookups.items():
        key = LOOKUPS[name][0]
        out = out.join(table, on=key, how="left")
    return out


def lookups_from_long(long_form: DataFrame) -> dict[str, DataFrame]:
    """Rebuild the three lookup tables from the long form saved with a model."""
    out = {}
    for name, (key, rate, count) in LOOKUPS.items():
        part = long_form.filter(F.col("lookup") == name)
        cols = [F.col("key_value").alias(key), F.col("fraud_rate").alias(rate)]
        if count:
            cols.append(F.col("txn_count").alias(count))
        out[name] = part.select(*cols)
    return out


def lookups_to_long(lookups: dict[str, DataFrame]) -> DataFrame:
    """The learned lookups in the long form of :func:`risk_rate_tables`."""
    parts = []
    for name, (key, rate, count) in LOOKUPS.items():
        table = lookups[name]
        parts.append(table.select(
            F.lit(name).alias("lookup"), F.col(key).alias("key_value"), F.col(rate).alias("fraud_rate"),
            F.col(count).cast("long").alias("txn_count") if count else F.lit(None).cast("long").alias("txn_count"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
