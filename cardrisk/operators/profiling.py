"""Profiles of the transaction data: sizes, label balance, category risk,
missing values, amount distributions and when fraud happens.

Every profile is one aggregation (partial aggregation on the map side, then a
shuffle of the small per-group state).  Shares and running shares are
computed on the aggregated rows, never on transaction rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F, types as T


def table_summary(df: DataFrame) -> DataFrame:
    """Row count (repeats included) and column count."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns")
    )


def label_distribution(df: DataFrame, label: str = "is_fraud") -> DataFrame:
    """Rows per label value (null its own group) and their percentage, half up to 2 places."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    # 100*n/total rounded half up to 2 places, in exact integer arithmetic.
    hundredths = (F.lit(20000) * F.col("n") + total).cast("long") / (F.lit(2) * total).cast("long")
    pct = F.floor(hundredths) / F.lit(100.0)
    return counts.select(label, "n", pct.alias("pct"))


def imbalance_ratio(df: DataFrame, label: str = "is_fraud") -> DataFrame:
    """Legitimate rows over fraud rows, unrounded; null when there is no fraud."""
    out = df.agg(
        F.count_if(F.col(label) == 0).alias("legit"),
        F.count_if(F.col(label) == 1).alias("fraud"),
    )
    return out.withColumn("ratio", F.try_divide(F.col("legit").cast("double"), F.col("fraud").cast("double")))


def category_stats(df: DataFrame, label: str = "is_fraud") -> DataFrame:
    """Rows and mean label per exact category text (null its own group)."""
    return df.groupBy("category").agg(
        F.count(F.lit(1)).alias("total_txn"),
        F.avg(F.col(label).cast("double")).alias("fraud_rate"),
    )


def top_categories(stats: DataFrame, k: int = 10) -> DataFrame:
    """The k categories with the highest fraud rate (nulls last, ties by name)."""
    ranked = stats.filter(F.col("category").isNotNull()).orderBy(
        F.col("fraud_rate").desc_nulls_last(), F.col("category").asc()
    ).limit(k)
    w = Window.orderBy(F.col("fraud_rate").desc_nulls_last(), F.col("category").asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "category", "total_txn", "fraud_rate")


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values per column (NaN counts for floating columns); only columns with some."""
    exprs = []
    for field in df.schema.fields:
        c = F.col(field.name)
        missing = c.isNull()
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(c)
        exprs.append(F.count_if(missing).alias(field.name))
    wide = df.agg(*exprs)
    long = wide.unpivot([], [f.name for f in df.schema.fields], "column_name", "n")
    return long.filter(F.col("n") > 0)


def amount_histogram(df: DataFrame, bins: int = 50, amount: str = "amt", label: str = "is_fraud") -> DataFrame:
    """Equal-width amount bins per label, each over that label's own range.

    The maximum falls in the last bin; when a label has one distinct amount,
    every row is in bin 1.
    """
    rows = df.filter(F.col(amount).isNotNull() & F.col(label).isNotNull()).select(label, amount)
    ranges = rows.groupBy(label).agg(F.min(amount).alias("_lo"), F.max(amount).alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(bins)
    raw_bin = F.floor((F.col(amount) - F.col("_lo")) / width).cast("int") + 1
    binned = rows.join(ranges, on=label, how="inner").withColumn(
        "bin",
        F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(F.least(raw_bin, F.lit(bins))),
    )
    counted = binned.groupBy(label, "bin", "_lo", "_hi").agg(F.count(F.lit(1)).alias("n"))
    w = (F.col("_hi") - F.col("_lo")) / F.lit(bins)
    return counted.select(
        label, F.col("bin").cast("int").alias("bin"),
        (F.col("_lo") + (F.col("bin") - 1) * w).alias("bin_lo"),
        (F.col("_lo") + F.col("bin") * w).alias("bin_hi"),
        "n",
    )


def amount_quantiles(df: DataFrame, accuracy: int = 10000, amount: str = "amt",
                     by: tuple[str, ...] = ("category", "is_fraud")) -> DataFrame:
    """Approximate amount quartiles and 99th percentile per group.

    ``percentile_approx`` keeps a mergeable sketch per group, so the rank
    error is at most ``1/accuracy`` of the group size with bounded memory.
    """
    qs = [0.25, 0.5, 0.75, 0.99]
    rows = df.filter(F.col(amount).isNotNull())
    out = rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(amount, qs, accuracy).alias("_q"),
    )
    return out.select(*by, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(["p25", "p50", "p75", "p99"])])


def fraud_rate_by_hour_weekday(df: DataFrame, label: str = "is_fraud") -> DataFrame:
    """Volume, frauds and fraud rate by local weekday and hour."""
    return df.filter(F.col("timestamp").isNotNull()).groupBy("day_of_week", "hour").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(label) == 1).alias("frauds"),
        F.avg(F.col(label).cast("double")).alias("fraud_rate"),
    )


def split_summary(df: DataFrame, label: str = "is_fraud") -> DataFrame:
    """Rows, frauds and fraud percentage per split."""
    out = df.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(label) == 1).alias("frauds"),
    )
    return out.withColumn("fraud_pct", F.lit(100.0) * F.col("frauds") / F.col("rows"))


def amount_profile(df: DataFrame, by: str = "category", amount: str = "amt") -> DataFrame:
    """Amount mean, sample spread and gamma shape and scale by moments."""
    out = df.filter(F.col(amount).isNotNull()).groupBy(by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(amount).alias("mean"),
        F.stddev_samp(amount).alias("stdev"),
    )
    out = out.withColumn("stdev", F.when(F.col("n") >= 2, F.col("stdev")))
    ok = F.col("stdev").isNotNull() & (F.col("stdev") != 0) & (F.col("mean") != 0)
    var = F.col("stdev") * F.col("stdev")
    return out.withColumns({
        "shape": F.when(ok, F.col("mean") * F.col("mean") / var),
        "scale": F.when(ok, var / F.col("mean")),
    })


def share_profile(df: DataFrame, segment: str, dims: dict[str, "F.Column"]) -> DataFrame:
    """Share and running share of rows per segment, dimension and value.

    ``dims`` maps a dimension name to a text column; null values are left
    out.  Running shares follow the value's text order within a segment and
    dimension, and run over the small aggregated table.
    """
    parts = []
    for name, value in dims.items():
        parts.append(
            df.select(F.col(segment).alias("segment"), F.lit(name).alias("dimension"), value.alias("value"))
            .filter(F.col("segment").isNotNull() & F.col("value").isNotNull())
        )
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    counts = stacked.groupBy("segment", "dimension", "value").agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy("segment", "dimension")
    running = group.orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("n").over(group)
    return counts.select(
        "segment", "dimension", "value", "n",
        (F.col("n") / total).alias("share"),
        (F.sum("n").over(running) / total).alias("cum_share"),
    )


def date_partition_counts(df: DataFrame, date_col: str = "trans_date") -> DataFrame:
    """Rows, labelled frauds (label text exactly ``1``) and distinct cards per date text."""
    return df.groupBy(date_col).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("is_fraud") == F.lit("1")).alias("frauds"),
        F.countDistinct("cc_num").alias("cards"),
    )
