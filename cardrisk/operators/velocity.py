"""Per-card trailing-window velocity features.

For every transaction, over the same card's rows:

* ``txn_count_1h`` / ``txn_count_24h``: rows with ``unix_time`` in
  ``[t - 3600, t]`` / ``[t - 86400, t]`` (closed, same-second rows included);
* ``spend_24h``: exact sum of amounts in the 24 h frame, ``avg_amt_24h`` that
  sum over the non-null amounts;
* ``unique_merchants_24h``: distinct non-null merchants in the 24 h frame;
* ``time_since_last_txn``: seconds since the card's previous row in
  ``(unix_time, trans_num)`` order, with no horizon.

Scale: partitioning a window by card alone would put a very busy card (a
fleet card can hold a large share of all rows) into one task.  Rows are
instead partitioned by ``(card, week bucket)``; the rows of a bucket's last day
are also copied, with only the columns the frames need, into the next bucket as
read-only context, so every frame is complete inside its partition.  Rows without
a card may be many and share nothing, so their buckets are single days.
The previous row for ``time_since_last_txn`` may lie further back than one
bucket; for a bucket's first row it comes from the last time of the card's
previous non-empty bucket, found on a small per-(card, bucket) aggregate.

Inside a partition no frame is re-aggregated row by row.  Spark recomputes a
bounded range frame for every row, which is quadratic in a busy card's rows
per day, while a frame that starts at the partition's first row grows
incrementally.  Times are whole seconds, so every trailing frame
``[t - w, t]`` is a running total up to ``t`` minus one up to ``t - w - 1``:
exact for counts and for decimal money.  Distinct merchants use coverage
runs.  Each merchant occurrence at ``s`` covers ``[s, s + w]``.  Occurrences
of one merchant no more than ``w`` apart join into one run, which covers
``[first, last + w]``.  The distinct merchants at ``t`` are the runs started
by ``t`` less the runs whose last occurrence is at or before ``t - w - 1``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from cardrisk.schema import VELOCITY_COLUMNS

HOUR = 3600
DAY = 86400


def card_velocity(
    df: DataFrame,
    card: str = "cc_num",
    time: str = "unix_time",
    amount: str = "amt",
    merchant: str = "merchant",
    tiebreak: str = "trans_num",
    short_window: int = HOUR,
    long_window: int = DAY,
    bucket_seconds: int = 7 * DAY,
) -> DataFrame:
    """Add the six velocity columns to typed rows; every input row is kept.

    Rows with a null time get null features and sit in no other row's frame.
    ``bucket_seconds`` must be at least ``long_window``.
    """
    if bucket_seconds < long_window:
        raise ValueError("bucket_seconds must cover the longest frame")
    width = F.when(F.col(card).isNull(), F.lit(long_window)).otherwise(F.lit(bucket_seconds))
    bucket = F.floor(F.col(time) / width).cast("long")

    timed = df.filter(F.col(time).isNotNull()).withColumn("_bucket", bucket).withColumn("_own", F.lit(True))
    # Context copies: only rows that can fall inside a frame of the next bucket.
    context = (
        timed.filter(F.col(time) >= (F.col("_bucket") + 1) * width - long_window)
        .select(
            F.col(card), F.col(time), F.col(tiebreak), F.col(amount), F.col(merchant),
            (F.col("_bucket") + 1).alias("_bucket"), F.lit(False).alias("_own"),
        )
    )
    both = timed.unionByName(context, allowMissingColumns=True)

    key = [card, "_bucket"]
    # One shuffle serves every window below: each is partitioned by the key.
    both = both.repartition(*[F.col(c) for c in key])
    in_order = Window.partitionBy(*key).orderBy(time, tiebreak)
    by_time = Window.partitionBy(*key).orderBy(time)
    upto_now = by_time.rangeBetween(Window.unboundedPreceding, 0)

    def before(width: int) -> Window:
        return by_time.rangeBetween(Window.unboundedPreceding, -(width + 1))

    def trailing(total, width: int) -> Column:
        return total.over(upto_now) - F.coalesce(total.over(before(width)), F.lit(0))

    # Wide enough for any sum of real amounts; numbers beyond it count as missing instead of failing the job.
    cents = F.col(amount).try_cast("decimal(28,2)")
    has_amount = cents.isNotNull().cast("long")
    # Neighbours in this order are of one merchant or of two; a partition per merchant would cost another sort.
    by_merchant = Window.partitionBy(*key).orderBy(merchant, time, tiebreak)
    same = lambda neighbour: neighbour(merchant).over(by_merchant) == F.col(merchant)
    known = F.col(merchant).isNotNull()
    runs = both.withColumns({
        "_run_start": (known & ~F.coalesce(same(F.lag) & (F.lag(time).over(by_merchant) >= F.col(time) - long_window),
                                           F.lit(False))).cast("long"),
        "_run_last": (known & ~F.coalesce(same(F.lead) & (F.lead(time).over(by_merchant) <= F.col(time) + long_window),
                                          F.lit(False))).cast("long"),
    })
    n_amt = trailing(F.sum(has_amount), long_window)
    # The order of this window serves the ones after it too.
    featured = runs.withColumn("_prev_time", F.lag(time).over(in_order)).withColumns({
        "txn_count_1h": trailing(F.count(F.lit(1)), short_window),
        "txn_count_24h": trailing(F.count(F.lit(1)), long_window),
        "_n_amt": n_amt,
        "_spend": F.when(n_amt > 0, trailing(F.sum(cents), long_window)),
        "unique_merchants_24h": (F.sum("_run_start").over(upto_now)
                                 - F.coalesce(F.sum("_run_last").over(before(long_window)), F.lit(0))).cast("int"),
    }).filter(F.col("_own"))

    # Last time of each (card, bucket), and of the card's previous non-empty bucket.
    last_in_bucket = (
        timed.groupBy(card, "_bucket").agg(F.max(time).alias("_last"))
        .withColumn("_prev_bucket_last", F.lag("_last").over(Window.partitionBy(card).orderBy("_bucket")))
        .select(card, "_bucket", "_prev_bucket_last")
    )
    featured = featured.join(last_in_bucket, on=key, how="left")

    spend = F.col("_spend").cast("double")
    featured = featured.withColumns({
        "spend_24h": spend,
        "avg_amt_24h": F.when(F.col("_n_amt") > 0, spend / F.col("_n_amt")),
        "time_since_last_txn": (F.col(time) - F.coalesce("_prev_time", "_prev_bucket_last")).cast("long"),
    })

    original = df.columns
    untimed = df.filter(F.col(time).isNull()).withColumns({
        "txn_count_1h": F.lit(None).cast("long"),
        "txn_count_24h": F.lit(None).cast("long"),
        "avg_amt_24h": F.lit(None).cast("double"),
        "spend_24h": F.lit(None).cast("double"),
        "unique_merchants_24h": F.lit(None).cast("int"),
        "time_since_last_txn": F.lit(None).cast("long"),
    })
    out_cols = original + VELOCITY_COLUMNS
    return featured.select(*out_cols).unionByName(untimed.select(*out_cols))
