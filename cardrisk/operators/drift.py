"""How far the distribution of a value moved between two sets of rows.

The shift is the largest gap between the two cumulative shares, over all values.
It only has to be looked for at the values of the newer set, at each of them and
just below it.  Values are counted first, so rows with equal values travel once,
and running counts are formed within ranges of values and then offset by the
counts of lower ranges: no task sorts a whole column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from cardrisk.session import cut_lineage

#: Ranges that the distinct values of a feature are dealt over.
RANGES = 1000


def long_form(df: DataFrame, features: list[str], *keep: str) -> DataFrame:
    """``keep``, ``feature`` and its non-null ``value`` as a double; NaN counts as null."""
    cells = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features]))
    out = df.select(*keep, cells.alias("_c")).select(*keep, "_c.feature", "_c.value")
    return out.where(F.col("value").isNotNull() & ~F.isnan("value"))


def _running(counts: DataFrame, group: list[str], n: str, out: str) -> DataFrame:
    """Add the sum of ``n`` over all lower values of the group."""
    ranges = counts.groupBy(*group, "range").agg(F.sum(n).alias("_in_range"))
    lower = Window.partitionBy(*group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(*group, "range", F.coalesce(F.sum("_in_range").over(lower), F.lit(0)).alias("_lower"))
    before = Window.partitionBy(*group, "range").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    inside = counts.withColumn(out, F.coalesce(F.sum(n).over(before), F.lit(0)))
    return inside.join(ranges, [*group, "range"]).withColumn(out, F.col(out) + F.col("_lower")).drop("_lower")


def distribution_shift(reference: DataFrame, live: DataFrame, features: list[str], period: str, ranges: int = RANGES) -> DataFrame:
    """One row per period of ``live`` and feature: counts, means and the shift from ``reference``.

    Counts are of non-null values.  Means and shift are null where a side they
    need has no values; a period whose rows have no values at all keeps its rows.
    """
    old = long_form(reference, features).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n_old"))
    new = long_form(live, features, period).groupBy("feature", "value", period).agg(F.count(F.lit(1)).alias("n_new"))
    new = new.groupBy("feature", "value").agg(F.collect_list(F.struct(period, "n_new")).alias("periods"))
    both = cut_lineage(old.join(new, ["feature", "value"], "full").fillna(0, ["n_old"]))

    shares = [i / ranges for i in range(1, ranges)]
    borders = both.groupBy("feature").agg(F.percentile_approx("value", shares, 100 * ranges).alias("_borders"))
    place: Column = F.size(F.filter("_borders", lambda b: b < F.col("value")))
    placed = both.join(F.broadcast(borders), "feature").withColumn("range", place).drop("_borders")
    placed = _running(placed, ["feature"], "n_old", "old_below")
    weekly = placed.select("feature", "value", "range", "n_old", "old_below", F.inline("periods"))
    weekly = _running(weekly, ["feature", period], "n_new", "new_below")

    old_sums = both.groupBy("feature").agg(F.sum("n_old").alias("n_train"), F.sum(F.col("value") * F.col("n_old")).alias("old_sum"))
    new_sums = both.select("feature", "value", F.inline("periods")).groupBy("feature", period)
    new_sums = new_sums.agg(F.sum("n_new").alias("n_live"), F.sum(F.col("value") * F.col("n_new")).alias("new_sum"))
    sums = new_sums.join(F.broadcast(old_sums), "feature")
    gap = lambda a, b: F.abs(F.try_divide(a, F.col("n_train")) - b / F.col("n_live"))
    at = gap(F.col("old_below") + F.col("n_old"), F.col("new_below") + F.col("n_new"))
    below = gap(F.col("old_below"), F.col("new_below"))
    shifts = weekly.join(F.broadcast(sums), ["feature", period]).groupBy("feature", period).agg(F.max(F.greatest(at, below)).alias("shift"))

    every = live.select(period).distinct().select(period, F.explode(F.array(*map(F.lit, features))).alias("feature"))
    out = every.join(new_sums, ["feature", period], "left").join(old_sums, "feature", "left").join(shifts, ["feature", period], "left")
    return out.select(
        period, "feature", F.coalesce("n_train", F.lit(0)).cast("long").alias("n_train"), F.coalesce("n_live", F.lit(0)).cast("long").alias("n_live"),
        F.try_divide("old_sum", "n_train").alias("train_mean"), F.try_divide("new_sum", "n_live").alias("live_mean"), "shift",
    )
