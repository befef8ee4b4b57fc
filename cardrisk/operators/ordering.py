"""Global row numbering without a single-task window, and the time splits.

``row_number()`` over a window with no partition runs in one task.  Instead
rows are numbered by buckets: a coarse, order-preserving bucket whose count
stays small (for time order, the hour), and, in buckets with very many rows only,
a fine key (the second plus a prefix of the tie-break id) that splits even a very
busy second.  The rows of each bucket and key are counted, and running sums give
its offset.  These offsets are few, so they are sent to the rows, which then need
one shuffle and one sort, where the final ``row_number`` runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from cardrisk.session import cut_lineage

TRAIN, VALIDATION, TEST = "train", "validation", "test"
#: Rows of a coarse bucket that are put in order together; fuller buckets are split by their fine keys.
MOST_TOGETHER = 1 << 18


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = term if cond is None else cond & term
    joined = left.join(renamed, on=cond, how="inner")
    return joined.drop(*[f"_r_{k}" for k in keys])


def number_rows(
    df: DataFrame,
    order: Sequence[str],
    coarse: Column,
    fine: Sequence[Column],
    name: str = "row_index",
    with_total: str | None = None,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Number rows 1..n in ascending ``order`` (nulls first) across the cluster.

    ``coarse`` and each ``fine`` expression must be non-decreasing in
    ``order``; ``coarse`` should take few distinct values because their
    offsets come from one small window.  When ``with_total`` is given the
    total row count is added under that name.  ``counted`` has the same rows as
    ``df``, with the columns of the keys at least, and is counted in its place;
    it saves time where ``df`` takes long to compute.
    """
    counted = df if counted is None else counted
    coarse_counts = cut_lineage(counted.groupBy(coarse.alias("_c")).agg(F.count(F.lit(1)).alias("_cn")))
    full = [r["_c"] for r in coarse_counts.filter(F.col("_cn") > MOST_TOGETHER).select("_c").collect()]
    fine_names = [f"_f{i}" for i in range(len(fine))] if full else []
    is_full = F.col("_c").isin([c for c in full if c is not None]) | (F.col("_c").isNull() & F.lit(None in full))
    with_keys = lambda rows: rows.withColumn("_c", coarse).withColumns({name: F.when(is_full, key) for name, key in zip(fine_names, fine)})

    fine_counts = coarse_counts.withColumnRenamed("_cn", "_fn")
    if full:
        fine_counts = with_keys(counted).groupBy("_c", *fine_names).agg(F.count(F.lit(1)).alias("_fn"))
    everything = Window.orderBy(F.col("_c").asc_nulls_first())
    coarse_offsets = coarse_counts.withColumn(
        "_c_off", F.coalesce(F.sum("_cn").over(everything.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    if with_total:
        coarse_offsets = coarse_offsets.withColumn(with_total, F.sum("_cn").over(Window.partitionBy()))
    within = Window.partitionBy("_c").orderBy(*[F.col(c).asc_nulls_first() for c in ["_c", *fine_names]])
    fine_offsets = fine_counts.withColumn(
        "_f_off", F.coalesce(F.sum("_fn").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    offsets = _null_safe_join(fine_offsets, coarse_offsets.drop("_cn"), ["_c"])
    # As one value the keys are never null, so rows are shuffled once for both the join and the window.
    key = F.struct("_c", *fine_names).alias("_key")
    offsets = cut_lineage(offsets.select(key, (F.col("_c_off") + F.col("_f_off")).alias("_off"), *([with_total] if with_total else [])))

    numbered = with_keys(df).select(*df.columns, key).join(offsets, "_key")
    in_key = Window.partitionBy("_key").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    numbered = numbered.withColumn(name, (F.col("_off") + F.row_number().over(in_key)).cast("long"))
    return numbered.drop("_key", "_off")


def number_by_time(df: DataFrame, time: str = "unix_time", tiebreak: str = "trans_num",
                   name: str = "row_index", with_total: str | None = None, counted: DataFrame | None = None) -> DataFrame:
    """Number rows by ``(time, tiebreak)``, both ascending with nulls first.

    All rows without a time share one bucket, so a longer prefix splits them.
    """
    return number_rows(
        df,
        order=[time, tiebreak],
        coarse=F.floor(F.col(time) / 3600),
        fine=[F.col(time), F.when(F.col(time).isNull(), F.substring(tiebreak, 1, 12)).otherwise(F.substring(tiebreak, 1, 3))],
        name=name,
        with_total=with_total,
        counted=counted,
    )


def split_bounds(n: Column, train: float = 0.70, validation: float = 0.85) -> tuple[Column, Column]:
    """Last row index of train and of validation; products in double precision."""
    a = F.floor(n.cast("double") * F.lit(train)).cast("long")
    b = F.floor(n.cast("double") * F.lit(validation)).cast("long")
    return a, b


def split_first(rows: DataFrame, n: int, position: str = "row_index", train: float = 0.70, validation: float = 0.85) -> DataFrame:
    """The first ``n`` of rows numbered in time order, with the ``split`` that they have among themselves."""
    at = F.col(position)
    split = F.when(at <= int(n * train), TRAIN).when(at <= int(n * validation), VALIDATION).otherwise(TEST)
    return rows.filter(at <= n).withColumn("split", split)


def time_split(df: DataFrame, train: float = 0.70, validation: float = 0.85,
               time: str = "unix_time", tiebreak: str = "trans_num", counted: DataFrame | None = None) -> DataFrame:
    """Add ``row_index`` and ``split`` (train / validation / test) by position in time; ``counted`` as in :func:`number_rows`."""
    numbered = number_by_time(df, time, tiebreak, with_total="_total", counted=counted)
    a, b = split_bounds(F.col("_total"), train, validation)
    split = (
        F.when(F.col("row_index") <= a, F.lit(TRAIN))
        .when(F.col("row_index") <= b, F.lit(VALIDATION))
        .otherwise(F.lit(TEST))
    )
    return numbered.withColumn("split", split).drop("_total")


def label_splits(df: DataFrame, train: float = 0.70, validation: float = 0.85,
                 time: str = "unix_time", tiebreak: str = "trans_num", counted: DataFrame | None = None) -> DataFrame:
    """Add the ``split`` of :func:`time_split` without numbering and shuffling all rows.

    Counts per hour show in which hours train and validation end.  Only the rows
    of these hours are put in order; any other row is compared with the two last
    rows found there.  ``counted`` as in :func:`number_rows`.
    """
    known = df if counted is None else counted
    hour = F.floor(F.col(time) / 3600)
    counts = known.groupBy(hour.alias("hour")).count().orderBy(F.col("hour").asc_nulls_first()).collect()
    total = sum(c["count"] for c in counts)
    ends = [int(total * float(share)) for share in (train, validation)]
    place, at, found = F.struct(F.col(time).alias("t"), F.col(tiebreak).alias("i")), [], []
    for end in ends:
        before = 0
        for c in counts:
            if before + c["count"] >= end:
                break
            before += c["count"]
        found.append((before, hour.eqNullSafe(F.lit(c["hour"])) if end else F.lit(False)))
    if any(ends):
        rows_near = cut_lineage(known.filter(found[0][1] | found[1][1]).select(time, tiebreak))
    for end, (before, in_hour) in zip(ends, found):
        if not end:
            at.append(None)
            continue
        near = rows_near.filter(in_hour)
        last = number_by_time(near, time, tiebreak).filter(F.col("row_index") == end - before).first()
        key = F.struct(F.lit(last[time]).cast(df.schema[time].dataType).alias("t"), F.lit(last[tiebreak]).cast("string").alias("i"))
        lower, same = near.agg(F.count_if(place < key), F.count_if(place == key)).first()
        at.append((key, before + lower, before + lower + same > end))

    def split(reached) -> Column:
        in_train, in_validation = (F.lit(False) if cut is None else reached(end, cut) for end, cut in zip(ends, at))
        return F.when(in_train, F.lit(TRAIN)).when(in_validation, F.lit(VALIDATION)).otherwise(F.lit(TEST))

    if counted is not None and any(cut[2] for cut in at if cut):
        df = cut_lineage(df)
    labelled = df.withColumn("split", split(lambda _, cut: place <= cut[0]))
    for key, lower, divided in filter(None, at):
        if divided:
            # A split ends between copies of one row, so these are counted.
            copies = df.filter(place == key).withColumn("_at", F.lit(lower) + F.row_number().over(Window.partitionBy(time, tiebreak).orderBy(tiebreak)))
            copies = copies.withColumn("split", split(lambda end, _: F.col("_at") <= end)).drop("_at")
            labelled = labelled.filter(place != key).unionByName(copies)
    return labelled


def time_series_folds(counted: DataFrame, k: int = 3, count_col: str = "n") -> DataFrame:
    """Expanding-window folds from a one-row frame holding the row count.

    With ``t = n div (k+1)``, fold ``i`` validates on 0-based positions
    ``[n-(k-i)t, n-(k-i-1)t)`` and trains on every earlier row; leftover rows
    fall at the start, in training only.  No fold exists when ``t = 0``.
    """
    t = F.floor(F.col(count_col) / (k + 1)).cast("long")
    folds = counted.select(F.col(count_col).alias("_n"), t.alias("_t")).filter(F.col("_t") > 0)
    folds = folds.select("_n", "_t", F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("fold"))
    start = F.col("_n") - (F.lit(k) - F.col("fold")) * F.col("_t")
    return folds.select(
        F.col("fold").cast("int").alias("fold"),
        start.cast("long").alias("train_rows"),
        (start + 1).cast("long").alias("val_first"),
        (start + F.col("_t")).cast("long").alias("val_last"),
        F.col("_t").cast("long").alias("val_rows"),
    )


def assign_folds(numbered: DataFrame, total: Column, k: int = 3, position: str = "position") -> DataFrame:
    """Tag rows numbered 1..n with the fold whose validation block holds them (null if none)."""
    t = F.floor(total / (k + 1)).cast("long")
    zero_based = F.col(position) - 1
    first_block = total - F.lit(k) * t
    fold = F.when((t > 0) & (zero_based >= first_block), F.floor((zero_based - first_block) / t).cast("int"))
    return numbered.withColumn("fold", fold)
