"""Evaluation of a fraud score against labels.

Inputs are scored rows with a label column and a probability column.  Every
metric is a single aggregation pass; the ROC area and the threshold searches
aggregate first (by distinct score, or by grid cell) and run their running
sums over those small tables rather than over scored rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

LABEL, SCORE = "is_fraud", "fraud_probability"


def flag(score: Column, threshold: float | Column) -> Column:
    """1 when the score reaches the cutoff, else 0; a null score gives 0."""
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return F.when(score >= t, F.lit(1)).otherwise(F.lit(0))


def alerts(scored: DataFrame, threshold: float, score: str = SCORE) -> DataFrame:
    """Scored rows with ``is_fraud_predicted``, keeping only the flagged ones."""
    return scored.withColumn("is_fraud_predicted", flag(F.col(score), threshold)).filter(
        F.col("is_fraud_predicted") == 1
    )


def scoring_summary(scored: DataFrame, threshold: float, score: str = SCORE) -> DataFrame:
    """Rows scored, alerts raised and the cutoff used."""
    return scored.agg(
        F.count(F.lit(1)).alias("rows_scored"),
        F.count_if(F.col(score) >= F.lit(float(threshold))).alias("alerts"),
    ).withColumn("cutoff", F.lit(float(threshold)))


def _cells(scored: DataFrame, threshold: float, label: str, score: str) -> DataFrame:
    pred = flag(F.col(score), threshold)
    y = F.col(label)
    return scored.filter(y.isNotNull()).agg(
        F.count_if((y == 0) & (pred == 0)).alias("tn"),
        F.count_if((y == 0) & (pred == 1)).alias("fp"),
        F.count_if((y == 1) & (pred == 0)).alias("fn"),
        F.count_if((y == 1) & (pred == 1)).alias("tp"),
    )


def confusion_counts(scored: DataFrame, threshold: float, label: str = LABEL, score: str = SCORE) -> DataFrame:
    """One row of tn, fp, fn, tp over labelled rows."""
    return _cells(scored, threshold, label, score)


def confusion_matrix(scored: DataFrame, threshold: float, label: str = LABEL, score: str = SCORE) -> DataFrame:
    """Four rows (actual, predicted, n), zero-filled, over labelled rows."""
    cells = _cells(scored, threshold, label, score)
    stack = "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) as (actual, predicted, n)"
    return cells.selectExpr(stack).select(
        F.col("actual").cast("int"), F.col("predicted").cast("int"), F.col("n").cast("long")
    )


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def metrics_from_counts(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    """Precision, recall and F1 from counts; 0 when a denominator is 0."""
    return {
        "precision": _ratio(tp, tp + fp),
        "recall": _ratio(tp, tp + fn),
        "f1": _ratio(2 * tp, 2 * tp + fp + fn),
    }


def classification_metrics(scored: DataFrame, threshold: float, label: str = LABEL, score: str = SCORE) -> DataFrame:
    """Precision, recall, F1 and the cutoff in one row."""
    cells = _cells(scored, threshold, label, score)
    m = metrics_from_counts(F.col("tp"), F.col("fp"), F.col("fn"))
    return cells.select(
        m["precision"].alias("precision"), m["recall"].alias("recall"), m["f1"].alias("f1"),
        F.lit(float(threshold)).alias("threshold"),
    )


def roc_auc(scored: DataFrame, label: str = LABEL, score: str = SCORE) -> DataFrame:
    """Exact area under the ROC curve with ties counting one half.

    Rows are first reduced to (distinct score, positives, negatives).  The
    negatives below each score come from a running sum that is split in two
    levels, by a coarse score bucket and within it, so no step orders all
    distinct scores in one task.  Buckets are even on a logarithmic scale, as a
    model's scores crowd near 0.  Null when a class is absent.
    """
    rows = scored.filter(F.col(label).isNotNull() & F.col(score).isNotNull())
    per_score = rows.groupBy(F.col(score).alias("_s")).agg(
        F.count_if(F.col(label) == 1).alias("_pos"),
        F.count_if(F.col(label) != 1).alias("_neg"),
    ).withColumn("_c", F.floor(F.signum("_s") * F.log1p(F.abs("_s") * 2**20) * 256))
    coarse = per_score.groupBy("_c").agg(F.sum("_neg").alias("_cneg"))
    coarse = coarse.withColumn(
        "_below_c",
        F.coalesce(F.sum("_cneg").over(Window.orderBy("_c").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).drop("_cneg")
    within = Window.partitionBy("_c").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    per_score = per_score.withColumn("_below_f", F.coalesce(F.sum("_neg").over(within), F.lit(0)))
    joined = per_score.join(coarse, on="_c", how="inner")
    below = (F.col("_below_c") + F.col("_below_f")).cast("double")
    wins = F.col("_pos").cast("double") * (below + F.lit(0.5) * F.col("_neg").cast("double"))
    totals = joined.agg(
        F.sum(wins).alias("_wins"),
        F.sum("_pos").cast("long").alias("n_pos"),
        F.sum("_neg").cast("long").alias("n_neg"),
    )
    both = (F.col("n_pos") > 0) & (F.col("n_neg") > 0)
    return totals.select(
        F.when(both, F.col("_wins") / (F.col("n_pos").cast("double") * F.col("n_neg").cast("double"))).alias("auc"),
        F.coalesce("n_pos", F.lit(0)).cast("long").alias("n_pos"),
        F.coalesce("n_neg", F.lit(0)).cast("long").alias("n_neg"),
    )


def array_median(arr: Column) -> Column:
    """Median of a numeric array (mean of the two middle values for an even size)."""
    srt = F.array_sort(arr)
    n = F.size(srt)
    mid_hi = F.element_at(srt, (F.floor(n / 2) + 1).cast("int"))
    mid_lo = F.element_at(srt, F.greatest(F.floor(n / 2).cast("int"), F.lit(1)))
    odd = (n % 2) == 1
    return F.when(n <= 0, F.lit(None).cast("double")).when(odd, mid_hi).otherwise((mid_lo + mid_hi) / 2)


def grid(lo: float, hi: float, m: int) -> list[float]:
    """``m`` evenly spaced cutoffs, ``lo + i*((hi-lo)/(m-1))``, the last exactly ``hi``."""
    step = (hi - lo) / (m - 1)
    points = [lo + i * step for i in range(m - 1)]
    return points + [hi]


def _grid_cell(score: Column, points: list[float]) -> Column:
    """Number of grid points at or below the score (0..m); null scores give 0.

    The grid is even, so the cell follows from arithmetic; the two
    neighbouring points are then compared exactly, computed the same way as
    :func:`grid`, so rounding never puts a score in the wrong cell.
    """
    m = len(points)
    lo, hi = points[0], points[-1]
    step = (hi - lo) / (m - 1)

    def point(i: Column) -> Column:
        return F.when(i >= F.lit(m - 1), F.lit(float(hi))).otherwise(F.lit(float(lo)) + i.cast("double") * F.lit(step))

    guess = F.least(F.greatest(F.floor((score - F.lit(float(lo))) / F.lit(step)), F.lit(-1)), F.lit(m - 1))
    guess = guess.cast("int")
    up = (guess + 1 <= F.lit(m - 1)) & (point(guess + 1) <= score)
    down = (guess >= 0) & (point(guess) > score)
    k = F.when(up, guess + 1).when(down, guess - 1).otherwise(guess)
    return F.when(score.isNull(), F.lit(0)).otherwise(k + 1)


def sweep_table(scored: DataFrame, lo: float, hi: float, m: int, label: str = LABEL, score: str = SCORE,
                group: str | None = None, group_values: list | None = None) -> DataFrame:
    """Counts and F1 at every grid cutoff, per group when ``group`` is given.

    Labelled rows are reduced to one row per (group, grid cell), where a
    cell is the number of grid points at or below the score.  Grid markers
    are placed between cells and a running sum over this small table gives,
    at each cutoff, the positives and negatives predicted negative.
    Returns (group?, i, threshold, tp, fp, fn, precision, recall, f1,
    tp_at_half, fp_at_half, fn_at_half); the last three hold the counts at
    the fallback cutoff 0.5.
    """
    points = grid(lo, hi, m)
    gcols = [group] if group else []
    y = F.col(label)
    rows = scored.filter(y.isNotNull())
    cell = _grid_cell(F.col(score), points)
    half = F.col(score) >= F.lit(0.5)
    cells = rows.groupBy(*gcols, cell.alias("_cell")).agg(
        F.count_if(y == 1).alias("_pos"),
        F.count_if(y != 1).alias("_neg"),
        F.count_if((y == 1) & half).alias("_pos_half"),
        F.count_if((y != 1) & half).alias("_neg_half"),
    ).select(*gcols, (F.col("_cell") * 2).alias("_order"), "_pos", "_neg", "_pos_half", "_neg_half",
             F.lit(None).cast("int").alias("i"), F.lit(None).cast("double").alias("threshold"))

    spark = scored.sparkSession
    if group:
        gtype = rows.schema[group].dataType.simpleString()
        marker_rows = [(g, 2 * i + 1, i, p) for g in group_values for i, p in enumerate(points)]
        markers = spark.createDataFrame(marker_rows, f"{group} {gtype}, _order int, i int, threshold double")
    else:
        markers = spark.createDataFrame([(2 * i + 1, i, p) for i, p in enumerate(points)],
                                        "_order int, i int, threshold double")
    zero = F.lit(0).cast("long")
    markers = markers.select(*gcols, "_order", zero.alias("_pos"), zero.alias("_neg"), zero.alias("_pos_half"),
                             zero.alias("_neg_half"), "i", "threshold")
    both = cells.unionByName(markers)
    upto = Window.partitionBy(*gcols).orderBy("_order").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*gcols)
    both = both.withColumns({
        "_cum_pos": F.sum("_pos").over(upto),
        "_cum_neg": F.sum("_neg").over(upto),
        "_p": F.sum("_pos").over(whole),
        "_n": F.sum("_neg").over(whole),
        "tp_at_half": F.sum("_pos_half").over(whole),
        "fp_at_half": F.sum("_neg_half").over(whole),
    })
    out = both.filter(F.col("i").isNotNull()).select(
        *gcols, "i", "threshold",
        (F.col("_p") - F.col("_cum_pos")).alias("tp"),
        (F.col("_n") - F.col("_cum_neg")).alias("fp"),
        F.col("_cum_pos").alias("fn"),
        "tp_at_half", "fp_at_half",
        (F.col("_p") - F.col("tp_at_half")).alias("fn_at_half"),
    )
    return out.withColumns(metrics_from_counts(F.col("tp"), F.col("fp"), F.col("fn")))


def best_threshold(sweep: DataFrame, group: str | None = None, fallback: float = 0.5) -> DataFrame:
    """The cutoff with the best F1 (lowest cutoff on ties); ``fallback`` when every F1 is 0.

    Returns (group?, best_threshold, best_f1, precision, recall).
    """
    gcols = [group] if group else []
    order = Window.partitionBy(*gcols).orderBy(F.col("f1").desc(), F.col("threshold").asc())
    best = sweep.withColumn("_r", F.row_number().over(order)).filter(F.col("_r") == 1)
    at_half = metrics_from_counts(F.col("tp_at_half"), F.col("fp_at_half"), F.col("fn_at_half"))
    none = F.col("f1") <= 0
    return best.select(
        *gcols,
        F.when(none, F.lit(float(fallback))).otherwise(F.col("threshold")).alias("best_threshold"),
        F.when(none, F.lit(0.0)).otherwise(F.col("f1")).alias("best_f1"),
        F.when(none, at_half["precision"]).otherwise(F.col("precision")).alias("precision"),
        F.when(none, at_half["recall"]).otherwise(F.col("recall")).alias("recall"),
    )


def threshold_sweep(scored: DataFrame, lo: float = 0.5, hi: float = 0.999, m: int = 400,
                    label: str = LABEL, score: str = SCORE) -> DataFrame:
    """Best-F1 cutoff on an even grid: one row of best_threshold, best_f1, precision, recall."""
    return best_threshold(sweep_table(scored, lo, hi, m, label, score))


def threshold_cv(positioned: DataFrame, k: int = 3, lo: float = 0.1, hi: float = 0.9, m: int = 81,
                 position: str = "position", total: str = "total",
                 label: str = LABEL, score: str = SCORE) -> DataFrame:
    """Median of the best-F1 cutoffs over ``k`` time-ordered validation blocks.

    ``positioned`` holds labelled rows numbered 1..n in time order
    (``position``) with the count n (``total``).  Each fold's block is swept
    on the grid; no model is refitted.  Returns fold_thresholds (in fold
    order) and threshold, their median.
    """
    from cardrisk.operators.ordering import assign_folds

    folded = assign_folds(positioned, F.col(total), k, position).filter(F.col("fold").isNotNull())
    best = best_threshold(sweep_table(folded, lo, hi, m, label, score, group="fold", group_values=list(range(k))),
                          group="fold")
    collected = best.agg(F.sort_array(F.collect_list(F.struct("fold", "best_threshold"))).alias("_b"))
    thresholds = F.transform(F.col("_b"), lambda s: s["best_threshold"])
    return collected.select(thresholds.alias("fold_thresholds")).select(
        "fold_thresholds",
        array_median(F.col("fold_thresholds")).alias("threshold"),
    )
