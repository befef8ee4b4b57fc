"""Missing-value filling for model inputs.

Fill values are learned once (usually on the train split) and applied to any
frame: a null categorical becomes ``UNKNOWN``; a null or NaN numeric becomes
the column's median, or 0 for the listed zero-filled columns.

The exact median never gathers a column into one task.  A first pass takes
approximate quantiles just below and above the middle, which bound the
median; a second pass counts the values below and up to that band.  Where the
band has several values, a third groups the few inside it, and running counts
find the middle ranks.
Should the sketch miss (it never should with the chosen accuracy), the band
widens to the whole column and the step repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from cardrisk.schema import UNKNOWN

_ACCURACY = 10_000
_DELTA = 5.0 / _ACCURACY


def _clean(col: str) -> F.Column:
    c = F.col(col).cast("double")
    return F.when(~F.isnan(c), c)


def _band_medians(values: DataFrame, cols: list[str], bands: dict[str, tuple[float, float]],
                  counts: dict[str, int]) -> dict[str, float | None]:
    """Each column's median if it lies in its band, else None."""
    limits = {c: (F.lit(lo), F.lit(hi)) for c, (lo, hi) in bands.items()}
    sides = [side for c in cols for side in (F.count_if(F.col(c) < limits[c][0]), F.count_if(F.col(c) <= limits[c][1]))]
    told = values.agg(*sides).first()
    below, upto = dict(zip(cols, told[::2])), dict(zip(cols, told[1::2]))
    ranks = {c: ((counts[c] + 1) // 2, counts[c] // 2 + 1) for c in cols}
    out: dict[str, float | None] = {c: None for c in cols}
    held = [c for c in cols if below[c] < ranks[c][0] and ranks[c][1] <= upto[c]]
    # A band of one value needs no closer look.
    out.update({c: bands[c][0] for c in held if bands[c][0] == bands[c][1]})
    wide = [c for c in held if out[c] is None]
    if not wide:
        return out
    inside = [F.when(F.col(c).between(*limits[c]), F.struct(F.lit(i).alias("k"), F.col(c).alias("v"))) for i, c in enumerate(wide)]
    some = values.filter(F.greatest(*[F.coalesce(F.col(c).between(*limits[c]), F.lit(False)) for c in wide], F.lit(False)))
    exploded = some.select(F.explode(F.filter(F.array(*inside), lambda s: s.isNotNull())).alias("e"))
    grouped = exploded.groupBy(F.col("e.k").alias("k"), F.col("e.v").alias("v")).agg(F.count(F.lit(1)).alias("cnt"))
    running = Window.partitionBy("k").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    grouped = grouped.withColumn("cum", F.sum("cnt").over(running))
    wanted = F.lit(False)
    for i, c in enumerate(wide):
        for rank in ranks[c]:
            wanted |= (F.col("k") == i) & (F.col("cum") - F.col("cnt") < rank - below[c]) & (F.col("cum") >= rank - below[c])
    hits = grouped.filter(wanted).collect()
    for i, c in enumerate(wide):
        first, second = (next(r["v"] for r in hits if r["k"] == i and r["cum"] - r["cnt"] < rank - below[c] <= r["cum"]) for rank in ranks[c])
        out[c] = (first + second) / 2.0
    return out


def exact_medians(df: DataFrame, cols: list[str]) -> dict[str, float | None]:
    """Exact medians (mean of the two middle values for an even count), ignoring nulls and NaN."""
    if not cols:
        return {}
    values = df.select(*[_clean(c).alias(c) for c in cols])
    aggs = []
    for c in cols:
        aggs.append(F.count(c).alias(f"n_{c}"))
        aggs.append(F.percentile_approx(c, [0.5 - _DELTA, 0.5 + _DELTA], _ACCURACY).alias(f"q_{c}"))
    first = values.agg(*aggs).first()
    counts = {c: int(first[f"n_{c}"]) for c in cols}
    live = [c for c in cols if counts[c] > 0]
    result: dict[str, float | None] = {c: None for c in cols}
    if not live:
        return result
    bands = {c: (float(first[f"q_{c}"][0]), float(first[f"q_{c}"][1])) for c in live}
    found = _band_medians(values, live, bands, counts)
    missed = [c for c in live if found[c] is None]
    if missed:
        wide = {c: (float("-inf"), float("inf")) for c in missed}
        found.update(_band_medians(values, missed, wide, counts))
    result.update(found)
    return result


def approx_medians(df: DataFrame, cols: list[str], accuracy: int = 10_000) -> dict[str, float | None]:
    """Approximate medians: a value of the column whose rank is within 1/accuracy of the middle."""
    if not cols:
        return {}
    row = df.agg(*[F.percentile_approx(_clean(c), 0.5, accuracy).alias(c) for c in cols]).first()
    return {c: (float(row[c]) if row[c] is not None else None) for c in cols}


def fit_fill_values(df: DataFrame, numeric: list[str], exact: bool = True,
                    zero_fill: list[str] | None = None) -> dict[str, float | None]:
    """Learn one fill value per numeric column (0 for ``zero_fill`` columns)."""
    zero_fill = zero_fill or []
    medians_for = [c for c in numeric if c not in zero_fill]
    fills = exact_medians(df, medians_for) if exact else approx_medians(df, medians_for)
    fills.update({c: 0.0 for c in zero_fill})
    return fills


def apply_fill_values(df: DataFrame, fills: dict[str, float | None], numeric: list[str],
                      categorical: list[str]) -> DataFrame:
    """Numeric columns as doubles with nulls and NaN filled; null categoricals become ``UNKNOWN``."""
    changes = {}
    for c in numeric:
        value = _clean(c)
        fill = fills.get(c)
        changes[c] = F.coalesce(value, F.lit(fill).cast("double")) if fill is not None else value
    for c in categorical:
        changes[c] = F.coalesce(F.col(c), F.lit(UNKNOWN))
    return df.withColumns(changes)
