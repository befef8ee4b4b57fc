"""Median fill values checked against NumPy on rows built here.

The rows are made up for these tests: nulls, NaN, repeated values, an even
and an odd count of usable values, and a column with no usable value.
"""

import math
import random

import numpy as np

from cardrisk import schema as S
from cardrisk.operators.impute import apply_fill_values, approx_medians, exact_medians, fit_fill_values
from cardrisk.plans import training
from cardrisk.session import cut_lineage


def _frame(spark, n=3001, seed=4):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        a = None if i % 11 == 0 else (float("nan") if i % 13 == 0 else round(rng.gauss(50, 20), 1))
        b = float(rng.randrange(5))                      # many repeated values
        c = None                                         # nothing usable
        d = float(i) if i < 1000 else None               # an even count: 1000 values
        cat = None if i % 7 == 0 else "x"
        rows.append((a, b, c, d, cat))
    return rows, spark.createDataFrame(rows, "a double, b double, c double, d double, cat string")


def _usable(rows, j):
    return [r[j] for r in rows if r[j] is not None and not math.isnan(r[j])]


def test_exact_medians_match_numpy(spark):
    rows, df = _frame(spark)
    got = exact_medians(df, ["a", "b", "c", "d"])
    for j, c in enumerate("abcd"):
        values = _usable(rows, j)
        if not values:
            assert got[c] is None
        else:
            assert abs(got[c] - float(np.median(values))) < 1e-12, c


def test_approx_medians_are_near_the_middle_rank(spark):
    rows, df = _frame(spark)
    got = approx_medians(df, ["a", "d"], accuracy=10_000)
    for j, c in ((0, "a"), (3, "d")):
        values = sorted(_usable(rows, j))
        rank = sum(1 for v in values if v <= got[c])
        assert abs(rank - len(values) / 2) <= len(values) / 100 + 1, c


def test_fill_values_replace_nulls_and_nan(spark):
    rows, df = _frame(spark)
    fills = fit_fill_values(df, ["a", "b", "d"], zero_fill=["b"])
    assert fills["b"] == 0.0
    out = apply_fill_values(df, fills, ["a", "b", "d"], ["cat"]).collect()
    assert len(out) == len(rows)
    median_a = float(np.median(_usable(rows, 0)))
    assert all(r.a is not None and not math.isnan(r.a) for r in out)
    assert sum(1 for r in out if r.a == median_a) >= sum(1 for x in rows if x[0] is None or math.isnan(x[0]))
    assert all(r.cat in ("x", "UNKNOWN") for r in out)
    assert sum(1 for r in out if r.cat == "UNKNOWN") == sum(1 for x in rows if x[4] is None)


def test_only_what_the_gap_between_transactions_needs_is_saved(spark, tmp_path, monkeypatch):
    # Ten made-up transactions of one card, a minute more apart each time: the seven oldest are the train split.
    rows = [{c: None for c in S.RAW_COLUMNS} | {"trans_num": f"t{i}", "cc_num": "c", "unix_time": str(1_000_000 + 30 * i * (i + 1))} for i in range(10)]
    spark.createDataFrame([tuple(r.values()) for r in rows], S.RAW_SCHEMA).write.parquet(f"{tmp_path}/txn_lake.parquet")
    saved = []
    monkeypatch.setattr(training, "cut_lineage", lambda df: saved.append(df.columns) or cut_lineage(df))
    result = training.impute_validation_from_train_job(spark, str(tmp_path))
    assert [tuple(r) for r in result.collect()] == [("t7", 420.0)]
    assert [set(columns) for columns in saved] == [{"trans_num", "unix_time", "time_since_last_txn", "row_index", "split"}]


def test_median_is_exact_among_more_values_than_the_sketch_tells_apart(spark):
    values = spark.range(100_001).selectExpr("cast(id * id as double) as x")
    assert exact_medians(values, ["x"]) == {"x": 50_000.0**2}
