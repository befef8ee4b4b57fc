"""Sampling, rebalancing and neighbour search, checked against brute force on rows built here.

The rows are made up for these tests.  They include repeated values, a null
label and a null feature, and sizes that do not divide evenly.
"""

import math
import random

import numpy as np
import pytest
from cardrisk.operators.ordering import number_rows
from pyspark.sql import functions as F


def _rows(spark, n_legit, n_fraud, seed=7, with_odd=True):
    rng = random.Random(seed)
    rows = []
    for i in range(n_legit):
        rows.append((f"L{i:04d}", 0, rng.uniform(0, 500), rng.uniform(0, 24), "grocery"))
    for i in range(n_fraud):
        rows.append((f"F{i:04d}", 1, rng.uniform(200, 900), rng.uniform(0, 24), "shopping"))
    if with_odd:
        rows.append(("N0000", None, 10.0, 3.0, None))        # null label
        rows.append(("F9998", 1, None, 1.5, "shopping"))     # fraud with a null amount
        rows.append(("F9999", 1, 450.0, 12.0, "shopping"))   # two frauds at the same point
        rows.append(("F9997", 1, 450.0, 12.0, "shopping"))
    return spark.createDataFrame(rows, "id string, is_fraud int, amt double, hour double, category string")


def test_number_rows_is_dense_and_ordered(spark):
    df = spark.range(0, 1000).withColumn("v", (F.col("id") * 7919) % 1000)
    out = number_rows(df, order=["v", "id"], coarse=F.floor(F.col("v") / 100), fine=[F.col("v")], name="pos",
                      with_total="n").collect()
    got = sorted((r["pos"], r["v"], r["id"]) for r in out)
    assert [p for p, _, _ in got] == list(range(1, 1001))
    assert [(v, i) for _, v, i in got] == sorted((v, i) for _, v, i in got)
    assert {r["n"] for r in out} == {1000}


def _brute_knn(points: dict, k: int) -> dict:
    ids = sorted(points)
    x = np.array([points[i] for i in ids])
    out = {}
    for a, pa in zip(ids, x):
        d = np.sqrt(((x - pa) ** 2).sum(axis=1))
        order = sorted((d[j], ids[j]) for j in range(len(ids)) if ids[j] != a)
        out[a] = order[:k]
    return out


def _brute_knn_mixed(points, cats, k, penalty):
    """Exact k nearest by squared numeric distance plus ``penalty`` per differing categorical."""
    out = {}
    for a in points:
        scored = []
        for b in points:
            if b == a:
                continue
            d2 = sum((x - y) ** 2 for x, y in zip(points[a], points[b]))
            d2 += penalty * sum(1 for x, y in zip(cats[a], cats[b]) if x != y)
            scored.append((math.sqrt(d2), b))
        out[a] = sorted(scored)[:k]
    return out


def _mixed_frame(spark, n=50, seed=5):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        shop = rng.choice(["grocery", "travel", "shopping", None])
        state = rng.choice(["NY", "CA"])
        rows.append((f"q{i:03d}", 1, rng.uniform(0, 10), rng.uniform(0, 10), shop, state))
    # Two rows at the same point that differ only in a categorical.
    rows.append(("q900", 1, 5.0, 5.0, "travel", "NY"))
    rows.append(("q901", 1, 5.0, 5.0, "grocery", "NY"))
    return rows, spark.createDataFrame(
        rows, "id string, is_fraud int, a double, b double, category string, state string")
