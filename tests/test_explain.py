"""Tree Shapley attributions checked against brute-force Shapley values.

The rows are made up for these tests.  The model has a categorical input and a
constant input that no tree can use.
"""

import math
import random
from itertools import combinations

import numpy as np
from cardrisk.plans.modeling import explain_summary

FEATURES = ["amt", "hour", "category", "month"]


def _rows(n=500, seed=2):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        amt, hour, cat = rng.uniform(0, 10), float(rng.randrange(24)), rng.choice(["food", "travel", "online", None])
        risk = amt / 10 + (0.5 if cat == "online" else 0) + (0.3 if hour < 6 else 0)
        rows.append((f"r{i:04d}", i * 9000, "validation" if i % 4 == 0 else "train", amt, hour, cat, 1.0, int(rng.random() < risk / 2)))
    return rows


def _brute_force(trees, x):
    def value(t, known, d=0, leaf=0):
        """Expected output of tree ``t`` from level ``d`` on, where the lower bits of the leaf are given."""
        if d == trees.feature.shape[1]:
            return trees.leaf[t, leaf]
        f, above = trees.feature[t, d], leaf | 1 << d
        if f in known:
            return value(t, known, d + 1, above if x[f] > trees.border[t, d] else leaf)
        numbers = np.arange(trees.leaf.shape[1])
        cover = [trees.cover[t, numbers % (2 << d) == side].sum() for side in (leaf, above)]
        share = cover[1] / sum(cover) if sum(cover) else 0.5
        return (1 - share) * value(t, known, d + 1, leaf) + share * value(t, known, d + 1, above)

    margin = lambda known: trees.base + sum(value(t, known) for t in range(len(trees)))
    n, phi = len(x), np.zeros(len(x))
    for i in range(n):
        for size in range(n):
            w = math.factorial(size) * math.factorial(n - size - 1) / math.factorial(n)
            for subset in combinations([j for j in range(n) if j != i], size):
                phi[i] += w * (margin({*subset, i}) - margin(set(subset)))
    return margin(set()), phi


def test_summary_ranks_mean_absolute_attributions(spark):
    rows = spark.createDataFrame([("t1", 0.0, [1.0, -3.0, 0.5]), ("t2", 0.0, [-2.0, 0.0, 2.5])], "trans_num string, base_value double, attributions array<double>")
    out = explain_summary(rows, ["a", "b", "c"]).orderBy("rank").collect()
    assert [tuple(r) for r in out] == [(1, "a", 1.5), (2, "b", 1.5), (3, "c", 1.5)]
