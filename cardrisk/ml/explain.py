"""Exact tree Shapley attributions of the boosted model's log-odds margin.

All rows that reach the same leaf of a tree agree in every condition of that
tree, so they share its attributions.  These are tabulated once per tree and
leaf; explaining a row then means looking its leaves up and adding by feature.

The value of a set S of known features is the tree's expected output when a row
follows its own branch at known features, and both branches in proportion to
the training rows there at unknown ones.  With D levels there are 2^D sets, all
computed for many trees at once.  Levels that ask for the same feature become
known together.  The base value is the expected margin, and base value and
attributions add up to the row's margin.

Tables grow with the number of trees and their depth, never with the data.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from cardrisk.ml import boosting
from cardrisk.ml.boosting import Trees
from cardrisk.ml.model import FraudModel, inputs, tree_inputs
from cardrisk.session import ship_by_value


def set_values(leaf: np.ndarray, cover: np.ndarray) -> np.ndarray:
    """Expected outputs (trees, sets of known levels, leaves): bit d of a set or leaf stands for level d."""
    n, depth = len(leaf), int(math.log2(leaf.shape[1]))
    # The last axis of a leaf table is level 0.
    cells = (n, *[2] * depth)
    above = []
    for d in range(depth):
        part = cover.reshape(n, -1, 2, 1 << d).sum(axis=1)
        total = part.sum(axis=1)
        share = np.where(total > 0, part[:, 1] / np.where(total > 0, total, 1), 0.5)
        above.append(share.reshape(n, *[1] * (depth - d), *[2] * d))
    out = np.empty((n, 1 << depth, 1 << depth))
    for known in range(1 << depth):
        values = leaf.reshape(cells)
        for d in reversed(range(depth)):
            if not known >> d & 1:
                low, high = np.split(values, 2, axis=depth - d)
                values = low + (high - low) * above[d]
        out[:, known] = np.broadcast_to(values, cells).reshape(n, -1)
    return out


def leaf_attributions(trees: Trees, block: int = 128) -> tuple[np.ndarray, float]:
    """Attributions (trees, leaves, levels) of the leaves to each level's feature, and the expected margin.

    Of levels with the same feature, the first one has all of it.
    """
    depth = trees.feature.shape[1]
    sets = np.arange(1 << depth)
    weight = np.array([math.factorial(k) * math.factorial(depth - k - 1) / math.factorial(depth) for k in range(depth)])
    out, base = np.zeros((len(trees), 1 << depth, depth)), trees.base
    for at in range(0, len(trees), block):
        part = slice(at, at + block)
        # Levels without a split are no feature's.
        feature = np.where(np.isinf(trees.border[part]), -1 - np.arange(depth), trees.feature[part])
        first = (feature[:, :, None] == feature[:, None, :]).argmax(axis=2)
        values = set_values(trees.leaf[part], trees.cover[part])
        # A set of players knows every level whose feature is one of them.
        known = sum(((sets[None, :] >> first[:, d, None]) & 1) << d for d in range(depth))
        values = np.take_along_axis(values, known[:, :, None], axis=1)
        base += float(values[:, 0, 0].sum())
        for d in range(depth):
            without = sets[(sets >> d & 1) == 0]
            share = weight[[int(s).bit_count() for s in without]]
            out[part, :, d] = np.einsum("tsl,s->tl", values[:, without | 1 << d] - values[:, without], share)
    return out, base


def attribute(trees: Trees, table: np.ndarray, x: np.ndarray, n_features: int, cells: int = 1 << 21) -> np.ndarray:
    """Attributions (rows, features) of the rows ``x``."""
    out, which = np.zeros((len(x), n_features)), np.arange(len(trees))
    step = max(1, cells // max(1, trees.feature.size))
    for at in range(0, len(x), step):
        part = table[which, trees.leaves(x[at : at + step])].reshape(-1, trees.feature.size)
        place = np.arange(len(part))[:, None] * n_features + trees.feature.ravel()
        out[at : at + step] = np.bincount(place.ravel(), part.ravel(), len(part) * n_features).reshape(-1, n_features)
    return out


def explain(model: FraudModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns, base_value and attributions (one per feature) for every row of model inputs."""
    ship_by_value(boosting, sys.modules[__name__])
    table, base = leaf_attributions(model.trees)
    shared = rows.sparkSession.sparkContext.broadcast((model.trees, table))
    n_features = len(model.features)

    @F.pandas_udf("array<double>")
    def attributions(x: pd.DataFrame) -> pd.Series:
        return pd.Series(list(attribute(*shared.value, x.to_numpy(np.float64), n_features)))

    columns = [F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(inputs(model.features, model.categorical))]
    return tree_inputs(model, rows).select(*keep, F.lit(base).alias("base_value"), attributions(F.struct(*columns)).alias("attributions"))
