"""Splits by comparison with two boundary rows give the same splits as numbering, on rows made up here."""

import random

import pytest

from cardrisk.operators.ordering import label_splits, time_split


@pytest.mark.parametrize("n, seconds, ids", [(0, 1, 1), (1, 1, 1), (2, 9, 9), (90, 20_000, 5), (90, 1, 2), (200, 9000, 999)])
def test_labels_equal_numbered_splits(spark, n, seconds, ids):
    rng = random.Random(n + ids)
    rows = [(rng.choice([None, *[rng.randrange(seconds)] * 6]), rng.choice([None, *[f"t{rng.randrange(ids)}"] * 9])) for _ in range(n)]
    df = spark.createDataFrame(rows, "unix_time long, trans_num string")
    key = lambda r: tuple((v is not None, v) if v is not None else (False, 0) for v in (r.unix_time, r.trans_num)) + (r["split"],)
    assert sorted(map(key, label_splits(df).collect())) == sorted(map(key, time_split(df).collect()))
