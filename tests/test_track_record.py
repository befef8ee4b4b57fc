"""A card's and a merchant's record so far against a plain version, on rows made up here with ties, nulls and copies."""

import random

import numpy as np
import pyarrow as pa
import pytest

from cardrisk.operators.track_record import earlier_and_lower, track_record, whole_groups
from cardrisk.operators.velocity import DAY

SCHEMA = "trans_num string, cc_num string, unix_time long, amt double, merchant string, is_fraud int"


def _plain(rows):
    out = {}
    rows = list(dict.fromkeys(rows))
    for num, card, t, amt, merchant, _ in rows:
        if t is None or card is None:
            out[num] = (None,) * 5
            continue
        earlier = [r for r in rows if r[2] is not None and r[1] is not None and r[2] < t]
        mine = [r for r in earlier if r[1] == card]
        amounts = [r[3] for r in mine if r[3] is not None]
        share = sum(a < amt for a in amounts) / len(amounts) if amounts and amt is not None else None
        there = [r[5] for r in earlier if r[4] == merchant and r[5] is not None]
        of_merchant = (None,) * 3 if merchant is None else (all(r[4] != merchant for r in mine), len(there), sum(there))
        out[num] = (len(mine), share, *of_merchant)
    return out


@pytest.mark.parametrize("most", [1_000_000, 20])
def test_record_matches_a_plain_version(spark, most):
    rng = random.Random(5)
    rows = []
    for i in range(500):
        card = rng.choice(["busy", "busy", "busy", "a", "b", None] if i % 9 == 0 else ["busy", "a", "b"])
        # A third of the busy card's rows share one amount, and many share one second.
        amt = rng.choice([9.99, None, -3.0, float(rng.randrange(40)), rng.random() * 40, 9.99])
        t = rng.choice([None, 3 * DAY, 3 * DAY, *[rng.randrange(6) * DAY + rng.randrange(4) * 3600] * 8])
        rows.append((f"t{i}", card, t, amt, rng.choice(["x", "X", "y", None]), rng.choice([0, 0, 1, None])))
    df = spark.createDataFrame(rows + rows[:50], SCHEMA)
    got = {r[0]: tuple(r)[1:] for r in track_record(df, most).collect()}
    assert got == _plain(rows)


def test_an_empty_history_gives_no_rows(spark):
    assert track_record(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_weighted_counts_stay_in_their_group():
    rng = np.random.default_rng(1)
    group, time, value, weight = (rng.integers(0, n, 300) for n in (4, 12, 9, 5))
    lower = (group[:, None] == group) & (time[:, None] > time) & (value[:, None] > value)
    assert (earlier_and_lower(group, time, value, weight) == (lower * weight).sum(axis=1)).all()


@pytest.mark.parametrize("size", [1, 2, 3, 7, 40])
def test_groups_are_never_cut(size):
    keys = sorted(random.Random(size).choices("abcdef", k=30)) + ["g"]
    table = pa.table({"k": keys, "i": range(31)})
    seen = []
    for part, groups in whole_groups(iter(table.to_batches(max_chunksize=size)), ["k"]):
        assert len(set(groups)) == len(set(part["k"].to_pylist()))
        assert not set(part["k"].to_pylist()) & {keys[i] for i in seen}
        seen += part["i"].to_pylist()
    assert seen == list(range(31))
