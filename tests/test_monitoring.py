"""Drift and exposure against plain versions, on rows made up here with ties, nulls and repeated rows."""

import datetime
import random

import pytest

from cardrisk.operators.drift import distribution_shift
from cardrisk.operators.exposure import DAY, purchase_points
from cardrisk.plans.monitoring import monday
from pyspark.sql import functions as F


@pytest.mark.parametrize("ranges", [1000, 3])
def test_shift_is_the_largest_gap_between_cumulative_shares(spark, ranges):
    rng = random.Random(4)
    draw = lambda shift: None if rng.random() < 0.1 else float(round(rng.gauss(shift, 2), 1))
    old = [(draw(0), float(rng.randrange(4))) for _ in range(300)]
    new = [(week, draw(week), None if week == 2 else float("nan") if rng.random() < 0.1 else float(rng.randrange(1, 6))) for week in (1, 2, 3) for _ in range(40 * week)]
    reference = spark.createDataFrame(old, "a double, b double").withColumn("c", F.lit(None).cast("double"))
    live = spark.createDataFrame(new, "week int, a double, b double").withColumn("c", F.lit(1.0))
    got = {(r.week, r.feature): r for r in distribution_shift(reference, live, ["a", "b", "c"], "week", ranges).collect()}
    assert len(got) == 9
    for week in (1, 2, 3):
        for i, feature in enumerate("ab"):
            r = got[week, feature]
            x = [o[i] for o in old if o[i] is not None]
            y = [n[i + 1] for n in new if n[0] == week and n[i + 1] is not None and n[i + 1] == n[i + 1]]
            assert (r.n_train, r.n_live) == (len(x), len(y)) and r.train_mean == pytest.approx(sum(x) / len(x))
            if not y:
                assert r.live_mean is None and r["shift"] is None
                continue
            share = lambda values, at: sum(v <= at for v in values) / len(values)
            assert r["shift"] == pytest.approx(max(abs(share(x, at) - share(y, at)) for at in {*x, *y}))
        r = got[week, "c"]
        assert (r.n_train, r.train_mean, r.live_mean, r["shift"]) == (0, None, 1.0, None)


def test_weeks_start_on_monday(spark):
    times = [0, 4 * DAY - 1, 4 * DAY, 1751932799, 1751932800, -1]
    rows = spark.createDataFrame([(t,) for t in times], "t long").select("t", monday(F.col("t")).alias("m")).collect()
    for r in rows:
        day = datetime.date(1970, 1, 1) + datetime.timedelta(days=r.t // DAY)
        assert r.m == day - datetime.timedelta(days=day.weekday())


def test_purchase_points_match_pairs_of_visits_and_frauds(spark):
    rng = random.Random(9)
    rows = []
    for _ in range(500):
        label = rng.choices([0, 1, None], [90, 8, 2])[0]
        rows.append((f"card{rng.randrange(25)}", rng.choice(["a", "A", " a", "b", "c", None]), rng.choice([None, *[rng.randrange(90) * DAY + rng.randrange(3) * 7200] * 20]), label))
    rows += rows[:60]
    got = {r.merchant: (r.cards, r.hit_cards, r.hit_rate, r.lift) for r in purchase_points(spark.createDataFrame(rows, "cc_num string, merchant string, unix_time long, is_fraud int")).collect()}
    frauds = [(c, t) for c, _, t, y in rows if y == 1 and t is not None]
    visits = [(m, c, any(c == f and t < s <= t + 30 * DAY for f, s in frauds)) for c, m, t, y in rows if y == 0 and m is not None and t is not None]
    overall = len({c for _, c, hit in visits if hit}) / len({c for _, c, _ in visits})
    assert len(got) == len({m for m, _, _ in visits}) == 5
    for merchant, (cards, hit_cards, rate, lift) in got.items():
        here = [(c, hit) for m, c, hit in visits if m == merchant]
        assert (cards, hit_cards) == (len({c for c, _ in here}), len({c for c, hit in here if hit}))
        assert rate == hit_cards / cards and lift == pytest.approx(rate / overall)


def test_no_fraud_gives_no_lift(spark):
    r, = purchase_points(spark.createDataFrame([("c", "m", 5, 0)], "cc_num string, merchant string, unix_time long, is_fraud int")).collect()
    assert (r.cards, r.hit_cards, r.hit_rate, r.lift) == (1, 0, 0.0, None)
