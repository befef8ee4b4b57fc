"""Per-card velocity windows checked against a brute-force count over rows built here.

The rows are made up for these tests.  They put rows exactly one frame
length apart and one second further, several rows in the same second, a
merchant that comes back just inside and just outside the 24 h frame across
day-bucket edges, null merchants, null amounts and a null time.
"""

import random
from decimal import Decimal

from cardrisk.operators.velocity import DAY, HOUR, card_velocity


def _brute(rows):
    out = {}
    for tid, card, t, amt, merchant in rows:
        if t is None:
            out[tid] = (None,) * 6
            continue
        mine = [r for r in rows if r[1] == card and r[2] is not None]
        in_1h = [r for r in mine if t - HOUR <= r[2] <= t]
        in_24h = [r for r in mine if t - DAY <= r[2] <= t]
        amounts = [Decimal(str(r[3])) for r in in_24h if r[3] is not None]
        spend = float(sum(amounts)) if amounts else None
        avg = spend / len(amounts) if amounts else None
        merchants = {r[4] for r in in_24h if r[4] is not None}
        earlier = [r for r in mine if (r[2], r[0]) < (t, tid)]
        since = t - max((r[2], r[0]) for r in earlier)[0] if earlier else None
        out[tid] = (len(in_1h), len(in_24h), avg, spend, len(merchants), since)
    return out


def _rows():
    base = 1_700_000_000 - 1_700_000_000 % DAY  # a day-bucket edge
    rows = [
        ("a1", "c1", base - 10, 5.25, "m1"),
        ("a2", "c1", base - 10, 1.75, "m2"),          # same second
        ("a3", "c1", base - 10 + HOUR, 3.0, "m1"),    # exactly one hour later
        ("a4", "c1", base - 9 + HOUR, None, "m3"),    # one hour and one second
        ("a5", "c1", base - 10 + DAY, 2.0, "m1"),     # m1 exactly one day after a1
        ("a6", "c1", base - 9 + DAY + HOUR, 4.5, "m2"),
        ("a7", "c1", base + 2 * DAY, 7.0, None),      # null merchant
        ("a8", "c1", base + 2 * DAY, None, None),
        ("a9", "c1", base + 5 * DAY + 3, 1.0, "m1"),  # after a gap of days
        ("b1", "c2", base + 100, 10.0, "m1"),
        ("b2", "c2", None, 8.0, "m1"),                # null time
        ("b3", "c2", base + 100 + DAY + 1, 12.0, "m1"),
    ]
    rng = random.Random(9)
    # A busy card: many rows per hour over three days, few merchants.
    for i in range(400):
        t = base + rng.randrange(0, 3 * DAY)
        amt = None if i % 37 == 0 else round(rng.uniform(1, 300), 2)
        merchant = None if i % 29 == 0 else f"m{rng.randrange(6)}"
        rows.append((f"h{i:04d}", "c3", t, amt, merchant))
    return rows


def test_velocity_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "trans_num string, cc_num string, unix_time long, amt double, merchant string")
    got = {r["trans_num"]: r for r in card_velocity(df).collect()}
    want = _brute(rows)
    assert set(got) == set(want)
    names = ["txn_count_1h", "txn_count_24h", "avg_amt_24h", "spend_24h", "unique_merchants_24h",
             "time_since_last_txn"]
    for tid, expected in want.items():
        for name, value in zip(names, expected):
            actual = got[tid][name]
            if isinstance(value, float):
                assert actual is not None and abs(actual - value) < 1e-9, (tid, name, actual, value)
            else:
                assert actual == value, (tid, name, actual, value)


def test_frames_reach_over_week_edges(spark):
    # The first rows now end a week and the others start the next one; a card returns after three days within a week.
    to_edge = -(1_700_000_000 - 1_700_000_000 % DAY) % (7 * DAY)
    rows = [(i, c, t if t is None else t + to_edge, a, m) for i, c, t, a, m in _rows()]
    df = spark.createDataFrame(rows, "trans_num string, cc_num string, unix_time long, amt double, merchant string")
    want = _brute(rows)
    for r in card_velocity(df).collect():
        count_1h, count_24h, _, spend, merchants, since = want[r.trans_num]
        assert (r.txn_count_1h, r.txn_count_24h, r.unique_merchants_24h, r.time_since_last_txn) == (count_1h, count_24h, merchants, since)
        assert r.spend_24h == spend if spend is None else abs(r.spend_24h - spend) < 1e-9


def test_whole_rows_are_sorted_twice(spark):
    df = spark.createDataFrame(_rows(), "trans_num string, cc_num string, unix_time long, amt double, merchant string")
    plan = card_velocity(df)._jdf.queryExecution().executedPlan().toString()
    assert sum("Sort [cc_num" in line and "unix_time" in line for line in plan.splitlines()) == 2
