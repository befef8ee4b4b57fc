"""Decisions taken from scores, on small tables made up here."""

import random
from cardrisk.operators.savings import block_savings


def test_block_savings_replays_each_card_in_order(spark):
    rng = random.Random(2)
    rows = [(rng.choice(["a", "b", "c", "d", None]), f"t{i:03d}", i, rng.choice([None, 1.5, 20.0]), rng.choices([0, 1, None], [8, 2, 1])[0], rng.random() < 0.03) for i in range(300)]
    rows += [("quiet", "q1", 301, 5.0, 0, False), ("fraud only", "q2", 302, 5.0, 1, False)]
    schema = "cc_num string, trans_num string, position long, amt double, is_fraud int, alert boolean"
    want = {}
    for card in {r[0] for r in rows}:
        blocked, out = None, [None, 0.0, 0.0, 0.0, 0]
        for _, num, _, amt, label, alert in sorted((r for r in rows if r[0] == card), key=lambda r: r[2]):
            amt = amt or 0.0
            if label == 1:
                out[1] += amt
                out[2] += amt if blocked else 0
            if label == 0 and blocked:
                out[3] += amt
                out[4] += 1
            blocked = blocked or (num if alert else None)
        out[0] = blocked
        if blocked or any(r[0] == card and r[4] == 1 for r in rows):
            want[card] = tuple(out)
    got = {r[0]: tuple(r)[1:] for r in block_savings(spark.createDataFrame(rows, schema)).collect()}
    assert got == want and "quiet" not in got and got["fraud only"] == (None, 5.0, 0.0, 0.0, 0)
