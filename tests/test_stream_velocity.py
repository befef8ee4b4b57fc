"""Per-card velocity on a stream equals the batch window features on the same rows.

The rows are made up for this test: two cards, same-second transactions, a
gap longer than a day, a null amount and a null merchant.
"""

import tempfile

from cardrisk.operators.velocity import card_velocity
from cardrisk.schema import VELOCITY_COLUMNS
from cardrisk.streaming.sinks import drain_to_parquet, start_parquet_sink
from cardrisk.streaming.velocity import GROUPS, stream_card_velocity

SCHEMA = "trans_num string, cc_num string, unix_time bigint, amt double, merchant string"

ROWS = [
    ("t01", "c1", 1_000_000, 10.0, "m1"),
    ("t02", "c1", 1_000_000, 20.0, "m2"),      # same second as t01
    ("t03", "c1", 1_001_000, None, "m1"),      # null amount
    ("t04", "c1", 1_004_000, 5.5, None),       # null merchant
    ("t05", "c1", 1_090_000, 7.25, "m3"),      # more than a day after t01
    ("t06", "c2", 1_000_500, 100.0, "m1"),
    ("t07", "c2", 1_000_400, 1.0, "m1"),       # earlier time, later id
    ("t08", "c2", 1_200_000, 3.0, "m4"),
]


def _norm(rows):
    out = {}
    for r in rows:
        out[r["trans_num"]] = tuple(
            round(r[c], 6) if isinstance(r[c], float) else r[c] for c in VELOCITY_COLUMNS
        )
    return out


def test_stream_velocity_matches_batch(spark):
    source = tempfile.mkdtemp(prefix="cardrisk-velocity-src-")
    spark.createDataFrame(ROWS, SCHEMA).coalesce(1).write.mode("append").parquet(source)

    batch = card_velocity(spark.createDataFrame(ROWS, SCHEMA)).collect()

    stream = spark.readStream.schema(SCHEMA).parquet(source)
    out = tempfile.mkdtemp(prefix="cardrisk-velocity-out-")
    drain_to_parquet(stream_card_velocity(stream), out, tempfile.mkdtemp(prefix="cardrisk-velocity-ckpt-"))
    streamed = spark.read.parquet(out).collect()

    assert len(streamed) == len(ROWS)
    assert _norm(streamed) == _norm(batch)


def test_many_cards_share_groups_and_keep_their_own_state(spark):
    # Made-up cards: more than there are groups, two rows each in separate micro-batches, some without a time or number.
    rows = [(f"t{i:05}-{day}", f"c{i}" if i else None, 2**60 + i + day * 50_000 if i % 7 else None, float(i), f"m{(i + day) % 3}")
            for day in range(2) for i in range(1500)]
    source, out, progress = (tempfile.mkdtemp(prefix="cardrisk-velocity-") for _ in range(3))
    calls = []
    for day in range(2):
        spark.createDataFrame(rows[day * 1500 : day * 1500 + 1500], SCHEMA).coalesce(1).write.mode("append").parquet(source)
        stream = stream_card_velocity(spark.readStream.schema(SCHEMA).parquet(source))
        query = start_parquet_sink(stream, out, progress, available_now=True)
        query.awaitTermination()
        calls.append(query.lastProgress["stateOperators"][0]["numRowsTotal"])

    streamed = spark.read.parquet(out).collect()
    timed = spark.createDataFrame([r for r in rows if r[2] is not None], SCHEMA)
    assert {r.trans_num: r.unix_time for r in streamed} == {r[0]: r[2] for r in rows}
    assert all(r[c] is None for r in streamed if r.unix_time is None for c in VELOCITY_COLUMNS)
    assert _norm(r for r in streamed if r.unix_time is not None) == _norm(card_velocity(timed).collect())
    assert max(calls) <= GROUPS
