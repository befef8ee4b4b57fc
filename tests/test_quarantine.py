"""Checked live messages and records about scored micro-batches.  All messages are made up here."""

import datetime
import json

import pytest
from cardrisk.streaming.scoring import RECORD_SCHEMA, score_and_record

START = datetime.datetime(2025, 7, 1)
SCHEMA = "msg_partition int, msg_offset long, msg_ts timestamp, msg_key binary, msg_value binary"


def _message(num="t", card="c", **more):
    return json.dumps({"trans_num": num, "cc_num": card, "amt": "1.50", "trans_date": "2025-07-01", "trans_time": "10:00:00", **more})


def _send(spark, folder, rows):
    """Append (partition, offset, minute, text) to a topic table as one file."""
    rows = [(p, o, START + datetime.timedelta(minutes=m), None, v.encode()) for p, o, m, v in rows]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/txn_messages.parquet")


def test_every_micro_batch_has_one_lasting_record(spark, tmp_path):
    columns = "trans_num string, is_fraud_predicted int, msg_ts timestamp"

    def send(*minutes):
        rows = [(str(m), int(m % 2 == 0), START + datetime.timedelta(minutes=m)) for m in minutes]
        spark.createDataFrame(rows, columns).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")

    def run():
        stream = spark.readStream.schema(columns).option("maxFilesPerTrigger", "1").parquet(f"{tmp_path}/in")
        score_and_record(stream, f"{tmp_path}/out")
        return sorted(spark.read.schema(RECORD_SCHEMA).parquet(f"{tmp_path}/out/records/batch=*").collect())

    send(1, 2, 4, 9)
    send(5)
    first = run()
    assert sorted((r.n_messages, r.n_alerts) for r in first) == [(1, 0), (4, 2)]
    send(6, 8)
    again = run()
    assert again[:2] == first and [r.batch_id for r in again] == [0, 1, 2] and again[2].n_alerts == 2
    for r in again:
        assert r.max_lag_s == pytest.approx((r.scored_at - r.first_msg_ts).total_seconds(), abs=1e-3)
    four = next(r for r in again if r.n_messages == 4)
    assert four.max_lag_s - four.median_lag_s == pytest.approx(120, abs=1e-3)
