"""Publishing and batch jobs: what they write can be read back, and nothing is sent twice."""

import json

import pytest

from cardrisk import schema as S
from cardrisk.functions.messages import decode_values
from cardrisk.plans import ingest


@pytest.fixture
def shards(spark, tmp_path):
    """Adds made-up shard files (name, data lines) to a table of lines."""

    def add(*files):
        rows = [(name, i, line) for name, lines in files for i, line in enumerate(["|".join(S.RAW_COLUMNS), *lines], 1)]
        lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
        lines.coalesce(1).write.mode("append").parquet(f"{tmp_path}/shard_lines.parquet")
        return str(tmp_path)

    return add


def line(**fields):
    return "|".join(fields.get(c, "") for c in S.RAW_COLUMNS)


def test_live_batches_survive_their_files(spark, shards):
    odd = line(trans_num="1", trans_date="2025-07-01", merchant=' "quoted\\', city=" spaced ")
    undated = line(trans_num="2", is_fraud="0")
    busy = [line(trans_num=str(i), trans_date="2025-07-02") for i in range(510)]
    rows = ingest.prepare_live_batches_job(spark, shards(("a.csv", [odd, undated, "too|short", *busy]))).collect()
    first = next(r for r in rows if r.batch_date == "2025-07-01")
    assert (first.merchant, first.city, first.street) == (' "quoted\\', " spaced ", None)
    assert [r.trans_num for r in rows if r.batch_date is None] == ["2"]
    assert sum(r.batch_date == "2025-07-02" for r in rows) == 500


def test_published_history_decodes_to_its_rows(spark, small_dir):
    sent = ingest.publish_history_messages_job(spark, small_dir)
    rows = ingest.history(spark, small_dir)
    got = decode_values(sent).select(*S.RAW_COLUMNS)
    assert got.exceptAll(rows).isEmpty() and rows.exceptAll(got).isEmpty()
