"""The JSON message codec checked by exact round trips on rows built here.

The rows are made up for these tests: nulls, quotes, backslashes, newlines,
non-ASCII text and an empty string; two values are not JSON objects.
"""

from cardrisk import schema as S
from cardrisk.functions.messages import decode_values, encode_rows
from cardrisk.operators.features import row_features


def _rows():
    base = {c: f"{c}-v" for c in S.RAW_COLUMNS}
    odd = [
        {},
        {"first": None, "last": None, "merchant": None},
        {"merchant": 'Café "Le Bon" \\ Co', "street": "line one\nline two", "job": ""},
        {"city": "東京", "state": "Åland"},
    ]
    return [tuple({**base, **o}.get(c) for c in S.RAW_COLUMNS) for o in odd]


def test_encode_then_decode_is_exact(spark):
    rows = _rows()
    schema = ", ".join(f"`{c}` string" for c in S.RAW_COLUMNS)
    df = spark.createDataFrame(rows, schema)
    back = decode_values(encode_rows(df)).collect()

    def key(row):
        return tuple((v is None, v or "") for v in row)

    assert sorted(map(tuple, back), key=key) == sorted(rows, key=key)


def test_values_that_are_not_objects_give_all_null_rows(spark):
    # Made-up broken messages: cut off, not JSON, and JSON null.
    bad = spark.createDataFrame([(b'{"trans_num": "t1", "amt": "1',), (b"not json",), (b"null",),
                                 (b'{"trans_num": "t2"}',)], "msg_value binary")
    out = decode_values(bad).collect()
    assert len(out) == 4
    kept = [r for r in out if r["trans_num"] == "t2"]
    assert len(kept) == 1 and all(kept[0][c] is None for c in S.RAW_COLUMNS if c != "trans_num")
    assert sum(1 for r in out if all(r[c] is None for c in S.RAW_COLUMNS)) == 3


def test_text_is_parsed_once_however_many_features_use_it(spark):
    messages = spark.createDataFrame([(bytearray(b'{"lat": "1.5"}'),)], "msg_value binary")
    plan = row_features(decode_values(messages))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1
