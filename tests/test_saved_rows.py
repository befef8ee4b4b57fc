"""Saved rows are read by column, and small sides of joins leave the large side where it is.  All rows are made up here."""

import pytest
from cardrisk.operators import ordering
from cardrisk.operators.ordering import number_by_time, split_first, time_split
from cardrisk.operators.records import exclude_fraud_days
from cardrisk.plans import modeling, training
from cardrisk.session import cut_lineage


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def no_size_hints(spark):
    """Joins as Spark plans them when it can't tell that a side is small."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_saved_rows_are_read_by_column(spark):
    saved = cut_lineage(spark.range(9).selectExpr("id", "cast(id as string) as text", "cast(null as double) as gap"))
    assert "ReadSchema: struct<id:bigint>" in _plan(saved.select("id"))
    assert sorted(map(tuple, saved.collect())) == [(i, str(i), None) for i in range(9)]


def test_numbering_shuffles_whole_rows_once(spark, no_size_hints):
    df = spark.range(50).selectExpr("id % 7 as unix_time", "cast(id as string) as trans_num", "id as payload")
    shuffles = [line for line in _plan(number_by_time(df)).splitlines() if "Exchange hashpartitioning(_key" in line]
    assert len(shuffles) == 2  # the rows and the offsets they are joined with


def test_offsets_of_numbered_rows_are_few(spark):
    df = spark.range(4000).selectExpr("id * 7 % 4000 as unix_time", "cast(id as string) as trans_num")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")
    try:
        numbered = number_by_time(df)
        assert "SortMergeJoin" not in _plan(numbered)
        assert all(r.row_index == r.unix_time + 1 for r in numbered.collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_full_hours_are_numbered_in_parts(spark, monkeypatch):
    rows = [(None if i % 5 == 0 else i * 37 % 9000, f"{i * 13 % 100:03d}") for i in range(300)]
    df = spark.createDataFrame(rows, "unix_time long, trans_num string")
    key = lambda r: (r[0] is not None, r[0] or 0, r[1])
    for most in (1 << 18, 70, 10):
        monkeypatch.setattr(ordering, "MOST_TOGETHER", most)
        got = sorted((r.row_index, r.unix_time, r.trans_num) for r in number_by_time(df).collect())
        assert [r[0] for r in got] == list(range(1, 301)) and [r[1:] for r in got] == sorted(rows, key=key)


def test_earlier_splits_are_those_of_the_earlier_rows(spark):
    rows = spark.createDataFrame([(None if i % 11 == 0 else i * 7 % 60, f"{i % 40:02d}") for i in range(90)], "unix_time long, trans_num string")
    known = rows.where("unix_time is null or unix_time <= 31")
    key = lambda df: sorted((r.row_index, r.trans_num, r.split) for r in df.collect())
    assert key(split_first(time_split(rows), known.count())) == key(time_split(known))


def test_models_share_one_feature_table(spark, small_dir):
    assert modeling.model_features(spark, small_dir) is modeling.model_features(spark, small_dir)


def test_features_get_their_split_without_a_shuffle_of_their_own(spark, small_dir, monkeypatch):
    plans = []
    monkeypatch.setattr(training, "cut_lineage", lambda df: plans.append(_plan(df)) or df)
    training.split_features(spark, small_dir)
    # One for the cards' windows; the row number would need another.
    assert plans[-1].count("REPARTITION_BY_COL") == 1 and "row_number" not in plans[-1] and "_key" not in plans[-1]
