"""Reporting tables against plain versions, and compaction under readers.  All rows are made up here."""

import itertools
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cardrisk import schema as S
from cardrisk.plans.calibration import fit_calibration
from cardrisk.plans.reporting import consolidate, fraud_cube, generalised_holders
from cardrisk.streaming.compaction import compact, read_live_lake


def test_cube_adds_up_every_subtotal(spark):
    rng = random.Random(5)
    rows = [(str(i), rng.choice("abc"), rng.choice(["2025-01-03", "2025-02-01", "2025-02-30", None]), rng.choice(["NY", None]), rng.choice(["x", "X"]),
             rng.choice([None, 1.0, 2.5]), rng.choice([0, 0, 1, None])) for i in range(200)]
    got = {tuple(r)[:6]: tuple(r)[6:] for r in fraud_cube(spark.createDataFrame(rows, "trans_num string, cc_num string, trans_date string, state string, category string, amt double, is_fraud int")).collect()}
    want = defaultdict(list)
    month = {"2025-01-03": "2025-01-01", "2025-02-01": "2025-02-01"}
    for r in rows:
        keys = (month.get(r[2]), r[3], r[4])
        for total in itertools.product((False, True), repeat=3):
            want[(*total, *(None if t else k for t, k in zip(total, keys)))].append(r)
    assert len(got) == len(want)
    for key, group in want.items():
        fraud = [r for r in group if r[6] == 1]
        known = [r for r in group if r[6] is not None]
        out = next(v for k, v in got.items() if (*k[:3], str(k[3]) if k[3] else None, *k[4:]) == key)
        assert out == pytest.approx((len(group), len({r[1] for r in group}), sum(r[5] or 0 for r in group), len(fraud), len({r[1] for r in fraud}),
                                     sum(r[5] or 0 for r in fraud), len(fraud) / len(known) if known else None))


def test_consolidated_rows_come_from_the_first_source(spark):
    raw = lambda rows: spark.createDataFrame(rows, "trans_num string, amt string, is_fraud string, place int")
    history = raw([("a", "1", None, 0), ("a", "1", None, 0), (None, "9", "0", 0)])
    live = raw([("a", "2", None, 1), ("b", "30", None, 10), ("b", "3", None, 9)]).drop("is_fraud")
    files = raw([("a", "4", "x", 1), ("a", "4", "0", 3), ("a", "4", "1", 20), ("c", "5", "1", 1)])
    got = {r.trans_num: (r.source, r.amt, r.is_fraud) for r in consolidate([("history", history, []), ("live", live, ["place"]), ("files", files, ["place"])]).collect()}
    assert got == {"a": ("history", 1.0, 0), "b": ("live", 3.0, None), "c": ("files", 5.0, 1)}


def test_shared_facts_fit_at_least_five_cards(spark):
    rng = random.Random(3)
    rows = [(f"c{i}", rng.choice(["F", "M", None]), rng.choice(["1987-01-02", "1980-13-01", "1991-05-05"]), rng.choice(["10001", "10002", "20001", "30001"]), rng.choice(["NY", "TX"])) for i in range(90)]
    rows += [rows[0], ("odd", "U", "1901-01-01", "99999", "AK")]
    out = generalised_holders(spark.createDataFrame(rows, "cc_num string, gender string, dob string, zip string, state string")).collect()
    groups = defaultdict(set)
    for r in out:
        groups[r.gender, r.birth_decade, r.area].add(r.cc_num)
    assert len(out) == len({r.cc_num for r in out}) and all(len(g) >= 5 for g in groups.values()) and "odd" not in {r.cc_num for r in out}
    cards = {r[0]: r for r in rows}
    decade = {"1987-01-02": 1980, "1980-13-01": None, "1991-05-05": 1990, "1901-01-01": 1900}
    whole = defaultdict(set)
    for c, gender, dob, zip_code, _ in cards.values():
        whole[gender, decade[dob], zip_code].add(c)
    for key, members in whole.items():
        assert (groups.get(key) == members) == (len(members) >= 5)


def test_calibration_never_falls_and_keeps_the_total(spark):
    rows = [(s, y) for s, ys in {0.1: [0, 0, 1], 0.2: [0, 0], 0.5: [1, 0], 0.9: [1, 1, None]}.items() for y in ys]
    df = spark.createDataFrame(rows, "fraud_probability double, is_fraud int")
    model = fit_calibration(df)
    probe = spark.createDataFrame([(x,) for x in (0.0, 0.1, 0.2, 0.35, 0.5, 1.0)], "fraud_probability double")
    got = [r.true_probability for r in model.transform(probe).orderBy("fraud_probability").collect()]
    assert got == pytest.approx([0.2, 0.2, 0.2, 0.35, 0.5, 1.0])
    labelled = model.transform(df.where("is_fraud is not null"))
    assert labelled.agg(F.sum("true_probability")).first()[0] == pytest.approx(4)
    assert fit_calibration(df.where("is_fraud is null")) is None


def test_compaction_keeps_rows_and_lets_the_stream_go_on(spark, tmp_path):
    lake, versions = f"{tmp_path}/lake", f"{tmp_path}/versions"

    def add(*rows):
        df = spark.createDataFrame(rows, "trans_num string, trans_date string")
        df = df.select(*[F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in S.RAW_COLUMNS])
        df.repartition(3).write.mode("append").partitionBy("trans_date").parquet(lake)

    read = lambda: sorted(r.trans_num for r in read_live_lake(spark, lake, versions).collect())
    run = lambda: {r.trans_date: (r.n_rows, r.files_before, r.files_after) for r in compact(spark, lake, versions).collect()}
    days = ["2025-07-01", "2025-02-30", None]
    add(*[(f"a{i}", days[i % 3]) for i in range(30)], ("a0", days[0]))
    before = read()
    first = run()
    assert {d: (n, after) for d, (n, _, after) in first.items()} == {days[0]: (11, 1), days[1]: (10, 1), None: (10, 1)} and first[None][1] > 1
    assert read() == before and len(before) == 31
    assert run() == {d: (n, 1, 1) for d, (n, _, _) in first.items()}
    add(("b", days[0]))
    assert read() == sorted([*before, "b"])
    # A version without its marker is one that failed; readers never look at it.
    spark.createDataFrame([("x",)], "value string").write.text(f"{versions}/000009-failed/covers")
    assert read() == sorted([*before, "b"])
    assert run()[days[0]] == (12, 2, 1) and read() == sorted([*before, "b"])


def test_compaction_reads_dates_that_folder_names_escape(spark, tmp_path):
    lake, versions = f"{tmp_path}/lake", f"{tmp_path}/versions"
    dates = ["2025/03/04", "2025-07-01", "4 March 100%"]
    df = spark.createDataFrame([(f"{i}", dates[i % 3]) for i in range(12)], "trans_num string, trans_date string")
    df = df.select(*[F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in S.RAW_COLUMNS]).repartition(2)
    for n_rows in (4, 8):
        df.write.mode("append").partitionBy("trans_date").parquet(lake)
        assert {r.trans_date: (r.n_rows, r.files_after) for r in compact(spark, lake, versions).collect()} == {d: (n_rows, 1) for d in dates}
        assert read_live_lake(spark, lake, versions).count() == 3 * n_rows
