"""The star schema keeps its keys over loads.  The transactions are made up here."""

from pyspark.sql import functions as F

from cardrisk.plans.warehouse import transaction_star_schema_job
from cardrisk.schema import CUSTOMER_COLUMNS, RAW_COLUMNS


def _write(spark, folder, rows):
    df = spark.createDataFrame(rows, "trans_num string, cc_num string, merchant string, category string, trans_date string, amt string, is_fraud string")
    df.select(*[F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in RAW_COLUMNS]).write.mode("append").parquet(f"{folder}/txn_lake.parquet")


def test_keys_stand_for_exact_texts_and_last(spark, tmp_path):
    folder = str(tmp_path)
    holder = spark.createDataFrame([("1", "Ann"), ("1", "Ann"), ("9", "Bo")], "cc_num string, first string")
    holder.select(*[F.col(c) if c in holder.columns else F.lit("x").alias(c) for c in CUSTOMER_COLUMNS]).write.parquet(f"{folder}/card_holders.parquet")
    _write(spark, folder, [("t1", "1", "Shop", "a", "2025-02-28", "1.5", "0"), ("t1", "1", "Shop", "a", "2025-02-28", "1.5", "0"),
                           ("t2", "2", "shop", "A", "2025-02-30", "x", None), ("t3", "2", None, "a", None, "2", "1")])
    load = lambda: {r.trans_num: r for r in transaction_star_schema_job(spark, folder).collect()}
    one = load()
    assert len(one) == 3 and (one["t1"].date_key, one["t2"].date_key, one["t3"].date_key) == (20250228, None, None)
    assert one["t1"].merchant_key != one["t2"].merchant_key and one["t3"].merchant_key is None
    assert one["t1"].category_key == one["t3"].category_key != one["t2"].category_key
    _write(spark, folder, [("t4", "0", " Shop", "a", "2025-03-01", "1", "0")])
    two = load()
    assert {k: two[k] for k in one} == one and len(two) == 4
    for name, key in (("card", "card_key"), ("merchant", "merchant_key"), ("category", "category_key"), ("date", "date_key")):
        keys = [r[key] for r in spark.table(f"dim_{name}").collect()]
        assert len(keys) == len(set(keys)) and set(keys) == {r[key] for r in two.values()} - {None}
    cards = {r.cc_num: r["first"] for r in spark.table("dim_card").collect()}
    assert cards == {"0": None, "1": "Ann", "2": None}
