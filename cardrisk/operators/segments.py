"""Spending segments: rule matching by gender, age band and population band.

Rules (one row per segment, ordered by priority) are gathered into one array
per gender, which joins the card holders on gender and is filtered there by
age and population.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from cardrisk.functions.calendar import completed_years, parse_date
from cardrisk.functions.parse import parse_int

RULE_TYPE = "struct<priority:int,name:string,gender:string,age_min:double,age_max:double,pop_min:double,pop_max:double>"
RULE_FIELDS = ["priority", "name", "gender", "age_min", "age_max", "pop_min", "pop_max"]


def with_age(holders: DataFrame, as_of: str = "2025-07-01") -> DataFrame:
    """Completed years from ``dob`` to ``as_of``; null for a missing or invalid date."""
    birth = parse_date(F.col("dob"))
    return holders.withColumn("age", completed_years(birth, F.to_date(F.lit(as_of))))


def matching_rules(holders: DataFrame, rules: DataFrame, as_of: str = "2025-07-01") -> DataFrame:
    """Card holders with ``age``, ``city_pop_typed`` and ``matches``, the matching rules by priority."""
    by_gender = rules.groupBy("gender").agg(F.array_sort(F.collect_list(F.struct(*RULE_FIELDS))).alias("_rules"))
    df = with_age(holders, as_of).withColumn("_pop", parse_int(F.col("city_pop")))
    age, pop, gender = F.col("age"), F.col("_pop"), F.col("gender")

    def matches(r: Column) -> Column:
        return (
            (gender == r["gender"]) & age.isNotNull() & pop.isNotNull()
            & (r["age_min"] <= age) & ((r["age_max"] < 0) | (age < r["age_max"]))
            & (r["pop_min"] <= pop) & ((r["pop_max"] < 0) | (pop < r["pop_max"]))
        )

    df = df.join(by_gender, "gender", "left").select(*df.columns, "_rules")
    found = F.filter("_rules", lambda r: F.coalesce(matches(r), F.lit(False)))
    return df.withColumn("matches", F.coalesce(found, F.array_compact(F.array(F.lit(None).cast(RULE_TYPE))))).drop("_rules")


def assign_segment(holders: DataFrame, rules: DataFrame, as_of: str = "2025-07-01") -> DataFrame:
    """cc_num, age and the segment of the first matching rule (null for a leftover)."""
    df = matching_rules(holders, rules, as_of)
    return df.select("cc_num", "age", F.try_element_at(F.col("matches"), F.lit(1))["name"].alias("segment"))


def leftovers(assigned: DataFrame) -> DataFrame:
    """Card holders that match no rule."""
    return assigned.filter(F.col("segment").isNull())


def segment_overlaps(holders: DataFrame, rules: DataFrame, as_of: str = "2025-07-01") -> DataFrame:
    """Card holders matching two or more rules, with the rule names by priority."""
    df = matching_rules(holders, rules, as_of)
    names = F.transform(F.col("matches"), lambda r: r["name"])
    return df.select("cc_num", names.alias("rule_names"), F.size("matches").cast("int").alias("n_rules")).filter(
        F.col("n_rules") >= 2
    )


def segment_spending(txns: DataFrame, assigned: DataFrame, amount: str = "amt") -> DataFrame:
    """Per segment and category: rows, share of the segment, amount mean and spread.

    Transactions take their card's segment by a left join on the card text;
    unknown or unassigned cards fall in the null segment.  The join is left
    to adaptive execution, which splits a very busy card's partition.
    """
    seg = assigned.select("cc_num", "segment")
    joined = txns.join(seg, on="cc_num", how="left")
    counts = joined.groupBy("segment", "category").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(amount).alias("amt_mean"),
        F.stddev_samp(amount).alias("amt_stdev"),
        F.count(amount).alias("_n_amt"),
    )
    from pyspark.sql import Window

    total = F.sum("n").over(Window.partitionBy("segment"))
    return counts.select(
        "segment", "category", "n", (F.col("n") / total).alias("share"), "amt_mean",
        F.when(F.col("_n_amt") >= 2, F.col("amt_stdev")).alias("amt_stdev"),
    )
