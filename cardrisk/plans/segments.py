"""Segment jobs over the card-holder records and the segment rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardrisk.operators import segments as G
from cardrisk.plans.features import typed_history
from cardrisk.sources.lake import read_table

AS_OF = "2025-07-01"


def assign_segment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each card holder's first matching segment (null for leftovers)."""
    return G.assign_segment(read_table(spark, data_dir, "card_holders"), read_table(spark, data_dir, "segment_rules"), AS_OF)


def segment_overlaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card holders that match more than one rule."""
    return G.segment_overlaps(read_table(spark, data_dir, "card_holders"), read_table(spark, data_dir, "segment_rules"), AS_OF)


def segment_spending_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category shares and amount statistics per recomputed segment."""
    assigned = assign_segment_job(spark, data_dir)
    txns = typed_history(spark, data_dir, ["cc_num", "category", "amt"])
    return G.segment_spending(txns, assigned)
