"""From raw documents to token ids: filter, deduplicate, decontaminate and encode a corpus.

Every stage takes the documents that the one before kept and saves its own, so
a run can be inspected, and resumed from any stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.llm import bytepair, leaks, neardup, quality, repeats
from cardrisk.llm.frames import saved, small
from cardrisk.llm.jobs import ratings


def with_keys(docs: DataFrame) -> DataFrame:
    """Add ``_key``, a number of its own for every row.

    It is the document's id where that can be: the first row of a repeated id
    has it, further rows and those without an id get numbers from the top of the
    range.  Only rows of the latter kinds are saved, so that their numbers last.
    """
    unclear = docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1 or doc_id is null")
    unclear = saved(unclear.select(F.col("doc_id").alias("_id")), "unclear-ids")
    if unclear.isEmpty():
        return docs.withColumn("_key", F.col("doc_id"))
    ids, same = small(unclear), F.col("doc_id").eqNullSafe(F.col("_id"))
    rest = saved(docs.join(ids, same, "left_semi").withColumn("_row", F.monotonically_increasing_id()), "unclear-rows")
    first = saved(rest.where("doc_id is not null").groupBy("doc_id").agg(F.min("_row").alias("_row")).select("_row", F.col("doc_id").alias("_key")), "first-rows")
    rest = rest.join(small(first), "_row", "left").withColumn("_key", F.coalesce("_key", F.lit(2**63 - 1) - F.col("_row")))
    clear = docs.join(ids, same, "left_anti").withColumn("_key", F.col("doc_id"))
    return clear.unionByName(rest.select(clear.columns))


def _without(keyed: DataFrame, found: DataFrame, label: str) -> DataFrame:
    """The documents whose key is not among the ``doc_id`` of ``found``."""
    return keyed.join(saved(found.select(F.col("doc_id").alias("_key")), label), "_key", "left_anti").drop("_key")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are unlikely to be rated good and free of toxic words."""
    keyed = with_keys(docs)
    graded = quality.grade_documents(keyed, quality.fit_documents(docs, ratings(spark, sf_dir)), id_col="_key")
    return _without(keyed, graded.where("not selected"), "rejected").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each id, and of each group of near-duplicates the document with the smallest id."""
    keyed = with_keys(docs).where("doc_id is null or doc_id = _key")
    groups = neardup.near_duplicates(keyed, id_col="_key")
    return _without(keyed, groups.where("doc_id <> component_id"), "duplicates").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words and more that an earlier document has; ``n_chars`` follows the text."""
    keyed = with_keys(docs)
    cut = repeats.remove_repeats(keyed, id_col="_key").select(F.col("doc_id").alias("_key"), F.col("text").alias("_kept"))
    both = cut.join(small(keyed.drop("text", "n_chars")), "_key")
    return both.withColumns({"text": F.col("_kept"), "n_chars": F.length("_kept").cast("long")}).select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item."""
    keyed = with_keys(docs)
    found = leaks.find_leaks(keyed, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_col="_key")
    return _without(keyed, found.where("n_hit > 0"), "leaking").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every remaining document, packed as unsigned 32-bit integers."""
    return bytepair.encode_texts(docs, bytepair.read_ranks()).withColumn("n_tokens", (F.length("ids") / 4).cast("long"))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("repeated_passages", cut_repeats),
    ("benchmark_leaks", drop_leaks),
    ("byte_pairs", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a corpus folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
