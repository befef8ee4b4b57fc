"""The text operators applied to the tables of a corpus folder.

Each job takes the session and the folder and returns one row per document,
page or query.  Texts and encoded ids appear as digests, so results stay small
and can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.llm import alignment, bytepair, codes, htmltext, language, leaks, neardup, quality, repeats, rules, tokenfiles, vectors, warc
from cardrisk.session import fresh_dir


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _sha256(column: str) -> Column:
    return F.sha2(F.coalesce(F.col(column).cast("binary"), F.lit(b"")), 256)


def predict_language(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them; ``held_out`` marks the rest."""
    docs = _table(spark, sf_dir, "documents")
    held_out = language.held_out(F.col("doc_id"))
    model = language.fit_languages(docs.where(~held_out))
    return language.identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Grades from the reviewers' marks: 0 for poor text, 1 for good but toxic text, 2 for good text."""
    good, toxic = F.col("quality") == 1, F.col("toxic") == 1
    return _table(spark, sf_dir, "labels").select("doc_id", F.when(~good, 0).when(good & toxic, 1).when(good & ~toxic, 2).alias("grade"))


def grade_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expected grade of every document and whether it is selected for training."""
    docs = _table(spark, sf_dir, "documents")
    return quality.grade_documents(docs, quality.fit_documents(docs, ratings(spark, sf_dir)))


def link_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least three quarters of their 5-word shingles."""
    return neardup.near_duplicates(_table(spark, sf_dir, "documents"))


def encode_byte_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digest of every document's ids, and the digest of what they decode to."""
    ranks = bytepair.read_ranks()
    both = bytepair.decode_ids(bytepair.encode_texts(_table(spark, sf_dir, "documents"), ranks), ranks)
    return both.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), _sha256("ids").alias("ids_sha256"), _sha256("decoded").alias("decoded_sha256"))


def extract_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article of every page."""
    return htmltext.extract_text(_table(spark, sf_dir, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def find_benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and how many items."""
    found = leaks.find_leaks(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))
    items = F.sha2(F.array_join("items", ",").cast("binary"), 256)
    return found.select("doc_id", "n_words", F.col("n_hit").cast("long"), F.size("items").cast("long").alias("n_items"), items.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def remove_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of every document, how many of them an earlier document has in runs of 50, and the digest of the others."""
    left = repeats.remove_repeats(_table(spark, sf_dir, "documents"))
    kept = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), "[\\t-\\r ]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(kept.cast("binary"), 256).alias("kept_sha256"))


def archive_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to web archives and list the records read back from them."""
    index = warc.write_archives(_table(spark, sf_dir, "pages"), fresh_dir(spark, "archives"))
    return warc.read_archives(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def write_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token files and list each document's place and checksum as read back."""
    folder = fresh_dir(spark, "tokens")
    tokenfiles.write_tokens(_table(spark, sf_dir, "documents"), folder, tokenfiles.read_tokenizer())
    return tokenfiles.read_tokens(spark, folder).select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def search_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return vectors.nearest_by_product(_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def compress_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A code of eight bytes for every vector, its squared error and that of its label, and the digest of the codebooks."""
    coded, books = codes.encode_vectors(_table(spark, sf_dir, "embeddings"))
    digest = F.lit(codes.codebook_digest(books)).alias("codebooks_sha256")
    return codes.label_errors(coded).select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", digest)


def align_tokenizers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How two tokenizers' tokens correspond in every document, and how common these links are in all of them."""
    files = alignment.read_vocabularies()
    aligned = alignment.align_texts(_table(spark, sf_dir, "documents"), files)
    # The written groups are larger than the texts, so only their digest goes on.
    aligned = aligned.withColumn("groups", F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)))
    return alignment.count_links(aligned, files).withColumnRenamed("groups", "groups_sha256")


def check_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts of every document and whether it passes the quality rules."""
    return rules.apply_rules(_table(spark, sf_dir, "documents"))
