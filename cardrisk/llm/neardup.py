"""Near-duplicate documents by an exact similarity join on word shingles.

Two documents are linked when the Jaccard similarity of their shingle sets
reaches a given percentage.  The join works on parity sketches.  Each shingle
flips one place of a sketch, so a place tells whether an odd number of shingles
fell on it, and two sketches differ in at most as many places as the sets
differ in shingles.  Similar sets differ in few shingles, so some blocks of
their sketches must agree: documents that share a block are candidates, and the
Hamming distance of small dense sketches and the exact sets decide.

How blocks are cut depends on the size band of the set.  A document near the
upper end of its band also carries the blocks of the next band, so partners on
both sides of a limit meet.  Of a large set's blocks a fixed 64 are compared; at
the lowest accepted similarity a pair shares about a third of them, and shares
fewer than three once in tens of millions of pairs.  Sets of up to 64
shingles compare every shingle.

Work stays in proportion to the documents however large a group of copies is:

* equal sets become one before anything is joined;
* shingles that no other candidate holds bound how similar a document can be to
  any other, which removes nearly all documents that only share a passage;
* in each block the members are first compared with the member nearest to the
  others.  Those that this leaves in a component of their own look for further
  partners by their rarest shingles, not among all members.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.llm.components import components
from cardrisk.llm.frames import intermediates, map_texts, named, ragged, saved, small
from cardrisk.llm.words import BLOCK, encode, mix, shingle_sets

BLOCKS = 64
_DENSE_BITS = 4096
_SALT = np.uint64(0xC2B2AE3D27D4EB4F)


def _band(size: int) -> int:
    """Number of the size band: 0 up to 64 shingles, then one for every doubling."""
    return max(0, (size - 1).bit_length() - 6) if size else 0


def _blocks(shingles: np.ndarray, band: int, percent: int) -> np.ndarray:
    """Keys of the compared blocks of the band's parity sketch; blocks on which nothing fell have none.

    Less similar sets differ in more shingles, so their blocks are half as wide.
    """
    if band == 0:
        return mix(shingles ^ _SALT)
    parts = max(BLOCKS, 1 << (band + (4 if percent >= 75 else 5)))
    own = shingles[: np.searchsorted(shingles, np.uint64(min(2**64 - 1, (BLOCKS << 64) // parts)))]
    place = (own >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
    starts = np.flatnonzero(np.diff(place, prepend=np.uint64(2**32)))
    if not len(starts):
        return own
    parity = np.bitwise_xor.reduceat(mix(own ^ _SALT), starts)
    return mix(parity + place[starts] * _SALT + np.uint64(band))


def block_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Block keys in the set's own band and, if a partner could lie there, in the next one."""
    band = _band(len(shingles))
    keys = _blocks(shingles, band, percent)
    if _band(len(shingles) * 100 // percent) > band:
        keys = np.concatenate([keys, _blocks(shingles, band + 1, percent)])
    return keys


def least_shared(size: int, percent: int) -> int:
    """How many blocks a set shares with any partner: three of the 64, or the needed part of all its shingles."""
    return 3 if _band(size * 100 // percent) else -(-size * percent // 100)


def dense_sketch(shingles: np.ndarray) -> np.ndarray:
    """4,096 parity bits in 64 long values."""
    odd = np.bincount((shingles & np.uint64(_DENSE_BITS - 1)).astype(np.int64), minlength=_DENSE_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _join_lists(lists: list[np.ndarray]) -> pa.Array:
    flat = np.concatenate(lists) if lists else np.zeros(0, np.uint64)
    return ragged(flat.view(np.int64), [len(x) for x in lists], pa.int64())


def _near(x: str, y: str, total: Column, percent: int) -> Column:
    """Whether two sketches differ in no more places than similar sets of this total size can."""
    distance = F.expr(f"aggregate(zip_with({x}, {y}, (x, y) -> bit_count(x ^ y)), 0, (s, x) -> s + x)")
    return distance * (100 + percent) <= total * (100 - percent)


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets are similar enough: Hamming distance first, then the exact intersection."""
    side = lambda s: sets.select(*(F.col(c).alias(f"{s}_{c}") for c in ("doc", "size", "dense", "shingles")))
    both = pairs.join(side("a"), F.col("a") == F.col("a_doc")).join(side("b"), F.col("b") == F.col("b_doc"))
    common = F.size(F.array_intersect("a_shingles", "b_shingles"))
    total = F.col("a_size") + F.col("b_size")
    return both.where(_near("a_dense", "b_dense", total, percent)).where(common * 100 >= (total - common) * percent).select("a", "b")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 75) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id that links lead to, the document's own
    included.  Words are runs of anything but ASCII white space, with A-Z in
    lower case.  A text with fewer than ``words`` words has its whole sequence
    as its only shingle; null, empty and blank texts have none and are linked
    with nothing.  ``percent`` is the lowest similarity that links, from 60 up.
    """
    if not 60 <= percent <= 100:
        raise ValueError("percent must lie between 60 and 100")
    texts = docs.select(named(id_col).cast("long").alias("doc"), named(text_col).alias("text"))
    with intermediates(docs.sparkSession):
        return saved(_grouped(texts, words, percent), "groups", keep=True)


def _grouped(texts: DataFrame, words: int, percent: int) -> DataFrame:
    def sketch(ids, texts):
        sets = shingle_sets(encode(texts, lower=True), words)
        total = [int(s.sum()) if len(s) else 0 for s in sets]
        other = [int(mix(s).sum()) if len(s) else 0 for s in sets]
        signed = lambda x: np.array(x, np.uint64).view(np.int64)
        return ids, [len(s) for s in sets], [least_shared(len(s), percent) for s in sets], signed(total), signed(other), _join_lists([block_keys(s, percent) for s in sets])

    schema = pa.schema([("doc", pa.int64()), ("size", pa.int32()), ("least", pa.int32()), ("sum_a", pa.int64()), ("sum_b", pa.int64()), ("blocks", pa.list_(pa.int64()))])
    sketches = saved(map_texts(texts, sketch, schema, size=BLOCK), "sketches")

    same = ["size", "sum_a", "sum_b"]
    copies = saved(sketches.where("size > 0").groupBy(*same).agg(F.min("doc").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "copies")
    sizes = sketches.where("size > 0").select("doc", *same, F.size("blocks").alias("blocks"), "least")
    single = saved(sizes.join(small(copies), same, "left").where("first is null or first = doc").drop("first"), "distinct-sets")
    # Blocks are counted by set, not by document, so copies don't hide that a set stands alone.
    held = sketches.select(F.explode("blocks").alias("block"), F.col("sum_a").alias("set")).groupBy("block").agg(F.min("set").alias("sum_a"), F.max("set").alias("other"))
    alone = held.where("sum_a = other").groupBy("sum_a").agg(F.count("*").alias("alone"))
    possible = single.join(alone, "sum_a", "left").where(F.col("blocks") - F.coalesce("alone", F.lit(0)) >= F.col("least")).select("doc")
    return _with_components(texts, single, saved(possible, "possible"), sketches, copies, same, words, percent)


def _rare_partners(apart: DataFrame, sets: DataFrame, label: DataFrame, percent: int) -> DataFrame:
    """Pairs of a document in ``apart`` with one of another component that holds one of its rarest shingles.

    Partners of sizes s and p share at least percent/(100 + percent) * (s + p)
    shingles.  So the rarest one they share stands, in both, before the place
    after which fewer are left; the later its place, the smaller the partner.
    Sketches folded to 512 bits refute most pairs before they are made.
    """
    held = sets.select("doc", "size", "alone", F.explode("shingles").alias("shingle"))
    counts = held.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    place = F.col("alone") + F.row_number().over(Window.partitionBy("doc").orderBy("n", "shingle")) - 1
    most = F.floor((F.col("size") - F.col("place")) * (100 + percent) / percent - F.col("size"))
    rare = held.join(counts, "shingle").withColumn("place", place).withColumn("most", most)
    rare = saved(rare.where(F.col("most") * 100 >= F.col("size") * percent).select("doc", "size", "most", "shingle"), "rare-shingles")
    rare = rare.join(small(saved(sets.select("doc", "folded"), "folded-sketches"), 200_000), "doc")
    lone = rare.join(small(apart), "doc", "left_semi").select("shingle", *(F.col(c).alias(f"a_{c}") for c in ("doc", "size", "most", "folded"))).withColumnRenamed("a_doc", "a")
    met = lone.join(rare, "shingle").where("doc <> a and size <= a_most and a_size <= most").where(_near("folded", "a_folded", F.col("size") + F.col("a_size"), percent)).select("a", F.col("doc").alias("b")).distinct()
    for end in ("a", "b"):
        met = met.join(label.select(F.col("node").alias(end), F.col("component").alias(f"{end}_component")), end, "left")
    met = met.where(F.coalesce("a_component", "a") != F.coalesce("b_component", "b"))
    return met.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _with_components(texts, single, possible, sketches, copies, same, words, percent) -> DataFrame:
    def whole(ids, texts):
        sets = shingle_sets(encode(texts, lower=True), words)
        dense = np.stack([dense_sketch(s) for s in sets])
        folded = np.bitwise_xor.reduce(dense.reshape(-1, 8, 8), axis=1)
        blocks = _join_lists([block_keys(s, percent) for s in sets])
        return ids, [len(s) for s in sets], blocks, _join_lists(sets), ragged(dense.ravel(), [64] * len(sets), pa.int64()), ragged(folded.ravel(), [8] * len(sets), pa.int64())

    schema = pa.schema([("doc", pa.int64()), ("size", pa.int32()), ("blocks", pa.list_(pa.int64())), ("shingles", pa.list_(pa.int64())), ("dense", pa.list_(pa.int64())), ("folded", pa.list_(pa.int64()))])
    with intermediates(texts.sparkSession):
        sets = saved(map_texts(texts.join(small(possible), "doc", "left_semi"), whole, schema, size=BLOCK), "sets")
        held = sets.select("doc", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.count("*").alias("n"), F.min("doc").alias("doc"))
        alone = small(saved(held.where("n = 1").groupBy("doc").agg(F.count("*").alias("alone")), "own-shingles"))
        # A partner of size p holds at most (size - alone) of the shingles, and needs percent/(100 + percent) * (size + p).
        largest = F.floor(((F.col("size") - F.col("alone")) * (100 + percent) / percent) - F.col("size"))
        sets = sets.join(alone, "doc", "left").fillna(0, ["alone"]).withColumn("largest", largest)
        sets = saved(sets.where(F.col("largest") * 100 >= F.col("size") * percent), "candidates", keep=True)

    members = sets.select("doc", "size", "alone", "largest", F.explode("blocks").alias("block"))
    centre = members.groupBy("block").agg(F.min(F.struct("alone", "doc", "size", "largest")).alias("c"), F.count("*").alias("n"), F.min("size").alias("least")).where("n > 1")
    members = saved(members.join(centre, "block"), "blocks")

    def fits(size, largest, other, other_largest):
        return f"{size} <= {other_largest} and {other} <= {largest}"

    first = members.where("doc <> c.doc").where(fits("size", "largest", "c.size", "c.largest"))
    links = saved(_similar(first.select(F.col("doc").alias("a"), F.col("c.doc").alias("b")).distinct(), sets, percent), "links")
    label = saved(components(links), "components")

    labelled = members.join(label.withColumnRenamed("node", "doc"), "doc", "left").withColumn("component", F.coalesce("component", "doc"))
    labelled = labelled.join(label.select(F.col("node").alias("centre"), F.col("component").alias("main")), F.col("c.doc") == F.col("centre"), "left")
    apart = labelled.where(F.col("component") != F.coalesce("main", "c.doc")).where("largest >= least").select("doc").distinct()
    more = saved(_similar(_rare_partners(saved(apart, "apart"), sets, label, percent), sets, percent), "links")
    if not more.isEmpty():
        label = saved(components(links.unionByName(more)), "components")

    final = single.select("doc", *same).join(label.withColumnRenamed("node", "doc"), "doc").select(*same, "component")
    final = final.groupBy(*same).agg(F.min("component").alias("component"))
    final = copies.join(final, same, "full").select(*same, F.coalesce("component", "first").alias("component"))
    out = sketches.select("doc", *same).join(small(saved(final, "labels")), same, "left")
    return out.select(F.col("doc").alias("doc_id"), F.col("size").cast("long").alias("n_shingles"), F.coalesce("component", "doc").alias("component_id"))
