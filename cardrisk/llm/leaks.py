"""Finding benchmark items inside training documents.

An item counts as present when a document holds one of its windows: ten of its
words in a row, or all of them if it has fewer.  To hold a window, a document
must hold each of its short shingles, so it is enough to look for the rarest.
Shingles are therefore counted over all documents, each window is filed under
its rarest one, and windows with a shingle that no document has are dropped.
Where a document has a filed shingle, the window's place follows from the
shingle's place in it; it must lie within the document and match word by word.

Workers test shingles and windows against bit maps of a fixed 2 MB, whatever the
benchmark's size.  A join with the benchmark's own windows then settles every
hit, so a full bit map would cost time but never change a result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.llm.frames import map_texts, named, ragged, saved
from cardrisk.llm.words import NOT_ALNUM, encode, split_words, windows

SHINGLE = 3
_MAP_BITS = 24


def _bit_map(values: DataFrame) -> np.ndarray:
    """A map of 2**24 bits with those of all values of the only column set; at most 2**18 rows reach the driver."""
    bit = values.select((F.col(values.columns[0]).bitwiseAND((1 << _MAP_BITS) - 1)).alias("bit"))
    words = bit.groupBy(F.shiftright("bit", 6).alias("at")).agg(F.expr("bit_or(shiftleft(1L, cast(bit & 63 as int)))").alias("bits")).collect()
    out = np.zeros(1 << (_MAP_BITS - 6), np.int64)
    for r in words:
        out[r["at"]] = r["bits"]
    return out.view(np.uint8)


def _in_map(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    low = hashes & np.uint64((1 << _MAP_BITS) - 1)
    return (bits[low >> np.uint64(3)] >> (low & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _item_windows(items: DataFrame, window: int) -> DataFrame:
    """Every window of every item with its shingles in order."""

    def work(ids, texts):
        data = split_words(encode(texts, lower=True), NOT_ALNUM)
        out, lists = [], []
        for i, item in enumerate(ids):
            own = data.hashes[data.first[i] : data.first[i + 1]]
            width = min(window, len(own))
            if not width:
                continue
            shingles = windows(own, min(SHINGLE, width))
            for at, whole in enumerate(windows(own, width).view(np.int64)):
                out.append((item, width, whole))
                lists.append(shingles[at : at + max(1, width - SHINGLE + 1)].view(np.int64))
        item, width, whole = zip(*out) if out else [()] * 3
        return item, width, whole, ragged(np.concatenate(lists) if lists else np.zeros(0, np.int64), [len(x) for x in lists], pa.int64())

    return map_texts(items, work, pa.schema([("item", pa.string()), ("width", pa.int32()), ("whole", pa.int64()), ("shingles", pa.list_(pa.int64()))]))


def find_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", window: int = 10) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurring window) and ``items`` (their ids as text, sorted).

    Words are runs of letters, digits and non-ASCII characters, with A-Z in
    lower case.  Null texts and texts without words hold nothing, and such
    items are found nowhere.  Items with equal texts are all reported.
    """
    texts = docs.select(named(id_col).cast("long").alias("doc"), named(text_col).alias("text"))
    wanted = saved(_item_windows(items.select(named(item_col).cast("string"), named(item_text_col)), window), "item-windows")
    widths = sorted(r["width"] for r in wanted.select("width").distinct().collect())
    sizes = sorted({min(SHINGLE, w) for w in widths})
    send = docs.sparkSession.sparkContext.broadcast
    present = send(_bit_map(wanted.select(F.explode("shingles"))))

    def count(ids, texts):
        words = split_words(encode(texts, lower=True), NOT_ALNUM)
        grams = [windows(words.hashes, n) for n in sizes]
        found, n = np.unique(np.concatenate([g[_in_map(present.value, g)] for g in grams]) if grams else np.zeros(0, np.uint64), return_counts=True)
        return found.view(np.int64), n

    counts = map_texts(texts, count, pa.schema([("shingle", pa.int64()), ("n", pa.int64())])).groupBy("shingle").agg(F.sum("n").alias("n"))
    each = wanted.select("width", "whole", "shingles").distinct().select("width", "whole", F.posexplode("shingles").alias("place", "shingle"))
    rarest = each.join(saved(counts, "shingle-counts"), "shingle", "left").fillna(0, ["n"]).groupBy("width", "whole").agg(F.min(F.struct("n", "shingle", "place")).alias("key"))
    filed = saved(rarest.where("key.n > 0").select("width", "whole", "key.shingle", "key.place"), "filed-windows")
    keys, wholes = send(_bit_map(filed.select("shingle"))), send(_bit_map(filed.select("whole")))
    shapes = [(r["width"], r["place"]) for r in filed.select("width", "place").distinct().orderBy("width", "place").collect()]

    def search(ids, texts):
        words = split_words(encode(texts, lower=True), NOT_ALNUM)
        last = np.repeat(words.first[1:], words.counts)
        begin = np.repeat(words.first[:-1], words.counts)
        hits = {n: np.flatnonzero(_in_map(keys.value, windows(words.hashes, n))) for n in {min(SHINGLE, w) for w, _ in shapes}}
        starts, found, width = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for w in sorted({w for w, _ in shapes}):
            at = np.unique(np.concatenate([s[(s >= begin[h]) & (s + w <= last[h])] for h in [hits[min(SHINGLE, w)]] for p in [p for v, p in shapes if v == w] for s in [h - p]]))
            whole = windows(words.hashes, w)[at]
            ok = _in_map(wholes.value, whole)
            starts.append(at[ok])
            found.append(whole[ok])
            width.append(np.full(ok.sum(), w))
        start, whole, width = np.concatenate(starts), np.concatenate(found), np.concatenate(width)
        order = np.argsort(start, kind="stable")
        start, whole, width = start[order], whole[order], width[order]
        owner = np.searchsorted(words.first, start, "right") - 1
        n = np.bincount(owner, minlength=len(ids))
        return ids, words.counts, ragged(start - words.first[owner], n, pa.int32()), ragged(width, n, pa.int32()), ragged(whole.view(np.int64), n, pa.int64())

    schema = pa.schema([("doc", pa.int64()), ("n_words", pa.int64()), ("start", pa.list_(pa.int32())), ("width", pa.list_(pa.int32())), ("whole", pa.list_(pa.int64()))])
    searched = saved(map_texts(texts, search, schema), "window-hits")
    hits = searched.select("doc", F.explode(F.arrays_zip("start", "width", "whole")).alias("h")).select("doc", "h.*")
    hits = saved(hits.join(filed.select("width", "whole"), ["width", "whole"]), "leaks")

    before = Window.partitionBy("doc").orderBy("start", "width").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("width")
    new = hits.distinct().select("doc", F.greatest(F.lit(0), end - F.greatest("start", F.coalesce(F.max(end).over(before), F.lit(0)))).alias("new"))
    covered = new.groupBy("doc").agg(F.sum("new").alias("n_hit"))
    names = hits.select("doc", "width", "whole").distinct().join(wanted.select("item", "width", "whole").distinct(), ["width", "whole"])
    names = names.groupBy("doc").agg(F.array_sort(F.collect_set("item")).alias("items"))
    found = saved(covered.join(names, "doc", "left"), "leaking-documents")
    out = searched.select("doc", "n_words").join(found, "doc", "left")
    return out.select(F.col("doc").alias("doc_id"), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))
