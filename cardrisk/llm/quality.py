"""Grading documents by ordinal regression.

Ratings are ordered grades.  All grade boundaries share one set of weights
over hashed words; each boundary adds its own threshold, so that
``P(grade >= j) = sigmoid(weights . text - threshold_j)`` and the thresholds
rise.  From these come the expected grade and the probability of reaching the
top grade, which selects documents.  An L1 penalty leaves weights only on words
that separate the grades, so invented or rare words do not add noise.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.frames import map_texts, named, ragged
from cardrisk.llm.words import NOT_ALNUM, encode, split_words

BUCKETS = 1 << 18
#: So many first bytes of a word stand for all its endings.
STEM = 5
#: Bytes that are no part of a run of symbols: white space, digits, letters and everything beyond ASCII.
_NOT_SYMBOL = bytes(b for b in range(256) if b <= 0x20 or b >= 0x7F or chr(b).isalnum())


@dataclass
class GradeModel:
    """Word weights by bucket and one rising threshold per grade above the lowest."""

    weights: np.ndarray
    thresholds: np.ndarray


def features(texts: list[str | None], useful: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of every text and the row of each.

    Buckets stand for lower-cased words, their first bytes, runs of symbols, and how often (in
    powers of two) a word follows itself.  ``useful`` limits them to the
    buckets it marks.
    """
    data = encode(texts, lower=True)
    rows, buckets = [], []
    mask = np.uint64(BUCKETS - 1)
    for salt, parting in ((0, NOT_ALNUM), (1, _NOT_SYMBOL)):
        words = split_words(data, parting, stem=0 if salt else STEM)
        owner = words.owner()
        rows.append(owner)
        buckets.append((words.hashes + np.uint64(salt)) & mask)
        if not salt:
            rows.append(owner)
            buckets.append((words.stems + np.uint64(2)) & mask)
        if not salt and len(owner) > 1:
            again = (words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])
            repeats = np.bincount(owner[1:][again], minlength=len(data))
            for level in range(17):
                who = np.flatnonzero(repeats >> level)
                rows.append(who)
                buckets.append(np.full(len(who), BUCKETS - 1 - level, np.uint64))
    row, bucket = np.concatenate(rows), np.concatenate(buckets).astype(np.int64)
    if useful is not None:
        row, bucket = row[useful[bucket]], bucket[useful[bucket]]
    both = np.unique(row * BUCKETS + bucket)
    return both // BUCKETS, both % BUCKETS


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_grades(row: np.ndarray, bucket: np.ndarray, grades: np.ndarray, levels: int, penalty: float = 1e-4, support: int = 8, steps: int = 250) -> GradeModel:
    """Fit by accelerated proximal gradient steps, each weight with the step that its own frequency allows."""
    n = len(grades)
    reached = np.stack([(grades >= j) for j in range(1, levels)], axis=1).astype(float)
    share = np.clip(reached.mean(axis=0) if n else np.full(levels - 1, 0.5), 1e-3, 1 - 1e-3)
    thresholds = -np.log(share / (1 - share))
    full = np.zeros(BUCKETS, np.float32)
    held = np.bincount(bucket, minlength=BUCKETS)
    common = np.flatnonzero(held >= support)
    if not len(common):
        return GradeModel(full, np.maximum.accumulate(thresholds))
    place = np.full(BUCKETS, -1)
    place[common] = np.arange(len(common))
    row, column = row[place[bucket] >= 0], place[bucket[place[bucket] >= 0]]
    length = np.bincount(row, minlength=n)
    curve = np.bincount(column, (length[row] + 1.0), minlength=len(common)) * 0.25 * (levels - 1) / n
    weights, ahead, speed = np.zeros(len(common)), np.zeros(len(common)), 1.0
    threshold, threshold_ahead = thresholds.copy(), thresholds.copy()
    for _ in range(steps):
        miss = _sigmoid(np.bincount(row, ahead[column], minlength=n)[:, None] - threshold_ahead) - reached
        slope = np.bincount(column, miss.sum(axis=1)[row], minlength=len(common)) / n
        moved = ahead - slope / curve
        new = np.sign(moved) * np.maximum(np.abs(moved) - penalty / curve, 0)
        new_threshold = np.maximum.accumulate(threshold_ahead + miss.mean(axis=0) / (0.25 * (1 + length.mean())))
        faster = (1 + np.sqrt(1 + 4 * speed**2)) / 2
        ahead = new + (speed - 1) / faster * (new - weights)
        threshold_ahead = new_threshold + (speed - 1) / faster * (new_threshold - threshold)
        weights, threshold, speed = new, new_threshold, faster
    full[common] = weights
    return GradeModel(full, threshold)


def grade_texts(texts: list[str | None], model: GradeModel) -> tuple[np.ndarray, np.ndarray]:
    """Expected grade, and probability of the top grade."""
    row, bucket = features(texts, model.weights != 0)
    reach = _sigmoid(np.bincount(row, model.weights[bucket], minlength=len(texts))[:, None] - model.thresholds)
    return reach.sum(axis=1), reach[:, -1]


def fit_documents(docs: DataFrame, ratings: DataFrame, id_col: str = "doc_id", text_col: str = "text", grade_col: str = "grade", levels: int = 3, most: int = 12_000) -> GradeModel:
    """Learn from about ``most`` rated documents (all, if there are fewer), picked by a hash of their ids.

    Ratings that are null or whose document is missing are left out.  Without
    any rating every document gets the same middling grade.
    """
    rated = ratings.select(named(id_col).alias("id"), named(grade_col).cast("int").alias("grade")).where("grade is not null")
    share = min(1.0, most / max(1, rated.count()))
    picked = rated.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    texts = docs.select(named(id_col).alias("id"), named(text_col).alias("text")).join(picked, "id")

    def work(order, text, grade):
        row, bucket = features(text)
        return order, grade, ragged(bucket, np.bincount(row, minlength=len(text)), pa.int32())

    rows = map_texts(texts.select(F.xxhash64("id"), "text", "grade"), work, pa.schema([("order", pa.int64()), ("grade", pa.int32()), ("buckets", pa.list_(pa.int32()))])).toArrow()
    rows = rows.sort_by("order").combine_chunks()
    lists = rows["buckets"].combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy()) if len(rows) else np.zeros(0, int)
    bucket = lists.flatten().to_numpy().astype(np.int64) if len(rows) else np.zeros(0, np.int64)
    return fit_grades(np.repeat(np.arange(len(rows)), lengths), bucket, np.clip(rows["grade"].to_numpy(), 0, levels - 1), levels)


def grade_documents(docs: DataFrame, model: GradeModel, id_col: str = "doc_id", text_col: str = "text", least: float = 0.5) -> DataFrame:
    """One row per document: id, ``expected_grade``, ``top_probability`` and ``selected``.

    A document is selected when it reaches the top grade with a probability of
    at least ``least``.  Null and empty texts have no words that speak for or
    against them and get the grade of the thresholds alone.
    """

    def work(ids, texts):
        grade, top = grade_texts(texts, model)
        return ids, grade, top, top >= least

    schema = pa.schema([("doc_id", pa.int64()), ("expected_grade", pa.float64()), ("top_probability", pa.float64()), ("selected", pa.bool_())])
    return map_texts(docs.select(named(id_col).cast("long"), named(text_col)), work, schema)
