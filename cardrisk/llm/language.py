"""Language identification by the nearest centroid.

A text becomes a vector of hashed byte n-grams with damped counts, weighted by
how few sampled texts hold each n-gram and scaled to length 1.  Each language
has several centroids, because its texts come in several styles.  The closest
centroid by cosine names the language; a text that lies further from it than
nearly all of the texts it was learned from is marked as rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.frames import map_texts, named

BUCKETS = 4096
UNKNOWN = "und"
#: ASCII bytes but letters count as space, so punctuation and digits say nothing about the language.
_FOLD = np.array([b if b >= 0x80 or 0x61 <= b <= 0x7A else 0x20 for b in range(256)], np.uint32)


@dataclass
class LanguageModel:
    """Centroids (one row each) with their languages, n-gram weights and the largest distance that is still believed."""

    languages: list[str]
    centroids: np.ndarray
    weights: np.ndarray
    reach: np.ndarray


def gram_counts(texts: list[str | None]) -> np.ndarray:
    """Damped counts of every text's byte 2-, 3- and 4-grams in ``BUCKETS`` hashed columns."""
    data = [(t or "").lower().encode("utf-8", "surrogatepass") for t in texts]
    block = _FOLD[np.frombuffer(b" " + b"   ".join(data) + b"   ", np.uint8)]
    rows = np.repeat(np.arange(len(data)), [len(t) + 3 for t in data])
    two = block[:-1] << np.uint32(8) | block[1:]
    three = two[:-1] << np.uint32(8) | block[2:]
    four = three[:-1] << np.uint32(8) | block[3:]
    counts = np.zeros(len(data) * BUCKETS)
    for salt, grams in ((0, two), (1, three), (2, four)):
        grams = grams[: len(rows)]
        column = (grams * np.uint32(0x9E3779B1) + np.uint32(salt * 0x05EBCA6B)) >> np.uint32(20)
        real = grams != grams.dtype.type(0x20202020 & (1 << 8 * (salt + 2)) - 1)
        counts += np.bincount((rows[: len(grams)] * BUCKETS + column)[real], minlength=len(counts))
    return np.log1p(counts.reshape(len(data), BUCKETS)).astype(np.float32)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def _cluster(x: np.ndarray, k: int, steps: int = 12) -> np.ndarray:
    """Spherical k-means; the first centre is the mean, and each next one the text furthest from those before."""
    centres = _unit(x.mean(axis=0, keepdims=True))
    while len(centres) < min(k, len(x)):
        centres = np.vstack([centres, x[np.argmin((x @ centres.T).max(axis=1))]])
    for _ in range(steps):
        nearest = np.argmax(x @ centres.T, axis=1)
        centres = np.vstack([_unit(x[nearest == c].mean(axis=0, keepdims=True)) if (nearest == c).any() else centres[c : c + 1] for c in range(len(centres))])
    return centres


def fit(samples: dict[str, np.ndarray], centroids_per_language: int = 4, believed: float = 0.999) -> LanguageModel:
    """Learn from each language's gram counts."""
    if not samples:
        return LanguageModel([], np.zeros((0, BUCKETS), np.float32), np.ones(BUCKETS, np.float32), np.zeros(0))
    everything = np.vstack(list(samples.values()))
    weights = (np.log((1 + len(everything)) / (1 + (everything > 0).sum(axis=0))) + 0.1).astype(np.float32)
    languages, centroids, reach = [], [], []
    for language in sorted(samples):
        x = _unit(samples[language] * weights)
        centres = _cluster(x, centroids_per_language)
        distance = 1 - (x @ centres.T).max(axis=1)
        languages += [language] * len(centres)
        centroids.append(centres)
        reach += [float(np.quantile(distance, believed))] * len(centres)
    return LanguageModel(languages, np.vstack(centroids).astype(np.float32), weights, np.array(reach))


def fit_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", texts_per_language: int = 600) -> LanguageModel:
    """Learn from at most ``texts_per_language`` whole texts of each language, picked by a hash of their ids."""
    known = docs.select(named(id_col).alias("id"), named(text_col).alias("text"), named(lang_col).alias("lang")).where("lang is not null and text is not null")
    sizes = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return fit({})
    share = F.create_map(*(F.lit(v) for lang, n in sizes.items() for v in (lang, min(1.0, 1.2 * texts_per_language / n))))
    picked = known.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def vectors(ids, texts, langs):
        return ids, langs, [x.tobytes() for x in gram_counts(texts)]

    rows = map_texts(picked.select(F.xxhash64("id").alias("order"), "text", "lang"), vectors, pa.schema([("order", pa.int64()), ("lang", pa.string()), ("counts", pa.binary())]), rows=256).collect()
    samples: dict[str, list] = {}
    for r in sorted(rows, key=lambda r: (r["order"], r["counts"])):
        samples.setdefault(r["lang"], []).append(np.frombuffer(r["counts"], np.float32))
    return fit({lang: np.vstack(x[:texts_per_language]) for lang, x in samples.items()})


def identify(texts: list[str | None], model: LanguageModel) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Language, cosine to the nearest centroid, and whether that is too far to believe."""
    lettered = np.array([next(filter(str.isalpha, t or ""), None) is not None for t in texts], bool)
    if not model.languages:
        return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool)
    cosine = _unit(gram_counts(texts) * model.weights) @ model.centroids.T
    best = np.argmax(cosine, axis=1)
    score = np.where(lettered, np.clip(cosine[np.arange(len(texts)), best], 0, 1), 0).astype(np.float64)
    return [model.languages[b] if ok else UNKNOWN for b, ok in zip(best, lettered)], score, ~lettered | (1 - score > model.reach[best])


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected``.

    Texts that are null or hold no letter get ``und`` with score 0 and are
    rejected.  With equal cosines the language that sorts first wins.
    """
    schema = pa.schema([("lang_pred", pa.string()), ("score", pa.float64()), ("rejected", pa.bool_())])
    kept = docs.select(named(id_col).cast("long").alias("doc_id"), named(text_col).alias("text"))
    return map_texts(kept, lambda ids, texts: (ids, *identify(texts, model)), pa.schema([("doc_id", pa.int64()), *schema]), rows=256)


def held_out(id_column: Column) -> Column:
    """A quarter of all ids, by the checksum of their decimal text: rows that no model may learn from."""
    return F.crc32(id_column.cast("string").cast("binary")) % 4 == 2
