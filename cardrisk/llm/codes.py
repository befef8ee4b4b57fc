"""Short codes for vectors: every part is replaced by the number of a codebook entry.

Vectors are rounded down to integers and cut into equal parts, and each part
position has a codebook that Lloyd's iteration fits to all vectors.  A round
assigns every part to its nearest entry and moves each entry to the mean of its
parts.  After a few rounds most entries rest, and this is where the work is
saved: every part keeps its entry's number and the exact squared distance.  If
that entry did not move, the stored distance still holds, and no resting entry
can have become nearer; so only the entries that moved are compared.  Parts
whose own entry moved look at the whole codebook again.  All arithmetic is on
integers, and of equally near entries the lowest one wins, so results do not
depend on how rows are spread over tasks.

A round reads the vectors with their state, and writes the new state and the
sums of each task side by side.  Codebooks are small (entries times vector
width), so they travel with the tasks; nothing else does.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cardrisk.llm.frames import named, saved
from cardrisk.session import discard, fresh_dir

#: Components beyond this could make a squared distance or its sum leave 64 bits.
LARGEST = 1 << 26
_BLOCK = 8192

_STATE = pa.schema([
    ("kind", pa.string()), ("id", pa.int64()), ("label", pa.string()), ("vector", pa.binary()), ("code", pa.binary()), ("far", pa.binary()),
    ("error", pa.int64()), ("part", pa.int32()), ("entry", pa.int32()), ("n", pa.int64()), ("total", pa.list_(pa.int64())),
])


def nearest(parts: np.ndarray, book: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of the entries ``among`` for each row of ``parts``, the lowest of equals, and its squared distance."""
    best, far = np.full(len(parts), among[0]), ((parts - book[among[0]]) ** 2).sum(axis=1)
    for entry in among[1:]:
        distance = ((parts - book[entry]) ** 2).sum(axis=1)
        closer = (distance < far) | ((distance == far) & (entry < best))
        best[closer], far[closer] = entry, distance[closer]
    return best, far


def reassign(parts: np.ndarray, book: np.ndarray, moved: np.ndarray, code: np.ndarray, far: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """New entries and distances of parts, given their old ones and which entries moved since."""
    code, far = code.copy(), far.copy()
    active = np.flatnonzero(moved)
    if not len(active):
        return code, far
    loose = moved[code]
    code[loose], far[loose] = nearest(parts[loose], book, np.arange(len(book)))
    entry, distance = nearest(parts[~loose], book, active)
    closer = (distance < far[~loose]) | ((distance == far[~loose]) & (entry < code[~loose]))
    at = np.flatnonzero(~loose)[closer]
    code[at], far[at] = entry[closer], distance[closer]
    return code, far


def move(book: np.ndarray, sums: dict[int, tuple[int, list[int]]]) -> np.ndarray:
    """The codebook with every used entry at the mean of its parts, rounded down."""
    return np.array([[t // sums[e][0] for t in sums[e][1]] if e in sums else row for e, row in enumerate(book.tolist())], np.int64).reshape(book.shape)


def _round(state: DataFrame, books: np.ndarray, moved: np.ndarray) -> DataFrame:
    """One assignment of all vectors: their new state, and one row of sums per task, part and entry."""
    n_parts, n_entries, width = books.shape

    def run(batches):
        counts = np.zeros((n_parts, n_entries), np.int64)
        totals = np.zeros((n_parts, n_entries, width), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, _BLOCK):
                rows = batch.slice(at, _BLOCK)
                ids, labels, vectors, codes, fars = rows.columns
                x = np.frombuffer(b"".join(vectors.to_pylist()), np.int32).reshape(-1, n_parts, width).astype(np.int64)
                fresh = codes.null_count == len(codes)
                code = np.zeros((len(x), n_parts), np.int64) if fresh else np.frombuffer(b"".join(codes.to_pylist()), np.uint8).reshape(-1, n_parts).astype(np.int64)
                far = np.zeros((len(x), n_parts), np.int64) if fresh else np.frombuffer(b"".join(fars.to_pylist()), np.int64).reshape(-1, n_parts).copy()
                for p in range(n_parts):
                    code[:, p], far[:, p] = reassign(x[:, p], books[p], moved[p], code[:, p], far[:, p])
                    counts[p] += np.bincount(code[:, p], minlength=n_entries)
                    np.add.at(totals[p], code[:, p], x[:, p])
                none = pa.nulls(len(x))
                packed = ([r.tobytes() for r in code.astype(np.uint8)], [r.tobytes() for r in far], far.sum(axis=1))
                yield _rows([["state"] * len(x), ids, labels, vectors, *packed, none, none, none, none])
        part, entry = np.nonzero(counts)
        none = pa.nulls(len(part))
        yield _rows([["sums"] * len(part), none, none, none, none, none, none, part, entry, counts[part, entry], totals[part, entry].tolist()])

    return state.select("id", "label", "vector", "code", "far").mapInArrow(run, from_arrow_schema(_STATE))


def _rows(columns: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c.cast(f.type) if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, _STATE)], schema=_STATE)


def _sums(saved_round: DataFrame, n_parts: int) -> list[dict]:
    """Number and component sums of the parts at each entry, added up over all tasks."""
    width = F.posexplode("total").alias("place", "value")
    sums = saved_round.where("kind = 'sums'").select("part", "entry", "n", width)
    out: list[dict] = [{} for _ in range(n_parts)]
    for r in sums.groupBy("part", "entry", "place").agg(F.sum("n").alias("n"), F.sum("value").alias("total")).orderBy("place").collect():
        out[r["part"]].setdefault(r["entry"], (r["n"], []))[1].append(r["total"])
    return out


def _integers(vectors: DataFrame, id_col: str, vector_col: str, label_col: str, scale: int) -> DataFrame:
    """Ids, label numbers and integer components of the rows that take part."""
    v = named(vector_col).cast("array<double>")
    rows = vectors.select(named(id_col).cast("long").alias("id"), named(label_col).cast("string").alias("label"), v.alias("v"))
    rows = rows.where(F.col("v").isNotNull() & F.forall("v", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))))
    inside = F.forall("v", lambda x: F.abs(x) * scale < LARGEST)
    checked = F.when(inside, F.transform("v", lambda x: F.floor(x * scale).cast("int"))).otherwise(F.raise_error(F.lit(f"a component times {scale} exceeds {LARGEST}")))
    return rows.select("id", "label", checked.alias("v"))


def _packed(rows: DataFrame, width: int) -> DataFrame:
    """Vectors as bytes, filled up with zeros to a common width."""
    schema = pa.schema([("id", pa.int64()), ("label", pa.string()), ("vector", pa.binary()), ("code", pa.binary()), ("far", pa.binary())])

    def run(batches):
        for batch in batches:
            ids, labels, v = batch.columns
            flat, lengths = v.flatten().to_numpy(zero_copy_only=False), np.diff(v.offsets.to_numpy())
            x = np.zeros((len(v), width), np.int32)
            x[np.arange(width) < lengths[:, None]] = flat
            yield pa.RecordBatch.from_arrays([ids, labels, pa.array([r.tobytes() for r in x], pa.binary()), pa.nulls(len(v), pa.binary()), pa.nulls(len(v), pa.binary())], schema=schema)

    return rows.mapInArrow(run, from_arrow_schema(schema))


def encode_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                   parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks as an array (part, entry, position).

    The codes have one row per vector: ``vec_id``, ``label`` as text, ``code``
    (one byte per part) and ``error``, the squared distances of its parts added
    up.  Codebooks start as the parts of the vectors with the smallest ids.
    Fewer vectors than ``entries`` give as many entries as there are vectors.

    Null vectors and those with null or non-finite components are left out.
    Vectors shorter than the longest count as if filled up with zeros, as does
    a width that ``parts`` does not divide.  Rows with equal ids are separate
    vectors.  A component too large for exact 64-bit distances raises an error.
    """
    if not 1 <= entries <= 256:
        raise ValueError("entries must lie between 1 and 256")
    spark = vectors.sparkSession
    rows = _integers(vectors, id_col, vector_col, label_col, scale)
    longest = rows.agg(F.max(F.size("v"))).first()[0] or 0
    width = max(1, -(-longest // parts)) * parts
    first = rows.orderBy(F.col("id").asc_nulls_last(), "v").limit(entries).select("v").collect()
    if not first:
        return spark.createDataFrame([], "vec_id long, label string, code binary, error long"), np.zeros((parts, 0, width // parts), np.int64)
    start = np.array([r["v"] + [0] * (width - len(r["v"])) for r in first], np.int64)
    books = start.reshape(len(start), parts, -1).transpose(1, 0, 2)

    state, folder = _packed(rows, width), None
    moved = np.ones(books.shape[:2], bool)
    for left in range(rounds, -1, -1):
        done, written = folder, fresh_dir(spark, "vector-codes")
        _round(state, books, moved).write.partitionBy("kind").parquet(written)
        folder = written
        if done:
            discard(spark, done)
        now = spark.read.schema(from_arrow_schema(_STATE)).parquet(folder)
        state = now.where("kind = 'state'")
        if not left:
            break
        new = np.stack([move(book, sums) for book, sums in zip(books, _sums(now, parts))])
        moved, books = (new != books).any(axis=2), new
        if not moved.any():
            break
    return state.select(F.col("id").alias("vec_id"), "label", "code", "error"), books


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers, by part, entry and position."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def label_errors(codes: DataFrame) -> DataFrame:
    """Each vector with ``label_error``, the errors of all vectors of its label added up; null labels count as one."""
    codes = saved(codes, "vector-errors")
    totals = saved(codes.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors").withColumnRenamed("label", "_label")
    return codes.join(totals, F.col("label").eqNullSafe(F.col("_label"))).drop("_label")
