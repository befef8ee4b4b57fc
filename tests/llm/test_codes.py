"""Vector codes against a plain Lloyd iteration that compares every part with every entry."""

import hashlib
import math
import random

import numpy as np
import pytest

from cardrisk.llm import codes


def plain_codes(rows, parts=8, entries=16, rounds=6, scale=4096):
    kept = sorted((i, [math.floor(x * scale) for x in v], label) for i, v, label in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = lambda v, p: v[p * width : (p + 1) * width]
    books = [[cut(v, p) for _, v, _ in kept[:entries]] for p in range(parts)]
    gap = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    for step in range(rounds + 1):
        found = {i: [min((gap(cut(v, p), e), n) for n, e in enumerate(books[p])) for p in range(parts)] for i, v, _ in kept}
        for p in range(parts) if step < rounds else ():
            for n in range(len(books[p])):
                own = [cut(v, p) for i, v, _ in kept if found[i][p][1] == n]
                if own:
                    books[p][n] = [sum(column) // len(own) for column in zip(*own)]
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    return {i: ("".join(f"{n:02x}" for _, n in f), sum(d for d, _ in f)) for i, f in found.items()}, hashlib.sha256(text.encode()).hexdigest()


def rows_with_ties():
    rng = random.Random(5)
    rows = [(i, [rng.choice([-1.0, -0.25, 0.0, 0.5, 1e-4]) + rng.randrange(3) * (i % 4) for _ in range(16)], rng.choice([1, 2, None])) for i in range(20, 320)]
    rows += [(i + 1000, v, label) for i, v, label in rows[:40]]
    return rows + [(1, None, 1), (2, [None] + [0.0] * 15, 1), (3, [math.nan] * 16, None), (4, [math.inf] + [1.0] * 15, 2)]


def test_codes_match_plain_iteration(spark):
    rows = rows_with_ties()
    table = spark.createDataFrame([(*r, b"x") for r in rows], "vec_id long, embedding array<float>, label int, code binary").repartition(5)
    coded, books = codes.encode_vectors(table)
    got = {r.vec_id: r for r in codes.label_errors(coded).collect()}
    want, digest = plain_codes([(i, v and [None if x is None else float(np.float32(x)) for x in v], label) for i, v, label in rows])
    assert {i: (bytes(r.code).hex(), r.error) for i, r in got.items()} == want
    assert codes.codebook_digest(books) == digest
    label = {i: label for i, _, label in rows}
    for r in got.values():
        assert r.label_error == sum(e for i, (_, e) in want.items() if label[i] == label[r.vec_id])


def test_resting_entries_are_not_compared_again():
    rng = np.random.default_rng(3)
    parts, book = rng.integers(-9, 9, (500, 4)), rng.integers(-9, 9, (12, 4))
    code, far = codes.nearest(parts, book, np.arange(12))
    moved = np.zeros(12, bool)
    moved[[2, 7]] = True
    later = book.copy()
    later[moved] += rng.integers(-3, 4, (2, 4))
    new = codes.reassign(parts, later, moved, code, far)
    assert all((a == b).all() for a, b in zip(new, codes.nearest(parts, later, np.arange(12))))


def test_few_short_and_missing_vectors(spark):
    shape = "vec_id long, embedding array<float>, label int"
    empty, books = codes.encode_vectors(spark.createDataFrame([], shape))
    assert codes.label_errors(empty).count() == 0 and books.size == 0
    few, books = codes.encode_vectors(spark.createDataFrame([(1, [1.0] * 9, None), (1, [2.0], None)], shape))
    assert few.where("error = 0").count() == 2 and books.shape == (8, 2, 2)
    with pytest.raises(Exception, match="exceeds"):
        codes.encode_vectors(spark.createDataFrame([(1, [1e30], None)], shape))
