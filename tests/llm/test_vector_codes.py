"""Vector codes against plain Python numbers, which never round."""

import math
import random

import numpy as np
import pytest

from areastats.llm import vector_codes


def plain(rows, entries=256):
    """Codes and errors by (vec_id, vector) in unlimited whole numbers, and the codebooks."""
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    width = len(kept[0][1]) // 4
    cut = lambda v, p: v[p * width:(p + 1) * width]
    books = [[cut(v, p) for _, v in sorted(kept)[:entries]] for p in range(4)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))

    for _ in range(4):
        for p in range(4):
            owned = {}
            for _, v in kept:
                owned.setdefault(nearest(cut(v, p), books[p])[1], []).append(cut(v, p))
            books[p] = [[sum(c) // len(owned[k]) for c in zip(*owned[k])] if k in owned else entry for k, entry in enumerate(books[p])]
    codes = []
    for i, v in kept:
        found = [nearest(cut(v, p), books[p]) for p in range(4)]
        codes.append((i, "".join(f"{k:02x}" for _, k in found), sum(e for e, _ in found)))
    return sorted(codes), books


def made_up_vectors():
    rnd = random.Random(3)
    rows = [(i, [rnd.choice([-0.3, 0.0, 0.25, rnd.uniform(-1, 1)]) for _ in range(8)]) for i in range(400)]
    rows += [(400 + i, rows[7][1]) for i in range(30)] + [(7, rows[7][1])]
    return rows + [(500, None), (501, [float("nan")] * 8), (502, [1.0] * 7 + [float("inf")]), (503, [1.0, None] * 4), (504, []), (505, [-9000.5] * 8)]


def test_codes_match_plain_numbers(spark):
    rows = made_up_vectors()
    frame = spark.createDataFrame([(i, v, None if i % 3 == 0 else i % 3, "clash") for i, v in rows],
                                  "vec_id long, embedding array<float>, label int, code string").repartition(5)
    single = [(i, v and [x if x is None else float(np.float32(x)) for x in v]) for i, v in rows]
    codes, books = plain(single)
    found = vector_codes.fit_codebooks(frame)
    assert found.tolist() == books
    assert sorted((r.vec_id, r.code, r.error) for r in vector_codes.encode(frame, found).collect()) == codes


@pytest.mark.parametrize("size", [1, 20, 27])
def test_products_are_exact(size):
    rnd = np.random.default_rng(size)
    a, b = (rnd.integers(-2**size, 2**size + 1, (n, 16)) for n in (40, 7))
    a[0], b[0] = -2**size, 2**size
    assert vector_codes.exact_products(a, b).tolist() == [[sum(int(x) * int(y) for x, y in zip(r, s)) for s in b] for r in a]


def test_vectors_too_long_for_64_bits_fail(spark):
    frame = spark.createDataFrame([(1, [1e9] * 4, 0)], "vec_id long, embedding array<double>, label int")
    with pytest.raises(Exception, match="64 bits"):
        vector_codes.fit_codebooks(frame)


def test_no_usable_vectors(spark):
    for rows in ([], [(1, None, 0), (2, [], 1), (3, [None], 1)]):
        frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
        assert vector_codes.encode(frame, vector_codes.fit_codebooks(frame)).collect() == []


def test_errors_add_up_by_label(spark, odd):
    rows = vector_codes.vector_codes(spark, odd).collect()
    labels = {r.vec_id: r.label for r in spark.read.parquet(f"{odd}/embeddings.parquet").select("vec_id", "label").collect()}
    total = {}
    for r in rows:
        total[labels[r.vec_id]] = total.get(labels[r.vec_id], 0) + r.error
    assert rows and all(r.label_error == total[labels[r.vec_id]] for r in rows)
