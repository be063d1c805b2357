"""Vector codes against rounds that compare every part with every entry."""

import hashlib
import math

import numpy as np
from pyspark.sql import functions as F

from factline.llm import vector_codes as vc


def plain_codes(vectors):
    """Codes, distances and codebooks for rows in order of their ids, by full comparison."""
    whole = np.array([[math.floor(256 * x) for x in v] for v in vectors])
    width, codes, distances, books = whole.shape[1] // 16, [], [], []
    for part in range(16):
        own = whole[:, part * width : (part + 1) * width]
        book = own[:64].copy()
        for again in (True, True, False):
            apart = ((own[:, None] - book[None]) ** 2).sum(axis=2)
            code = apart.argmin(axis=1)
            for entry in set(code.tolist()) if again else ():
                book[entry] = own[code == entry].sum(axis=0) // (code == entry).sum()
        codes.append(code)
        distances.append(apart.min(axis=1))
        books.append(book)
    return np.array(codes).T, np.array(distances).T, np.array(books)


def test_codes_equal_full_comparison(spark, tmp_path):
    """Vectors made up for the test, on a coarse grid so that distances tie."""
    rng = np.random.default_rng(3)
    vectors = (rng.integers(-3, 4, (400, 32)) / 8).tolist()
    rows = [(i, v, None if i % 5 == 0 else i % 3) for i, v in enumerate(vectors)]
    odd = [(1000, None, 1), (1001, [None] * 32, 1), (1002, [math.nan] * 32, None), (1003, [math.inf] + [0.0] * 31, 2), (1004, [], 2)]
    schema = "vec_id long, embedding array<float>, label int"
    spark.createDataFrame(rows[::-1] + odd, schema).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = {r.vec_id: r for r in vc.embedding_codes(spark, str(tmp_path)).collect()}
    codes, distances, books = plain_codes(vectors)
    error = distances.sum(axis=1)
    digest = hashlib.sha256(",".join(str(x) for x in books.ravel()).encode()).hexdigest()
    assert got.keys() == {i for i, _, _ in rows}
    for i, _, label in rows:
        alike = [e for e, (_, _, other) in zip(error, rows) if other == label]
        assert tuple(got[i]) == (i, bytes(codes[i].tolist()).hex(), error[i], sum(alike), digest)


def test_known_distances_give_the_same_codes_when_entries_move():
    rng = np.random.default_rng(4)
    for moves in (0, 1, 7, 12):
        vectors, before = rng.integers(-5, 6, (500, 2)), rng.integers(-5, 6, (12, 2))
        after = before.copy()
        after[rng.permutation(12)[:moves]] += rng.integers(-2, 3, (moves, 2))
        moved = (after != before).any(axis=1)
        got, want = vc.reassigned(vectors, after, moved, *vc.nearest(vectors, before)), vc.nearest(vectors, after)
        assert (got[0] == want[0]).all() and (got[1] == want[1]).all()


def test_distances_of_large_numbers_are_exact():
    code, distance = vc.nearest(np.array([[2**31, 1]]), np.array([[2**31 + 3, 1], [2**31 + 2, 3]]))
    assert (code[0], distance[0]) == (1, 8)


def test_repeated_and_missing_ids_clashing_columns_and_no_rows(spark):
    rows = [(1, [0.5] * 16, "a"), (1, [0.5] * 16, "a"), (None, [1.0] * 16, "b")]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, codes string").withColumn("row", F.lit(1))
    coded, books = vc.vector_codes(vectors)
    assert sorted((str(r.row.vec_id), r.codes[0], sum(r.distances)) for r in coded.collect()) == [("1", 0, 0), ("1", 0, 0), ("None", 2, 0)]
    assert books.shape == (16, 3, 1)
    assert vc.vector_codes(vectors.where("false"))[0].count() == 0
