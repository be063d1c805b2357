"""Short codes for vectors: each part of a vector by its nearest entry in a codebook.

The codebooks come from Lloyd's rounds: assign every part to its nearest entry, then
move each entry to the mean of its parts. From the second round on, most entries no
longer move. A part whose entry stayed where it was keeps its stored distance, and only
an entry that moved can now be nearer, so it is compared with those alone. Parts whose
entry moved are compared with all. The result is that of comparing everything.

All arithmetic is on whole numbers and exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factline.llm.shared import staged

PARTS, ENTRIES, ROUNDS = 16, 64, 2
UNIT = 256
"""Components are counted in this part of one."""

EXACT_DOUBLE = 2**53
BLOCK_VECTORS = 4096

Codebooks = np.ndarray
"""(part, entry, position within the part), whole numbers."""


def _distances(vectors: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of each vector to each entry, as a matrix product of exact numbers.

    Doubles hold whole numbers up to 2**53; beyond that Python's own integers are used.
    """
    most = max(int(np.abs(vectors).max(initial=0)), int(np.abs(entries).max(initial=0)))
    kind = np.float64 if 4 * most * most * vectors.shape[1] < EXACT_DOUBLE else object
    x, y = vectors.astype(kind), entries.astype(kind)
    found = (x * x).sum(axis=1)[:, None] + (y * y).sum(axis=1) - 2 * (x @ y.T)
    return found.astype(np.int64) if kind is np.float64 else found


def nearest(vectors: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(entry, squared distance) of each vector's nearest entry; ties go to the lower index."""
    found = _distances(vectors, entries)
    best = found.argmin(axis=1)
    return best, found[np.arange(len(vectors)), best]


def reassigned(vectors: np.ndarray, entries: np.ndarray, moved: np.ndarray, code: np.ndarray, distance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``nearest`` for vectors whose nearest entry and distance were known before some entries moved."""
    code, distance = code.copy(), distance.copy()
    lost = np.flatnonzero(moved[code])
    fixed, active = np.flatnonzero(~moved[code]), np.flatnonzero(moved)
    if len(fixed) and len(active):
        entry, found = nearest(vectors[fixed], entries[active])
        entry = active[entry]
        nearer = (found < distance[fixed]) | (found == distance[fixed]) & (entry < code[fixed])
        code[fixed[nearer]], distance[fixed[nearer]] = entry[nearer], found[nearer]
    if len(lost):
        code[lost], distance[lost] = nearest(vectors[lost], entries)
    return code, distance


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def _lists(values: np.ndarray) -> pa.Array:
    ends = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel(), pa.int64()))


def _assigning(books: Codebooks, before: Codebooks | None) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Every vector with its codes and distances under ``books``, given those under ``before``."""
    width = books.shape[2]

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, BLOCK_VECTORS) for b in batches for at in range(0, b.num_rows, BLOCK_VECTORS)):
            vectors = _matrix(batch.column("vector"), PARTS * width)
            codes, distances = np.zeros((2, len(vectors), PARTS), np.int64)
            if before is not None:
                old_codes, old_distances = (_matrix(batch.column(c), PARTS) for c in ("codes", "distances"))
            for part in range(PARTS):
                own = vectors[:, part * width : (part + 1) * width]
                if before is None:
                    codes[:, part], distances[:, part] = nearest(own, books[part])
                else:
                    moved = (books[part] != before[part]).any(axis=1)
                    codes[:, part], distances[:, part] = reassigned(own, books[part], moved, old_codes[:, part], old_distances[:, part])
            columns = {name: batch.column(name) for name in ("row", "vector")} | {"codes": _lists(codes), "distances": _lists(distances)}
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return assign


def _sums(shape: tuple[int, int, int]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(part, entry, n, sums) over the vectors of a task."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(shape[:2], np.int64), np.zeros(shape, np.int64)
        for batch in batches:
            vectors, codes = _matrix(batch.column("vector"), PARTS * shape[2]), _matrix(batch.column("codes"), PARTS)
            for part in range(PARTS):
                counts[part] += np.bincount(codes[:, part], minlength=shape[1])
                np.add.at(sums[part], codes[:, part], vectors[:, part * shape[2] : (part + 1) * shape[2]])
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(counts[part, entry]), _lists(sums[part, entry])], ["part", "entry", "n", "sums"])

    return add


def _updated(books: Codebooks, assigned: DataFrame) -> Codebooks:
    """Each entry moved to the mean of its parts, rounded down; unused ones stay.

    Tasks send one row per entry, so what reaches the driver is as large as the codebooks.
    """
    sums = assigned.select("vector", "codes").mapInArrow(_sums(books.shape), "part long, entry long, n long, sums array<long>")
    total = F.array(*(F.sum(F.col("sums")[i]) for i in range(books.shape[2]))).alias("sums")
    books = books.copy()
    for row in sums.groupBy("part", "entry").agg(F.sum("n").alias("n"), total).collect():
        books[row.part, row.entry] = [s // row.n for s in row.sums]
    return books


def vector_codes(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, Codebooks]:
    """(row, codes, distances) of the usable rows of ``vectors``, and the codebooks.

    ``row`` is the whole given row, ``codes`` the entry of each of the 16 parts and
    ``distances`` its squared distance, both in order of the parts. Codebooks start with
    the parts of the 64 smallest ids (fewer rows: fewer entries; equal ids by vector,
    NULL ids last). Left out are rows whose vector is NULL, has NULL, infinite or NaN
    components, or is shorter than the longest ones. The length must be a multiple of 16.
    Every row counts, also where ids repeat. An empty table gives an empty result.
    """
    vector = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * UNIT))
    usable = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = staged(vectors.where(usable).select(F.struct("*").alias("row"), vector.alias("vector")), "whole-vectors")
    length = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    if length % PARTS:
        raise ValueError(f"Vectors of {length} components can't be cut into {PARTS} equal parts")
    rows = rows.where(F.size("vector") == length)
    first = rows.orderBy(F.col("row")[id_col].asc_nulls_last(), "vector").select("vector").limit(ENTRIES).collect()
    books = np.array([r.vector for r in first], np.int64).reshape(len(first), PARTS, length // PARTS).transpose(1, 0, 2)
    schema = f"row {rows.schema['row'].dataType.simpleString()}, vector array<long>, codes array<long>, distances array<long>"
    before = None
    for _ in range(ROUNDS):
        rows = staged(rows.mapInArrow(_assigning(books, before), schema), "vector-codes")
        before, books = books, _updated(books, rows)
    return staged(rows.mapInArrow(_assigning(books, before), schema).drop("vector"), "vector-codes"), books


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's code and how far it is from the vector, alone and summed over its label."""
    coded, books = vector_codes(spark.read.parquet(f"{folder}/embeddings.parquet"))
    code = F.concat_ws("", F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))))
    error = F.aggregate("distances", F.lit(0).cast("long"), lambda total, d: total + d)
    rows = coded.select("row.vec_id", "row.label", code.alias("code"), error.alias("error"))
    labels = rows.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return rows.join(labels, F.col("label").eqNullSafe(F.col("of_label"))).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
