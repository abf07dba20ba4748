"""Whitening embeddings by Golub-Kahan-Lanczos bidiagonalisation.

With X for the centred vectors, one below the other, each step takes directions v to
u = Xv and these back to X'u, both in one pass over all rows, and makes every new u and v
orthogonal to all earlier ones.  Between them, X is a small bidiagonal matrix, whose singular
values and vectors give the principal components.  Several directions go together, so that
there are fewer passes; the small matrix is then bidiagonal in blocks of that size.  Every u
is kept as the combination of columns of X that it is, so tasks work it out again from their
own rows and nothing as long as the table is ever stored or sent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contentlens.llm.storage import written

#: Entries beyond this are taken as this, so that differences still fit a long.
_LARGEST = float(1 << 61)
_OUTPUT = [
    T.StructField("component", T.IntegerType()), T.StructField("n", T.LongType()),
    T.StructField("deviation", T.LongType()), T.StructField("whitened", T.DoubleType()),
    T.StructField("explained", T.DoubleType()), T.StructField("identity_error", T.DoubleType()),
]


def whole_numbers(vector: Column, scale: float = 1, offset: int = 0) -> Column:
    """Entries times ``scale``, rounded down, plus ``offset``; null for a vector with null or non-finite entries."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    bounded = F.transform(vector, lambda x: F.greatest(F.least(x.cast("double") * scale, F.lit(_LARGEST)), F.lit(-_LARGEST)))
    return F.when(finite, F.transform(bounded, lambda x: F.floor(x) + offset))


class _Rows:
    """The centred vectors, as tasks see them.  Sums are whole numbers, so centring loses nothing to their size."""

    def __init__(self, table: DataFrame, sums: list[int], count: int):
        self.table, self.count = table, count
        self._shift = np.array([s // count for s in sums], np.int64)
        self._rest = np.array([s % count for s in sums], np.int64)

    def whole(self, vectors: pa.Array) -> np.ndarray:
        return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1) - self._shift

    def centred(self, whole: np.ndarray) -> np.ndarray:
        return whole - self._rest / self.count

    def deviations(self, whole: np.ndarray) -> pa.Array:
        """Sums of (count * entry - sum) squared, exactly; null beyond the range of a long."""
        rough = ((whole * float(self.count) - self._rest) ** 2).sum(axis=1)
        exact = ((whole * self.count - self._rest) ** 2).sum(axis=1)
        return pa.array(exact, mask=rough > 9.2e18)

    def total(self, summand: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """The sum over all rows of what ``summand`` makes of a batch of them."""

        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = [summand(self.centred(self.whole(b.column(0)))) for b in batches if b.num_rows]
            if sums:
                yield pa.record_batch({"sums": pa.array([np.sum(sums, axis=0)], pa.list_(pa.float64()))})

        table, self.table = self.table, None  # tasks need the figures of this object, not the table
        try:
            parts = table.select("vector").mapInArrow(partial, "sums array<double>")
            rows = parts.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col")).collect()
        finally:
            self.table = table
        return np.array([value for _, value in sorted(rows)])


def _beside(columns: np.ndarray, known: np.ndarray, least: float) -> np.ndarray:
    """An orthonormal basis of what ``columns`` add to the orthonormal ``known``; what is no longer than ``least`` adds nothing."""
    for _ in range(2):
        columns, lengths, _ = np.linalg.svd(columns - known @ (known.T @ columns), full_matrices=False)
        columns, least = columns[:, lengths > least], 0.5
    return columns


def _left_vectors(rows: _Rows, right: np.ndarray, left: np.ndarray, back: np.ndarray, floor: float) -> tuple:
    """Orthonormal u from the newest v, as combinations of columns of X, and X'u; also the largest variance met."""
    scale = None
    for _ in range(3):

        def products(x: np.ndarray, new: np.ndarray = right) -> np.ndarray:
            u = x @ new
            return np.concatenate([u.T @ u, x.T @ u, (x @ left).T @ u]).ravel()

        count, size = right.shape[1], len(right)
        sums = rows.total(products).reshape(-1, count)
        square, returned, along = sums[:count], sums[count : count + size], sums[count + size :]
        whole = square.trace() / count
        variance, turned = np.linalg.eigh(square - along.T @ along)
        if scale is None:
            scale = floor = max(floor, variance[-1])
        reached = variance > 1e-14 * scale
        turned, variance, scale = turned[:, reached], variance[reached], 1.0
        turned = turned / np.sqrt(variance)
        right, returned = (right - left @ along) @ turned, (returned - back @ along) @ turned
        # Where u was short beside its sums, rounding left it askew: once more, from unit length.
        if not len(variance) or variance[0] > whole / 1000:
            break
    return right, returned, floor


def _components(rows: _Rows, size: int, wanted: int, together: int) -> tuple[np.ndarray, np.ndarray]:
    """Principal directions as columns, and the standard deviations along them, largest first."""
    random = np.random.Generator(np.random.PCG64(1))
    right = left = back = np.zeros((size, 0))  # all v, all u as combinations of columns of X, and all X'u
    rest, largest = np.zeros((size, 0)), 0.0
    while right.shape[1] < size:
        room = min(together, size - right.shape[1])
        new = _beside(rest, right, 1e-14 * np.sqrt(largest))[:, :room] if rest.shape[1] else rest
        if new.shape[1] < room:  # nothing leads on from here: start afresh beside what is found
            known = np.column_stack([right, new])
            new = np.column_stack([new, _beside(random.standard_normal((size, room - new.shape[1])), known, 1e-9)])
        right = np.column_stack([right, new])
        combination, returned, largest = _left_vectors(rows, new, left, back, largest)
        left, back = np.column_stack([left, combination]), np.column_stack([back, returned])
        rest = returned - right @ (right.T @ returned)
        if returned.shape[1] and left.shape[1] >= wanted:
            ends, values, _ = np.linalg.svd(back.T @ right)
            open_ends = rest @ ends[-returned.shape[1] :, :wanted]
            if (np.linalg.norm(open_ends, axis=0) <= np.finfo(float).eps * values[0]).all():
                break
    if not left.shape[1]:
        return right[:, :0], np.zeros(0)
    _, values, turned = np.linalg.svd(back.T @ right)
    kept = int((values[:wanted] > 1e-7 * values[0]).sum())
    return right @ turned[:kept].T, values[:kept] / np.sqrt(rows.count)


def whiten(table: DataFrame, id_column: str, vector: Column, components: int = 32, together: int = 8) -> DataFrame:
    """Every vector along the leading principal components, each scaled to unit variance.

    ``vector`` holds whole numbers (see ``whole_numbers``).  Returns the id and, for each
    component from 1, ``n`` (vectors), ``deviation`` (the sum over entries of (n * entry - sum
    of that entry over all vectors) squared; null beyond the range of a long), ``whitened``,
    ``explained`` (the component's share of all variance) and ``identity_error`` (how far the
    covariance of the whitened vectors is from the identity, at most).

    Vectors that are null, empty, hold nulls or differ in length from most take no part.  Rows
    with a repeated or null id are whitened one by one.  Directions with less than 1e-7 of the
    largest deviation are no components, so equal vectors, like an empty table, give no rows.
    Each pass over the vectors follows ``together`` directions.
    """
    spark, id_field = table.sparkSession, table.select(id_column).schema[0]
    schema = T.StructType([id_field, *_OUTPUT])
    vectors = table.select(F.col(id_column), vector.alias("vector")).where("size(vector) > 0 and forall(vector, x -> x is not null)")
    vectors = written(vectors, "vectors")
    size = vectors.agg(F.mode(F.size("vector"), True)).first()[0]
    if not size:
        return spark.createDataFrame([], schema)
    vectors = vectors.where(F.size("vector") == size)
    sums = vectors.select(F.posexplode("vector")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(20,0)")), F.count("*")).collect()
    rows = _Rows(vectors, [int(s) for _, s, _ in sorted(sums)], sums[0][2])
    directions, deviations = _components(rows, size, min(components, size), together)
    if not len(deviations):
        return spark.createDataFrame([], schema)
    scaled, count = directions / deviations, len(deviations)

    def spread(x: np.ndarray) -> np.ndarray:
        white = x @ scaled
        return np.concatenate([[(x * x).sum()], white.sum(axis=0), (white.T @ white).ravel()])

    sums = rows.total(spread) / rows.count
    mean, products = sums[1 : 1 + count], sums[1 + count :].reshape(count, count)
    error = float(np.abs(products - np.outer(mean, mean) - np.eye(count)).max())
    explained = (deviations**2 / sums[0]).tolist()
    rows.table = None

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = rows.whole(batch.column(1))
            white = rows.centred(whole) @ scaled
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(white) + 1) * count, pa.int32()), pa.array(white.ravel()))
            yield pa.record_batch([batch.column(0), rows.deviations(whole), lists], names=[id_field.name, "deviation", "white"])

    projected = vectors.mapInArrow(
        project, T.StructType([id_field, _OUTPUT[2], T.StructField("white", T.ArrayType(T.DoubleType()))])
    )
    return projected.select(id_field.name, "deviation", F.posexplode("white").alias("place", "whitened")).select(
        id_field.name, (F.col("place") + 1).alias("component"), F.lit(rows.count).cast("long").alias("n"), "deviation", "whitened",
        F.element_at(F.array(*map(F.lit, explained)), F.col("place") + 1).alias("explained"), F.lit(error).alias("identity_error"),
    )
