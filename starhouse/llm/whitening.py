"""Whitening of embeddings: uncorrelated components of equal variance.

The components are singular vectors of the centred rows X, found by
Golub-Kahan-Lanczos bidiagonalisation: products Xv and X'u alternate, and the
singular value decomposition of the small bidiagonal matrix between them gives
components and deviations. Vectors go in blocks, one for each component wanted,
so equal deviations are all found and few passes over the rows are needed.

The long vectors u are never stored. Each is X times a short vector w, which the
driver keeps; a task computes both products for its rows at once, together with
the inner products of the new u with all earlier ones. What these show to be
left of earlier u is then taken out (full reorthogonalisation).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.llm.corpus import column, saved


def matrices(batches, width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        if len(batch):
            yield batch, batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def total(vectors: DataFrame, width: int, measure: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of ``measure`` over all rows: added up in each task, then by
    Spark, so the driver gets one short array however many tasks there are."""

    def partial(batches):
        found = sum(measure(x) for _, x in matrices(batches, width))
        if np.ndim(found):
            yield pa.record_batch([pa.array(np.arange(len(found))), pa.array(found)], ["place", "value"])

    parts = vectors.mapInArrow(partial, f"place long, value {kind}")
    rows = parts.groupBy("place").agg(F.sum("value").alias("value")).collect()
    return np.array([r.value for r in sorted(rows)])


def orthonormal(vectors: np.ndarray, scale: float) -> np.ndarray:
    """An orthonormal basis; directions under rounding of ``scale`` are left out."""
    left, sizes, _ = np.linalg.svd(vectors, full_matrices=False)
    return left[:, sizes > 1e-12 * scale]


def leading_components(vectors: DataFrame, n: int, sums: np.ndarray, count: int, tolerance: float = 1e-14) -> tuple[np.ndarray, np.ndarray, float]:
    """``(components, variances, total variance)`` of saved rows of whole
    numbers: at most ``count`` unit columns by falling variance, fewer if the
    rows don't vary in as many directions."""
    width = len(sums)

    def products(start: np.ndarray, w: np.ndarray) -> list[np.ndarray]:
        """X'u, u'u, products with earlier u, and the sum of squares of X, for u = X start."""
        k, b = w.shape[1], start.shape[1]
        both = np.hstack([start, w])

        def measure(x):
            x = (n * x - sums) / n  # exact until the division
            found = x @ both
            u = found[:, :b]
            return np.concatenate([(x.T @ u).ravel(), (found.T @ u).ravel(), [np.vdot(x, x)]])

        flat = total(vectors, width, measure)
        xu, inner = flat[: width * b].reshape(width, b), flat[width * b : -1].reshape(b + k, b)
        return [xu, inner[:b], inner[b:], flat[-1]]

    v = orthonormal(np.random.default_rng(0).normal(size=(width, min(count, width))), 1)
    all_v, all_w, all_xu = np.zeros((width, 0)), np.zeros((width, 0)), np.zeros((width, 0))
    while True:
        all_v, start = np.hstack([all_v, v]), v - all_w @ (all_xu.T @ v)
        for _ in range(3):
            xu, inner, left_over, squares = products(start, all_w)
            sizes, turn = np.linalg.eigh(inner - left_over.T @ left_over)
            kept = sizes > max(1e-13 * sizes.max(), 1e-24 * squares)
            turn = turn[:, kept] / np.sqrt(sizes[kept])
            start, xu = (start - all_w @ left_over) @ turn, (xu - all_xu @ left_over) @ turn
            if not kept.any() or sizes[kept].max() < 1e3 * sizes[kept].min():
                break  # otherwise rounding in the inner products matters: measure again
        all_w, all_xu = np.hstack([all_w, start]), np.hstack([all_xu, xu])
        rest = xu - all_v @ (all_v.T @ xu)
        rest -= all_v @ (all_v.T @ rest)
        left, deviations, right = np.linalg.svd(all_xu.T @ all_v, full_matrices=False)
        largest = deviations.max(initial=0)
        error = np.linalg.norm(rest @ left[len(left) - xu.shape[1] :, :count], axis=0)
        v = orthonormal(rest, max(largest, 1e-300)) if rest.size and all_v.shape[1] < width else rest[:, :0]
        v = v[:, : width - all_v.shape[1]]
        if not v.shape[1] or (error <= tolerance * largest).all():
            found = deviations[:count] > 1e-7 * largest
            return (all_v @ right[:count].T)[:, found], deviations[:count][found] ** 2 / n, squares / n


def whitened_vectors(
    embeddings: DataFrame,
    components: int = 8,
    scale: int = 1024,
    offset: int = 100_000,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """``(vec_id, n, deviation, whitened, explained, identity_error)`` for each
    of the ``n`` rows whose vector is whole.

    Entries count as whole numbers ``floor(scale * entry) + offset``, so sums
    are exact in any order. ``whitened`` holds the row's leading components,
    each with mean 0 and variance 1 over all rows; ``explained`` holds their
    shares of the total variance. ``deviation`` is the squared distance of ``n``
    times the row from the sum of all rows, NULL beyond 64 bits.
    ``identity_error`` is how far the covariance of ``whitened`` is from the
    identity at most.

    Rows whose vector is NULL, empty, or holds NULL or non-finite entries are
    left out, as are rows of another length than most (the longest of equally
    frequent ones). Repeated rows all count. Directions without variance give no
    component, so ``whitened`` may be shorter than asked for, down to empty if all
    rows are equal. An empty table gives no rows; other columns are ignored."""
    entry = lambda e: F.floor(e.cast("double") * scale).cast("long") + offset
    whole = lambda e: F.coalesce(F.abs(e.cast("double")) < float("inf"), F.lit(False))
    vector = column(vector_column)
    rows = embeddings.where(vector.isNotNull() & F.forall(vector, whole) & (F.size(vector) > 0))
    rows = saved(rows.select(column(id_column).alias("vec_id"), F.transform(vector, entry).alias("entries")), "vectors")
    sizes = rows.groupBy(F.size("entries").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width, n = sizes or (1, 0)
    rows = rows.where(F.size("entries") == width)
    kind = f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, deviation long, whitened array<double>"
    if not n:
        found, explained, error = rows.sparkSession.createDataFrame([], kind), [], 0.0
    else:
        sums = total(rows, width, lambda x: x.sum(0), "long")
        axes, variances, variance = leading_components(rows, n, sums, components)
        axes, explained = axes / np.sqrt(variances), (variances / variance).tolist() if len(variances) else []

        def project(x):
            return (n * x - sums) / n @ axes

        products = total(rows, width, lambda x: (project(x).T @ project(x)).ravel()) if len(variances) else np.zeros(0)
        error = float(np.abs(products.reshape(len(variances), -1) / n - np.eye(len(variances))).max(initial=0)) if len(variances) else 0.0

        def whiten(batches):
            for batch, x in matrices(batches, width):
                apart = n * x - sums
                too_long = (apart.astype(float) ** 2).sum(1) > 9.2e18
                ends = pa.array(np.arange(len(x) + 1, dtype=np.int32) * axes.shape[1])
                whitened = pa.ListArray.from_arrays(ends, pa.array(project(x).ravel()))
                yield pa.record_batch([batch.column(0), pa.array((apart**2).sum(1), mask=too_long), whitened], ["vec_id", "deviation", "whitened"])

        found = rows.mapInArrow(whiten, kind)
    return found.select(
        "vec_id", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.array(*map(F.lit, explained)).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"),
    )
