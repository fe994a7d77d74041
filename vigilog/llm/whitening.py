"""PCA whitening: project embeddings onto their top principal components, scaled to unit variance.

The covariance matrix is never materialized. The vectors are packed once into matrices of a few
megabytes and checkpointed to survive executor loss. Each pass centres every matrix ``X`` and
multiplies it by a tall-skinny block ``Q`` as ``X.T @ (X @ Q)``, and Spark sums the task results.
The driver handles only the block and that sum, whose sizes depend on the dimension alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilog.llm.arrays import lengths_to_bounds, iter_chunk_slices
from vigilog.llm.subspace import compute_top_eigenpairs
from vigilog.workspace import cached, materialize

TOLERANCE = 1e-13
# Below this fraction of the largest eigenvalue, whitening would amplify rounding errors.
MIN_EIGENVALUE_SHARE = 1e-10

_MATRIX_BYTES = 2**22
_TASK_BYTES = 2**26


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted whitening transform and its accuracy diagnostics.

    Attributes:
        n_vectors: The number of training vectors, which is also the covariance denominator.
        components: Unit eigenvectors as columns, each with its largest-magnitude entry positive.
        eigenvalues: The variance along each component, in descending order.
        total_variance: The trace of the covariance matrix.
        residual: The maximum norm of ``Vq - eq`` over components, relative to the top eigenvalue.
        identity_error: The maximum absolute deviation of the whitened covariance from the identity.
    """

    n_vectors: int
    mean: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    total_variance: float = 0.0
    residual: float = 0.0
    identity_error: float = 0.0

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.eigenvalues / self.total_variance


def is_finite(vector: Column) -> Column:
    """Return whether a numeric array is non-empty and has no null, NaN or infinite elements."""
    values = vector.cast("array<double>")
    # array_contains returns null rather than false if an element is null.
    has_no_nan = ~F.array_contains(values, float("nan"))
    is_bounded = (F.array_min(values) > float("-inf")) & (
        F.array_max(values) < float("inf")
    )
    return F.coalesce(has_no_nan & is_bounded, F.lit(False))


def fit_whitening(
    rows: DataFrame,
    n_components: int,
    column: str = "embedding",
    tolerance: float = TOLERANCE,
) -> WhiteningModel:
    """Fit on the vectors in ``column`` that pass :func:`is_finite` and have the most common length.

    Ties go to the greater length. Duplicate vectors all count. Zero-variance directions are
    dropped, so few or low-dimensional vectors yield fewer than ``n_components`` components, and an
    empty table or one of identical vectors yields none. For repeated eigenvalues, the components
    are an arbitrary orthonormal basis of the eigenspace.
    """
    if n_components < 1:
        raise ValueError("n_components must be positive")
    vectors = rows.select(F.col(column).cast("array<double>").alias("vector"))
    vectors = vectors.where(is_finite(F.col("vector")))
    size_counts = vectors.groupBy(F.size("vector").alias("size")).count()
    most_common = size_counts.orderBy(F.desc("count"), F.desc("size")).first()
    if most_common is None:
        return WhiteningModel(0, np.empty(0), np.empty((0, 0)), np.empty(0))
    size, n = most_common

    packed = vectors.where(F.size("vector") == size).mapInArrow(
        _pack_matrices, "matrix binary"
    )
    n_tasks = max(
        rows.sparkSession.sparkContext.defaultParallelism, 8 * size * n // _TASK_BYTES
    )
    with cached(materialize(packed).coalesce(n_tasks)) as matrices:
        average = partial(_average, matrices, size, n)
        # Two-pass mean: the second pass corrects the rounding error caused by a large offset.
        approx_mean = average(partial(np.sum, axis=0))
        correction, mean_squares = average(
            partial(_compute_moments, approx_mean)
        ).reshape(2, size)
        mean = approx_mean + correction

        def apply_covariance(block: np.ndarray) -> np.ndarray:
            return average(partial(_scatter_matmul, mean, block)).reshape(block.shape)

        eigenpairs = compute_top_eigenpairs(
            apply_covariance, size, min(n_components, size), tolerance
        )

    max_eigenvalue = abs(eigenpairs.values[0])
    eigenvalues, components, products = eigenpairs = eigenpairs.first(
        np.count_nonzero(eigenpairs.values > MIN_EIGENVALUE_SHARE * max_eigenvalue)
    )
    whitened_covariance = (
        components.T @ products / np.outer(np.sqrt(eigenvalues), np.sqrt(eigenvalues))
    )
    signs = np.sign(
        components[np.abs(components).argmax(axis=0), np.arange(len(eigenvalues))]
    )
    return WhiteningModel(
        n,
        mean,
        components * signs,
        eigenvalues,
        total_variance=float(np.sum(mean_squares - correction**2)),
        residual=float(np.max(eigenpairs.residuals / max_eigenvalue, initial=0)),
        identity_error=float(
            np.abs(whitened_covariance - np.eye(len(eigenvalues))).max(initial=0)
        ),
    )


def whiten(
    rows: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Add ``whitened``: the centred vector projected onto each component, in standard deviations.

    The result is null for vectors that are not finite or do not match the model's dimension. All
    rows and other columns are preserved; an existing ``whitened`` column is replaced.
    """
    mean = model.mean
    projection = model.components / np.sqrt(model.eigenvalues)

    def project(vectors: pa.Array) -> pa.Array:
        is_valid = vectors.is_valid().to_numpy(False)
        matrix = (
            vectors.flatten().to_numpy().reshape(np.count_nonzero(is_valid), len(mean))
        )
        bounds = lengths_to_bounds(is_valid * projection.shape[1]).astype(np.int32)
        whitened = ((matrix - mean) @ projection).ravel()
        return pa.ListArray.from_arrays(bounds, whitened, mask=vectors.is_null())

    vector = F.col(column).cast("array<double>")
    valid_vector = F.when(is_finite(vector) & (F.size(vector) == len(mean)), vector)
    return rows.withColumn(
        "whitened", F.arrow_udf(project, "array<double>")(valid_vector)
    )


def _pack_matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        matrix = batch["vector"].flatten().to_numpy().reshape(len(batch), -1)
        for chunk in iter_chunk_slices(
            len(matrix), max(1, _MATRIX_BYTES // matrix[0].nbytes)
        ):
            yield pa.record_batch({"matrix": [matrix[chunk].tobytes()]})


def _average(
    matrices: DataFrame, size: int, n: int, summand: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Compute the flattened sum of ``summand`` over all matrices in one pass, divided by ``n``."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers = (value.as_buffer() for batch in batches for value in batch["matrix"])
        total = np.ravel(
            sum(summand(np.frombuffer(buffer).reshape(-1, size)) for buffer in buffers)
        )
        yield pa.record_batch(
            {"cell": np.arange(len(total)), "part": total.astype(float)}
        )

    partial_sums = matrices.mapInArrow(sum_partition, "cell long, part double")
    totals = partial_sums.groupBy("cell").agg(F.sum("part").alias("total")).toArrow()
    return totals.sort_by("cell")["total"].to_numpy() / n


def _compute_moments(origin: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    centred = matrix - origin
    return np.stack([centred.sum(axis=0), np.square(centred).sum(axis=0)])


def _scatter_matmul(
    mean: np.ndarray, block: np.ndarray, matrix: np.ndarray
) -> np.ndarray:
    centred = matrix - mean
    return centred.T @ (centred @ block)
