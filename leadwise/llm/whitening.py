"""PCA whitening: project embeddings onto their principal components and scale to unit variance.

Spark aggregates the mean and centred outer products over all vectors. Only the covariance matrix,
whose size depends on the dimension alone, is collected to the driver, where `spectrum` computes
its leading eigenpairs.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, forall, size, struct
from pyspark.sql.types import IntegralType

from leadwise.llm.arrays import flatten_list_array, to_list_array
from leadwise.llm.spectrum import leading_eigenpairs
from leadwise.sources.scratch import materialize

# Sums of products of values up to this magnitude cannot overflow.
MAX_ABS_VALUE = 1e140


@dataclass(frozen=True, eq=False)
class WhiteningModel:
    """A PCA whitening model fitted on `count` vectors.

    `sums` holds the per-dimension sums, which are exact for integer input. Each row of `components`
    is a unit eigenvector of the covariance matrix, in descending order of eigenvalue. `variances`
    holds the eigenvalues.
    """

    count: int
    sums: list[int | float]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([total / self.count for total in self.sums])

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component."""
        return [variance / self.total_variance for variance in self.variances.tolist()]


def fit_whitening(
    df: DataFrame, n_components: int = 32, column: str = "embedding"
) -> WhiteningModel:
    """Fit the top `n_components` on the valid vectors in `column`, using population covariance.

    A vector is invalid if it is null or empty, if an element is null, non-finite or exceeds
    `MAX_ABS_VALUE` in magnitude, or if its length is not the most common one (ties go to the longer
    length). Duplicate rows are each counted. Zero-variance directions cannot be scaled and are
    dropped, so empty input or a single vector yields no components. Repeated eigenvalues get
    orthogonal components.
    """
    vectors = df.select(col(column).alias("vector")).filter(_is_finite(col("vector")))
    count, sums = _count_and_sum_vectors(vectors)
    if not count:
        return WhiteningModel(0, [], np.empty((0, 0)), np.empty(0), 0.0)
    mean = np.array([total / count for total in sums])
    covariance = _compute_covariance(vectors.filter(size("vector") == len(sums)), mean)
    variances, components = leading_eigenpairs(covariance, n_components)
    return WhiteningModel(
        count, sums, components, variances, float(np.trace(covariance))
    )


def whiten(
    df: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Filter to rows with a valid vector and add a `whitened` column, without a shuffle.

    Rows are transformed independently. An existing `whitened` column is overwritten, and all other
    columns are preserved.
    """
    valid_df = _filter_valid_vectors(df, model, column)
    if not len(model.components):
        return valid_df.withColumn("whitened", array().cast("array<double>"))
    mean = model.mean
    whitening_matrix = model.components.T / np.sqrt(model.variances)

    @arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        return _to_list_array(
            (_to_matrix(vectors, len(mean)) - mean) @ whitening_matrix
        )

    return valid_df.withColumn("whitened", project(column))


def identity_error(
    df: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity.

    This measures rounding error on the training data and drift on other data. Returns 0 if there
    are no components or no valid rows.
    """
    n_components = len(model.components)
    whitened = whiten(df, model, column).select(col("whitened").alias("vector"))
    covariance = (
        _compute_covariance(whitened, np.zeros(n_components)) if n_components else None
    )
    return (
        0.0
        if covariance is None
        else float(abs(covariance - np.eye(n_components)).max())
    )


def _is_finite(vector: Column) -> Column:
    return forall(vector, lambda x: F.abs(x.cast("double")) <= MAX_ABS_VALUE)


def _filter_valid_vectors(
    df: DataFrame, model: WhiteningModel, column: str
) -> DataFrame:
    return df.filter(
        (size(column) == (len(model.sums) or None)) & _is_finite(col(column))
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    return flatten_list_array(vectors)[0].reshape(-1, dim).astype(float)


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def _count_and_sum_vectors(vectors: DataFrame) -> tuple[int, list[int | float]]:
    """Return the count and per-dimension sums of the vectors with the most common length."""
    is_integral = isinstance(
        vectors.schema["vector"].dataType.elementType, IntegralType
    )
    total = F.sum(col("entry").cast("decimal(38, 0)" if is_integral else "double"))
    entries = vectors.selectExpr(
        "size(vector) AS width", "posexplode(vector) AS (place, entry)"
    )
    aggregates = F.count("*").alias("count"), total.alias("total")
    totals = materialize(
        entries.groupBy("width", "place").agg(*aggregates), "dimension-totals"
    )
    [most_common] = totals.agg(F.max(struct("count", "width"))).first()
    if most_common is None:
        return 0, []
    count, dim = most_common
    sums = sorted(totals.filter(col("width") == dim).select("place", "total").collect())
    return count, [int(row.total) if is_integral else row.total for row in sums]


def _compute_covariance(
    vectors: DataFrame, approx_mean: np.ndarray
) -> np.ndarray | None:
    """Compute the covariance of vectors whose mean is near `approx_mean`, or None for empty input.

    Each task computes the Gram matrix of its centred vectors, augmented with a constant 1 so that
    the matrix also captures their count and residual mean. The partial matrices are then summed by
    row index.
    """
    augmented_dim = len(approx_mean) + 1

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((augmented_dim, augmented_dim))
        for batch in batches:
            centred = _to_matrix(batch["vector"], len(approx_mean)) - approx_mean
            augmented = np.column_stack([centred, np.ones(len(batch))])
            gram += augmented.T @ augmented
        if gram[-1, -1]:
            yield pa.record_batch(
                {"row_no": np.arange(augmented_dim), "products": _to_list_array(gram)}
            )

    def sum_gram_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(float)
        for batch in batches:
            gram_rows = _to_matrix(batch["products"], augmented_dim)
            for row_no, row in zip(batch["row_no"].to_pylist(), gram_rows, strict=True):
                totals[row_no] += row
        if totals:
            gram_rows = _to_list_array(np.array(list(totals.values())))
            yield pa.record_batch({"row_no": list(totals), "products": gram_rows})

    schema = "row_no long, products array<double>"
    partial_grams = vectors.mapInArrow(compute_partial_gram, schema).repartition(
        "row_no"
    )
    summed = partial_grams.mapInArrow(sum_gram_rows, schema).toArrow().sort_by("row_no")
    if not len(summed):
        return None
    gram = _to_matrix(summed["products"], augmented_dim)
    moments = gram / gram[-1, -1]
    return moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])
