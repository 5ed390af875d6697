"""Embedding validation, deduplication and matrix helpers."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadpulse.llm.arrays import iter_row_blocks


def deduplicate_vectors(vectors_df: DataFrame) -> DataFrame:
    """Return one `embedding` per `vec_id`, or null if the id has no valid vector.

    A vector is invalid if it is null, empty or all zeros, or has a null or non-finite component.
    Duplicate ids keep the lexicographically smallest valid vector. Rows with a null id are dropped.
    """
    # Keep float32 through the shuffle and upcast only inside tasks.
    is_float32 = vectors_df.select("embedding").dtypes[0][1] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    return (
        vectors_df.where(F.col("vec_id").isNotNull())
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(F.when(_is_valid_vector(vector), vector)).alias("embedding"))
    )


def as_matrix(vectors: pa.Array, dim: int | None = None) -> np.ndarray:
    """Return a float64 matrix with one row per vector, zero-padding shorter vectors."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), dim or lengths.max()))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    """Normalize rows to unit length, rescaling first so squares don't overflow or underflow."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def inner_products(
    left: np.ndarray, right: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
):
    """Compute the inner products of the given row pairs, summing in component order.

    Rounding in matrix multiplication varies by position, which would break ties arbitrarily.
    """
    products = np.empty(len(left_idx))
    for block in iter_row_blocks(len(left_idx), left.shape[1]):
        products[block] = (left[left_idx[block]] * right[right_idx[block]]).cumsum(
            axis=1
        )[:, -1]
    return products


def _is_valid_vector(vector: Column) -> Column:
    # Spark sorts NaN above infinity.
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    return (
        ~F.exists(vector, lambda x: x.isNull())
        & (max_abs > 0)
        & (max_abs < float("inf"))
    )
