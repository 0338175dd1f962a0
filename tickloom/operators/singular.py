"""Compute the leading left singular vector of a sparse matrix with many rows and many columns.

It is the leading eigenvector of `G = A A'`, found by a restarted block Krylov method. `G` is never
materialized: multiplying by it takes two joins. The basis vectors stay in a DataFrame with one row per
matrix row, and only their inner products, at most a 48 by 48 matrix, are collected to the driver.
MLlib's SVD would hold either `G` or the vectors on one machine.
"""

import json
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    concat,
    count,
    from_json,
    lit,
    posexplode,
    transform,
    xxhash64,
    zip_with,
)

from tickloom.workspace import materialize

_NEW_VECTORS_PER_STEP = 8
_RETAINED_VECTORS_PER_STEP = 16


class _RitzPairs(NamedTuple):
    """Approximate eigenpairs by descending eigenvalue. `mix[i]` holds the basis coefficients of eigenvector i."""

    values: np.ndarray
    mix: np.ndarray
    residual: float


def leading_singular_vector(
    entries: DataFrame, tolerance: float = 2e-5, max_steps: int = 200
) -> DataFrame:
    """Return `entries`, `loading` and `variance_share` per row of a matrix given as `row`, `column` and `value`.

    The loadings have unit norm, a non-negative sum, and an error of about `tolerance` at most.
    `variance_share` is the squared singular value divided by the total sum of squares. A zero matrix yields nulls.
    """
    entries = materialize(entries)
    sum_of_squares = F.sum(col("value") ** 2).alias("squares")
    row_stats = materialize(
        entries.groupBy("row").agg(count("*").alias("entries"), sum_of_squares)
    )
    squared_norm = row_stats.agg(F.sum("squares")).first()[0]
    if not squared_norm:
        null_double = lit(None).cast("double")
        return row_stats.select(
            "row",
            "entries",
            null_double.alias("loading"),
            null_double.alias("variance_share"),
        )

    normalized = entries.withColumn("value", col("value") / squared_norm**0.5)
    # Deterministic pseudo-random initial vectors, weighted towards the rows with the largest values.
    initial_vectors = array(
        *(
            col("squares") * xxhash64("row", lit(i)) / 2.0**63
            for i in range(_NEW_VECTORS_PER_STEP)
        )
    )
    empty_array = array().cast("array<double>")
    subspace = row_stats.select(
        "row",
        "entries",
        empty_array.alias("basis"),
        empty_array.alias("image"),
        initial_vectors.alias("fresh"),
    )
    for _ in range(max_steps):
        subspace = materialize(_extend_basis(subspace, normalized))
        gram_matrix, basis_sums = _inner_products(subspace)
        ritz_pairs = _estimate_eigenpairs(gram_matrix)
        eigengap = ritz_pairs.values[0] - (
            ritz_pairs.values[1] if len(ritz_pairs.values) > 1 else 0.0
        )
        # If the leading eigenvalues are equal, the gap is zero and any vector with a near-zero residual is valid.
        if ritz_pairs.residual <= max(
            tolerance * eigengap, 1e-7 * ritz_pairs.values[0]
        ):
            coefficients = ritz_pairs.mix[:1] * (
                1 if ritz_pairs.mix[0] @ basis_sums >= 0 else -1
            )
            loading = _linear_combinations("basis", coefficients)[0]
            variance_share = lit(float(ritz_pairs.values[0]))
            return subspace.select(
                "row",
                "entries",
                loading.alias("loading"),
                variance_share.alias("variance_share"),
            )
        subspace = _restart_basis(subspace, ritz_pairs)
    raise ArithmeticError(
        f"the leading singular vector did not converge in {max_steps} steps"
    )


def _extend_basis(subspace: DataFrame, entries: DataFrame) -> DataFrame:
    """Append the `fresh` vectors to `basis`, and their products with `G` to `image`."""

    def multiply(vectors: DataFrame, join_key: str, group_key: str) -> DataFrame:
        dot_products = (
            F.sum(col("value") * col("vector")[i]) for i in range(_NEW_VECTORS_PER_STEP)
        )
        return (
            entries.join(vectors, join_key)
            .groupBy(group_key)
            .agg(array(*dot_products).alias("vector"))
        )

    # Materializing gives Spark the vectors' actual size, so it broadcasts them when small and avoids shuffling the matrix.
    column_vectors = materialize(
        multiply(
            subspace.select("row", col("fresh").alias("vector")),
            join_key="row",
            group_key="column",
        )
    )
    return subspace.join(
        multiply(column_vectors, join_key="column", group_key="row"), "row"
    ).select(
        "row",
        "entries",
        concat("basis", "fresh").alias("basis"),
        concat("image", "vector").alias("image"),
    )


def _inner_products(subspace: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the Gram matrix of all basis and image vectors, and the sum of each basis vector."""
    vectors = subspace.select(concat("basis", "image").alias("all"))
    cells = (
        vectors.select(
            posexplode("all").alias("i", "left"), array_append("all", 1.0).alias("all")
        )
        .select("i", "left", posexplode("all").alias("j", "right"))
        .groupBy("i", "j")
        .agg(F.sum(col("left") * col("right")))
        .collect()
    )
    size = max(cell["j"] for cell in cells)
    matrix = np.array([cell[2] for cell in sorted(cells)]).reshape(size, size + 1)
    return matrix[:, :-1], matrix[: size // 2, -1]


def _estimate_eigenpairs(gram_matrix: np.ndarray) -> _RitzPairs:
    """Estimate eigenpairs by Rayleigh-Ritz projection onto the basis, which may be rank deficient."""
    size = len(gram_matrix) // 2
    basis_gram = gram_matrix[:size, :size]
    projected = gram_matrix[:size, size:]
    image_gram = gram_matrix[size:, size:]
    norms = np.sqrt(np.diag(basis_gram))
    scale = np.divide(1, norms, out=np.zeros(size), where=norms > 0)
    gram_eigvals, gram_eigvecs = np.linalg.eigh(basis_gram * np.outer(scale, scale))
    is_independent = gram_eigvals > 1e-8 * gram_eigvals[-1]
    orthonormal = (
        scale[:, None]
        * gram_eigvecs[:, is_independent]
        / np.sqrt(gram_eigvals[is_independent])
    )
    eigvals, eigvecs = np.linalg.eigh(orthonormal.T @ projected @ orthonormal)
    eigvals = eigvals[::-1][:_RETAINED_VECTORS_PER_STEP]
    coefficients = (orthonormal @ eigvecs).T[::-1][:_RETAINED_VECTORS_PER_STEP]
    return _RitzPairs(
        eigvals,
        coefficients,
        float(
            np.sqrt(
                max(
                    coefficients[0] @ image_gram @ coefficients[0] - eigvals[0] ** 2,
                    0.0,
                )
            )
        ),
    )


def _restart_basis(subspace: DataFrame, ritz_pairs: _RitzPairs) -> DataFrame:
    """Replace the basis with the Ritz vectors, and use the residuals of the leading ones as the `fresh` vectors."""
    residual_weights = np.zeros((_NEW_VECTORS_PER_STEP, 2 * ritz_pairs.mix.shape[1]))
    leading_weights = np.hstack(
        [-ritz_pairs.values[:, None] * ritz_pairs.mix, ritz_pairs.mix]
    )[:_NEW_VECTORS_PER_STEP]
    residual_weights[: len(leading_weights)] = leading_weights
    with_residuals = subspace.withColumn(
        "fresh", _linear_combinations(concat("basis", "image"), residual_weights)
    )
    return with_residuals.withColumns(
        {
            name: _linear_combinations(name, ritz_pairs.mix)
            for name in ("basis", "image")
        }
    )


def _linear_combinations(vectors: Column | str, weights: np.ndarray) -> Column:
    """Return one weighted sum of the vectors for each row of `weights`."""
    weights_literal = from_json(
        lit(json.dumps(weights.tolist())), "array<array<double>>"
    )
    return transform(
        weights_literal,
        lambda row: aggregate(
            zip_with(vectors, row, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
        ),
    )
