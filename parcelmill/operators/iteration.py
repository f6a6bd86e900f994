"""Solve the fixed-point equation `x = f(x)` for a vector stored in a DataFrame."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_prepend, col, greatest, least, lit

from parcelmill.sources.workspace import checkpoint

_HISTORY_SIZE = 12
_MAX_EXTRAPOLATION = 1.0
_DIVERGENCE_FACTOR = 10.0


def solve_fixed_point(
    initial_df: DataFrame,
    key: str,
    update: Callable[[DataFrame], DataFrame],
    tolerance: float = 1e-9,
    max_steps: int = 1000,
) -> DataFrame:
    """Iterate a contraction mapping until `value` converges; raise if `max_steps` is exceeded.

    `initial_df` and the result have one `value` per `key`; `update` takes such rows and returns
    f(x) as an `image` per key. Anderson acceleration (Anderson, 1965; Walker and Ni, 2011) combines
    recent images to minimize the residual, converging in about ten steps where plain iteration
    needs thousands. Only a small, bounded set of aggregates, such as the residual inner products,
    is collected to the driver.
    """
    empty_array = array().cast("array<double>")
    state_df = initial_df.withColumns(
        {"images": empty_array, "residuals": empty_array, "moved": lit(1.0)}
    )
    gram_matrix, min_residual = np.empty((0, 0)), np.inf
    for _ in range(max_steps):
        depth = min(len(gram_matrix) + 1, _HISTORY_SIZE)
        latest = {"images": col("image"), "residuals": col("image") - col("value")}
        updated_df = state_df.join(
            update(state_df.select(key, "value")), key
        ).withColumns(
            {
                name: F.slice(array_prepend(name, expr), 1, depth)
                for name, expr in latest.items()
            }
        )
        state_df = checkpoint(updated_df.drop("image"), "fixed-point")

        images, residuals = col("images"), col("residuals")
        max_delta, residual, *inner_products = state_df.agg(
            F.max("moved"),
            F.max(F.abs(residuals[0])),
            *[F.sum(residuals[0] * residuals[lag]) for lag in range(depth)],
        ).first()
        if not residual or max(max_delta, residual) < tolerance:
            return state_df.select(key, images[0].alias("value"))

        gram_matrix = np.pad(gram_matrix[: depth - 1, : depth - 1], ((1, 0), (1, 0)))
        gram_matrix[0, :] = gram_matrix[:, 0] = inner_products
        if residual > _DIVERGENCE_FACTOR * min_residual:
            gram_matrix, min_residual = gram_matrix[:1, :1], residual
        min_residual = min(min_residual, residual)

        extrapolation = sum(
            float(w) * (images[lag] - images[0])
            for lag, w in enumerate(_solve_mixing_weights(gram_matrix))
        )
        value = images[0] + greatest(
            least(extrapolation, lit(_MAX_EXTRAPOLATION)), lit(-_MAX_EXTRAPOLATION)
        )
        state_df = state_df.withColumns(
            {"value": value, "moved": F.abs(value - col("value"))}
        )
    raise ArithmeticError(f"No fixed point within {max_steps} steps.")


def _solve_mixing_weights(gram_matrix: np.ndarray) -> np.ndarray:
    """Return weights that sum to 1 and minimize the norm of the combined residuals."""
    norms = np.sqrt(np.diag(gram_matrix))
    cosines = gram_matrix / np.outer(norms, norms) + 1e-13 * np.eye(len(norms))
    weights = np.linalg.solve(cosines, 1 / norms) / norms
    return weights / weights.sum()
