"""Solver for symmetric positive definite linear systems with one unknown per DataFrame row."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from jobtide.core.scratch import materialize

MAX_ITERATIONS = 500


def solve_conjugate_gradient(
    state: DataFrame,
    matvec: Callable[[DataFrame], DataFrame],
    error: Column,
    tolerance: float,
) -> DataFrame:
    """Update ``score`` until the aggregate ``error`` of its ``residual`` is within ``tolerance``.

    Each row of ``state`` also has a ``key`` and its diagonal matrix entry, ``total``. The unknown
    is ``score / total``. ``matvec`` must add an ``image`` column containing the product of the
    matrix and ``residual / total``. Uses the Chronopoulos and Gear (1989) conjugate gradient
    variant, which needs one matrix-vector product and one aggregation per iteration.
    """
    diagonal = col("total")
    residual = col("residual")
    product = col("image")
    state = state.withColumns({"direction": lit(0.0), "direction_image": lit(0.0)})
    prev_norm_sq, step_size = math.inf, 1.0
    for _ in range(MAX_ITERATIONS):
        state = materialize(matvec(state))
        current_error, norm_sq, curvature = state.agg(
            error,
            F.sum(residual * residual / diagonal),
            F.sum(residual * product / diagonal),
        ).first()
        if current_error is None or current_error <= tolerance:
            return state
        beta = norm_sq / prev_norm_sq
        prev_norm_sq = norm_sq
        step_size = norm_sq / (curvature - beta * norm_sq / step_size)
        direction = residual + beta * col("direction")
        direction_product = product + beta * col("direction_image")
        state = state.select(
            "key",
            diagonal,
            (col("score") + step_size * direction).alias("score"),
            (residual - step_size * direction_product).alias("residual"),
            direction.alias("direction"),
            direction_product.alias("direction_image"),
        )
    raise ArithmeticError(
        f"the solution is still off by up to {current_error}, more than {tolerance}"
    )
