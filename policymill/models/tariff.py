"""A multiplicative claim-frequency tariff, fitted by the method of marginal totals.

The factors are chosen so that fitted claims equal observed claims for every level of every rating factor.
This is the Poisson maximum-likelihood fit, which depends only on the totals for each combination of levels.
Spark aggregates those totals, so the solver receives at most one row per combination of the listed levels.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policymill.models import NotConvergedError
from policymill.operators.frames import select_once

RATING_FACTORS = {
    "Type_risk": (1, 2, 3, 4),
    "Area": (0, 1),
    "Second_driver": (0, 1),
    "Payment": (0, 1),
}

_NEGLIGIBLE_SHARE = 1e-14


def _newton_step(
    design_matrix: np.ndarray, expected: np.ndarray, claims: np.ndarray
) -> np.ndarray:
    """Return the Newton update to the logarithm of each cell's expected claims."""
    basis = np.linalg.svd(design_matrix, full_matrices=False)[0][
        :, : np.linalg.matrix_rank(design_matrix)
    ]
    _, singular_values, vt = np.linalg.svd(
        basis * np.sqrt(expected)[:, None], full_matrices=False
    )
    gradient = basis.T @ (claims - expected)
    return basis @ (vt.T @ (vt @ gradient / singular_values**2))


def solve_balanced_frequencies(
    design_matrix: np.ndarray,
    exposure: np.ndarray,
    claims: np.ndarray,
    max_steps: int = 200,
) -> np.ndarray:
    """Solve for each cell's claim frequency, given a 0/1 design matrix of cells (rows) by factor levels (columns).

    Uses Newton's method rather than iterative proportional fitting because some cells may reach 0 only in the limit.
    Each step shrinks those cells by a constant factor, until they can be set to 0 and removed from the active set.
    """
    active = ~design_matrix[:, design_matrix.T @ claims == 0].any(axis=1)
    expected = np.where(active, exposure * claims.sum() / max(exposure.sum(), 1), 0.0)
    for _ in range(max_steps):
        if not active.any():
            break
        delta = _newton_step(design_matrix[active], expected[active], claims[active])
        max_delta = np.abs(delta).max()
        expected[active] *= np.exp(delta / max(max_delta / 2, 1))
        is_negligible = (
            (claims[active] == 0)
            & (delta < -0.5)
            & (expected[active] < _NEGLIGIBLE_SHARE * claims.sum())
        )
        active[active] = ~is_negligible
        expected[~active] = 0
        if max_delta < 1e-9:
            break
    else:
        raise NotConvergedError(f"the tariff isn't balanced after {max_steps} steps")
    return expected / exposure


def fit_tariff(
    cleaned: DataFrame,
    factors: Mapping[str, Sequence[int]] = RATING_FACTORS,
    claims: str = "N_claims_year",
) -> DataFrame:
    """Fit the tariff and return policy_rows, claims and fitted_frequency for each observed combination of levels.

    Rows with a null claim count or a code outside the listed levels are excluded.
    """
    valid_df = cleaned.where(
        reduce(and_, [F.col(name).isin(*levels) for name, levels in factors.items()])
    )
    cells = (
        select_once(valid_df, *factors, claims)
        .where(F.col(claims).isNotNull())
        .groupBy(*factors)
        .agg(F.count("*").alias("policy_rows"), F.sum(claims).alias("claims"))
        .toArrow()
    )
    design_matrix = np.column_stack(
        [cells[name].to_numpy() == level for name in factors for level in factors[name]]
    )
    exposure, observed = (
        cells[name].to_numpy().astype(float) for name in ("policy_rows", "claims")
    )
    fitted = solve_balanced_frequencies(design_matrix.astype(float), exposure, observed)
    return cleaned.sparkSession.createDataFrame(
        cells.append_column("fitted_frequency", [fitted])
    )
