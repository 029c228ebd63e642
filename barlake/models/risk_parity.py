"""Risk parity weights, which give every member of a watchlist an equal risk contribution.

Write the covariance as S = AAᵀ + εI, with one row of A per member. The weights are proportional to the
positive x with x·(Sx) = 1 elementwise. Given the portfolio's daily returns y = Aᵀx, each entry of x
depends only on its own row, so Newton's method only solves for y, which has one entry per day. It needs only
sums over the members, computed in a single task for small watchlists and distributed for very large ones.
"""

from collections.abc import Callable, Iterator
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from barlake.operators.matrices import aligned, in_chunks
from barlake.operators.series import (
    calendar_of,
    informative,
    pack_returns,
    total_of,
    with_series,
)
from barlake.schemas import DOUBLE, LONG, TEXT, struct_of
from barlake.session import checkpoint

# Regularization term ε, which keeps the covariance positive definite.
RIDGE = 1e-8

# Maximum watchlist size to solve in a single task: 20 MB for half a year of returns.
MAX_TASK_MEMBERS = 20_000

WEIGHTS_SCHEMA = struct_of(
    watchlist_id=LONG, ticker=TEXT, weight=DOUBLE, portfolio_volatility=DOUBLE
)

_MAX_ITERATIONS = 200
_STEP_LENGTHS = 0.5 ** np.arange(40)

# Applies a function to row blocks of A and returns the flattened sum of its results.
SumAggregator = Callable[[Callable[[np.ndarray], np.ndarray]], np.ndarray]


def compute_risk_parity_weights(
    bars: DataFrame,
    watchlists: DataFrame,
    after: date,
    min_returns: int = 60,
    max_task_members: int = MAX_TASK_MEMBERS,
) -> DataFrame:
    """Compute each eligible member's `weight` and its watchlist's volatility.

    A member is eligible if it has at least `min_returns` returns later than `after`, and they are not constant.
    The covariance spans the dates on which any eligible member has a return; missing returns are filled with 0.
    """
    series = informative(pack_returns(bars, after), min_returns)
    memberships = watchlists.select("watchlist_id", "ticker").distinct()
    members = with_series(memberships, series)
    large_watchlists = (
        memberships.groupBy("watchlist_id")
        .count()
        .filter(col("count") > max_task_members)
    )

    small_watchlist_members = members.join(
        large_watchlists, "watchlist_id", "left_anti"
    )
    weights = small_watchlist_members.groupBy("watchlist_id").applyInArrow(
        _solve_local, WEIGHTS_SCHEMA
    )
    for watchlist_id, _ in large_watchlists.toLocalIterator():
        weights = weights.union(
            _solve_distributed(
                checkpoint(members.filter(col("watchlist_id") == watchlist_id))
            )
        )
    return weights


def _solve_local(members: pa.Table) -> pa.Table:
    # The triangular QR factor gives the same covariance with no more columns than members.
    factor = np.linalg.qr(_build_covariance_factor(members).T, mode="r").T
    return _build_weights_table(
        members, factor, *_solve(lambda func: np.ravel(func(factor)))
    )


def _solve_distributed(members: DataFrame) -> DataFrame:
    calendar = calendar_of(members)
    solution = _solve(
        lambda func: total_of(
            members, lambda batch: func(_build_covariance_factor(batch, calendar))
        )
    )

    def compute_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches):
            yield from _build_weights_table(
                batch, _build_covariance_factor(batch, calendar), *solution
            ).to_batches()

    return members.mapInArrow(compute_weights, WEIGHTS_SCHEMA)


def _build_covariance_factor(
    members: pa.Table | pa.RecordBatch, calendar: np.ndarray | None = None
) -> np.ndarray:
    filled = np.nan_to_num(aligned(members, calendar)[0])
    return (filled - filled.mean(axis=1, keepdims=True)) / np.sqrt(filled.shape[1] - 1)


def _solve_holdings(exposure: np.ndarray) -> np.ndarray:
    """Return the positive root x of x·(exposure + εx) = 1, avoiding catastrophic cancellation."""
    stable_term = np.abs(exposure) + np.sqrt(exposure**2 + 4 * RIDGE)
    return np.where(exposure > 0, 2 / stable_term, stable_term / (2 * RIDGE))


def _solve(sum_blocks: SumAggregator) -> tuple[np.ndarray, float, float]:
    """Run Newton's method and return the portfolio's daily returns y, the sum of x and the member count."""
    initial = sum_blocks(
        lambda block: np.append(
            (block / np.linalg.norm(block, axis=1, keepdims=True)).sum(axis=0),
            len(block),
        )
    )
    direction, num_members = initial[:-1], initial[-1]
    y = direction * np.sqrt(num_members) / max(np.linalg.norm(direction), 1.0)

    def compute_derivatives(block: np.ndarray) -> np.ndarray:
        x = _solve_holdings(block @ y)
        return np.vstack([x @ block, block.T * (x**2 / (1 + RIDGE * x**2)) @ block])

    for _ in range(_MAX_ITERATIONS):
        sums = sum_blocks(compute_derivatives).reshape(-1, len(y))
        gradient = y - sums[0]
        step = np.linalg.solve(np.eye(len(y)) + sums[1:], gradient)
        decrement = gradient @ step
        y = y - step if decrement < 0.05 else _line_search(sum_blocks, y, step)
        if decrement < 1e-16 * num_members:
            return (
                y,
                sum_blocks(lambda block: _solve_holdings(block @ y).sum())[0],
                num_members,
            )
    raise ArithmeticError("the risk parity weights did not converge")


def _line_search(
    sum_blocks: SumAggregator, y: np.ndarray, step: np.ndarray
) -> np.ndarray:
    """Return the next iterate with the lowest convex objective, evaluating all Newton step lengths in one pass."""
    candidates = y[:, None] - step[:, None] * _STEP_LENGTHS

    def compute_objective(block: np.ndarray) -> np.ndarray:
        x = _solve_holdings(block @ candidates)
        return (np.log(x) + RIDGE * x**2 / 2).sum(axis=0)

    return candidates[
        :, np.argmin((candidates**2).sum(axis=0) / 2 + sum_blocks(compute_objective))
    ]


def _build_weights_table(
    members: pa.Table | pa.RecordBatch,
    factor: np.ndarray,
    y: np.ndarray,
    scale: float,
    num_members: float,
) -> pa.Table:
    weights = _solve_holdings(factor @ y) / scale
    # Each member contributes 1 to xᵀSx, so the portfolio variance at weights x/scale is num_members/scale².
    volatility = np.full(len(factor), np.sqrt(num_members) / scale)
    return pa.table(
        [members["watchlist_id"], members["ticker"], weights, volatility],
        WEIGHTS_SCHEMA.names,
    )
