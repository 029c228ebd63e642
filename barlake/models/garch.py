"""Volatility clustering: a GARCH(1,1) model per ticker (Bollerslev, 1986).

The recursion is variance[t + 1] = omega + alpha * residual[t]**2 + beta * variance[t]. Variance targeting fixes the
long-run variance at the sample variance, leaving two parameters to fit by pattern search on the Gaussian
likelihood. The recursion is vectorized over all tickers in a batch and all candidate points.
"""

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, size

from barlake.functions.dates import from_epoch_days
from barlake.functions.quality import NORMAL_PRICE_RATIO_BOUNDS
from barlake.operators.matrices import in_chunks, lengths, padded
from barlake.operators.series import as_returns, pack_closes
from barlake.schemas import DOUBLE, LONG, TEXT, TIME, struct_of

GARCH_FIT_SCHEMA = struct_of(
    ticker=TEXT,
    last_date=TIME,
    return_count=LONG,
    mean_return=DOUBLE,
    omega=DOUBLE,
    alpha=DOUBLE,
    beta=DOUBLE,
    long_run_volatility=DOUBLE,
    next_day_volatility=DOUBLE,
    log_likelihood=DOUBLE,
    excluded_returns=LONG,
    fit_status=TEXT,
)

# Search points are the logits of alpha + beta and alpha / (alpha + beta), which guarantees stationarity.
_START_POINTS = np.array(
    list(product((-2.0, 0.5, 2.0, 3.0, 4.5), (-5.0, -3.0, -2.0, 0.0)))
)
_NEIGHBOUR_OFFSETS = np.array(list(product((0.0, -1.0, 1.0), repeat=2)))
_LOGIT_LIMIT = 8.0

# Convergence tolerances: minimum step size, and minimum improvement in loss (twice the negative log-likelihood).
_FINEST_REACH, _LEAST_GAIN = 2e-3, 1e-5


def fit_garch(bars: DataFrame, min_returns: int = 100) -> DataFrame:
    """Return one row per ticker in `bars`, with its fitted model and volatility forecast for the day after `last_date`.

    Returns large enough to suggest a split or bad print are excluded from the fit and counted in `excluded_returns`.
    `fit_status` is "converged", or the reason optimization was skipped: "too_few_returns" (fewer than `min_returns`)
    or "no_variation". Skipped tickers get a constant variance, with alpha and beta 0, and null for any statistic
    that cannot be estimated from their returns.
    """
    valid_returns = F.filter(
        "values",
        lambda daily_return: (1 + daily_return).between(*NORMAL_PRICE_RATIO_BOUNDS),
    )
    series = as_returns(
        pack_closes(bars).withColumn("last_date", from_epoch_days(array_max("days")))
    ).select(
        "ticker",
        "last_date",
        valid_returns.alias("values"),
        (size("values") - size(valid_returns)).cast("bigint").alias("excluded_returns"),
    )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches):
            yield _fit_batch(
                batch.take(np.argsort(-lengths(batch["values"]))), min_returns
            )

    return series.mapInArrow(fit_partition, GARCH_FIT_SCHEMA)


def _fit_batch(sorted_batch: pa.RecordBatch, min_returns: int) -> pa.RecordBatch:
    # The batch must be sorted by series length, descending.
    returns, mask = padded(sorted_batch["values"])
    count = mask.sum(axis=1)
    has_variation = ((returns != returns[:, :1]) & mask).any(axis=1)
    mean = returns.sum(axis=1) / np.where(count > 0, count, np.nan)
    sq_residuals = (
        np.where(mask & has_variation[:, None], returns - mean[:, None], 0) ** 2
    )
    variance = sq_residuals.sum(axis=1) / np.where(count > 1, count, np.nan)

    can_fit = has_variation & (count >= min_returns)
    alpha, beta, loss, next_variance = results = np.stack(
        np.broadcast_arrays(0.0, 0.0, count, 1.0)
    )
    if can_fit.any():
        scaled_sq_residuals = sq_residuals[can_fit] / variance[can_fit, None]
        fit_mask = mask[can_fit]
        best_points = _pattern_search(scaled_sq_residuals, fit_mask)[:, None]
        results[:, can_fit] = np.squeeze(
            [
                *_to_alpha_beta(best_points),
                *_evaluate_garch(
                    _split_by_day(scaled_sq_residuals, fit_mask), best_points
                ),
            ],
            axis=2,
        )

    log_likelihood = (
        -(loss + count * np.log(2 * np.pi * np.where(has_variation, variance, np.nan)))
        / 2
    )
    estimates = (
        mean,
        variance * (1 - alpha - beta),
        alpha,
        beta,
        *np.sqrt([variance, variance * next_variance]),
    )
    status = np.select(
        [can_fit, count < min_returns], ["converged", "too_few_returns"], "no_variation"
    )
    fit_columns = [
        count,
        *(
            pa.array(estimate, from_pandas=True)
            for estimate in (*estimates, log_likelihood)
        ),
    ]
    ticker, last_date, _, excluded_count = sorted_batch.columns
    return pa.record_batch(
        [ticker, last_date, *fit_columns, excluded_count, status],
        GARCH_FIT_SCHEMA.names,
    )


def _split_by_day(
    scaled_sq_residuals: np.ndarray, mask: np.ndarray
) -> list[np.ndarray]:
    return [
        day[:active_count, None]
        for day, active_count in zip(
            scaled_sq_residuals.T.copy(), mask.sum(axis=0), strict=True
        )
        if active_count
    ]


def _pattern_search(scaled_sq_residuals: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Find each ticker's best point by moving to the best neighbour, halving the step size when none improves the loss.

    An extra candidate repeats the accumulated displacement, which speeds up progress along long ridges. Every move
    lowers the loss by at least `_LEAST_GAIN` and the parameters are bounded, so no iteration limit is needed.
    """
    loss, _ = _evaluate_garch(
        _split_by_day(scaled_sq_residuals, mask),
        np.tile(_START_POINTS, (len(scaled_sq_residuals), 1, 1)),
    )
    best = _START_POINTS[loss.argmin(axis=1)]
    step_size = np.full(len(scaled_sq_residuals), 0.75)
    displacement = np.zeros_like(best)
    while len(active := np.flatnonzero(step_size >= _FINEST_REACH)):
        steps = np.concatenate(
            [
                step_size[active, None, None] * _NEIGHBOUR_OFFSETS,
                displacement[active, None],
            ],
            axis=1,
        )
        candidates = np.clip(best[active, None] + steps, -_LOGIT_LIMIT, _LOGIT_LIMIT)
        loss, _ = _evaluate_garch(
            _split_by_day(scaled_sq_residuals[active], mask[active]), candidates
        )
        loss[:, 0] -= _LEAST_GAIN
        best_indices = loss.argmin(axis=1)
        next_points = candidates[np.arange(len(active)), best_indices]
        improved = best_indices > 0
        displacement[active] = (
            displacement[active] + next_points - best[active]
        ) * improved[:, None]
        best[active], step_size[active] = next_points, np.where(
            improved, step_size[active], step_size[active] / 2
        )
    return best


def _to_alpha_beta(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    persistence, alpha_fraction = np.moveaxis(1 / (1 + np.exp(-points)), -1, 0)
    return persistence * alpha_fraction, persistence * (1 - alpha_fraction)


def _evaluate_garch(
    days: list[np.ndarray], points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the loss and the one-step-ahead variance for each ticker and candidate point.

    Each element of `days` holds the squared residuals, divided by long-run variance, of the tickers that have an
    observation at that time step.
    """
    alpha, beta = _to_alpha_beta(points)
    omega = 1 - alpha - beta
    variance = np.ones_like(alpha)
    loss = np.zeros_like(alpha)
    for sq_residuals in days:
        active = slice(len(sq_residuals))
        loss[active] += np.log(variance[active]) + sq_residuals / variance[active]
        variance[active] = (
            omega[active]
            + alpha[active] * sq_residuals
            + beta[active] * variance[active]
        )
    return loss, variance
