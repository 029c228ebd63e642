"""Market factor estimation: the first principal component of returns across all tickers.

Let Z be the days-by-tickers matrix of standardized returns. `Z.T @ Z` grows quadratically with the number of tickers,
but `Z @ Z.T` has the same leading eigenvalue and is only days by days. Spark computes it as a sum over tickers.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from barlake.operators.matrices import aligned, in_chunks, lengths, standardized
from barlake.operators.series import calendar_of, informative, pack_returns, total_of
from barlake.schemas import DOUBLE, LONG, TEXT, struct_of
from barlake.session import checkpoint
from barlake.sources.frames import create_empty_dataframe

LOADINGS_SCHEMA = struct_of(ticker=TEXT, return_count=LONG, loading=DOUBLE)

# Up to this many days, the full Z @ Z.T (32 MB) is computed in one pass. Longer histories use subspace iteration.
MAX_DENSE_DAYS = 2048
_BASIS_WIDTH = 64
_MAX_PASSES = 500
_TOLERANCE = 1e-12


def market_factor(
    bars: DataFrame, min_returns: int = 60, max_dense_days: int = MAX_DENSE_DAYS
) -> DataFrame:
    """Return each ticker's `loading` on the unit-norm first component, and the `explained_share` of total variance.

    Tickers need at least `min_returns` returns, not all equal. The sign is chosen so the loadings have a positive sum.
    """
    series = checkpoint(informative(pack_returns(bars), min_returns))
    calendar = calendar_of(series)
    if not len(calendar):
        return create_empty_dataframe(
            bars.sparkSession, struct_of(LOADINGS_SCHEMA, explained_share=DOUBLE)
        )
    eigenvalue, factor, total_variance = _leading_eigenpair(
        series, calendar, max_dense_days
    )

    def compute_loadings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches):
            loadings = _scores(batch, calendar) @ factor / np.sqrt(eigenvalue)
            counts = lengths(batch["days"]).astype(np.int64)
            yield pa.record_batch(
                [batch["ticker"], counts, loadings], LOADINGS_SCHEMA.names
            )

    return series.mapInArrow(compute_loadings, LOADINGS_SCHEMA).withColumn(
        "explained_share", lit(eigenvalue / total_variance)
    )


def _scores(batch: pa.RecordBatch, calendar: np.ndarray) -> np.ndarray:
    return standardized(aligned(batch, calendar)[0])


def _leading_eigenpair(
    series: DataFrame, calendar: np.ndarray, max_dense_days: int
) -> tuple[float, np.ndarray, float]:
    """Compute the leading eigenvalue, sign-normalized eigenvector and trace of `Z @ Z.T` by subspace iteration."""
    num_days = len(calendar)
    basis = None
    if num_days > max_dense_days:
        basis = np.linalg.qr(
            np.random.default_rng(0).standard_normal((num_days, _BASIS_WIDTH))
        ).Q

    def compute_partial_sums(batch: pa.RecordBatch) -> np.ndarray:
        z = _scores(batch, calendar)
        return np.column_stack(
            [
                z.T @ (z if basis is None else z @ basis),
                z.sum(axis=0),
                (z**2).sum(axis=0),
            ]
        )

    for _ in range(_MAX_PASSES):
        totals = total_of(series, compute_partial_sums).reshape(num_days, -1)
        gram_product = totals[:, :-2]
        daily_sums = totals[:, -2]
        daily_sum_squares = totals[:, -1]
        eigenvalues, eigenvectors = np.linalg.eigh(
            gram_product if basis is None else basis.T @ gram_product
        )
        eigenvalue = eigenvalues[-1]
        eigenvector = eigenvectors[:, -1]
        factor = eigenvector if basis is None else basis @ eigenvector
        if (
            basis is None
            or np.linalg.norm(gram_product @ eigenvector - eigenvalue * factor)
            <= _TOLERANCE * eigenvalue
        ):
            return (
                float(eigenvalue),
                factor * np.copysign(1, factor @ daily_sums),
                float(daily_sum_squares.sum()),
            )
        basis = np.linalg.qr(gram_product).Q
    raise ArithmeticError("the market factor did not converge")
