"""Test estimates and models against pandas reference results, synthetic ground truth and held-out data."""

from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from barlake.analytics import history, peers
from barlake.analytics import queries as analytics
from barlake.defaults import RECENT_AFTER, TEST_FROM
from barlake.models import factors, forecasts, garch, profiles, risk_parity, sectors
from barlake.sources.dataset import Dataset
from tests.builders import make_bar, values_by_date, make_daily_bars, day, frame, values
from tests.comparing import assert_same_rows


@pytest.fixture(params=["odd_tables", "large_tables"])
def data(request, spark):
    return Dataset(spark, request.getfixturevalue(request.param))


@pytest.fixture
def large(spark, large_tables):
    return Dataset(spark, large_tables)


def load_pandas_bars(data):
    """Load valid bars into pandas, sorted by ticker and date, with daily returns in the `gain` column."""
    bars = (
        data.bars("close", "volume")
        .toArrow()
        .to_pandas()
        .sort_values(["ticker", "date"], ignore_index=True)
    )
    prev_close = bars.groupby("ticker")["close"].shift()
    return bars.assign(gain=(bars["close"] - prev_close) / prev_close)


def build_return_matrix(data, after=datetime(1900, 1, 1), min_returns=60):
    """Build a date-by-ticker return matrix, excluding tickers with too few or constant returns."""
    matrix = load_pandas_bars(data).pivot(index="date", columns="ticker", values="gain")
    matrix = matrix[matrix.index > pd.Timestamp(after)]
    return matrix.loc[:, (matrix.count() >= min_returns) & (matrix.nunique() > 1)]


def test_approx_quantile_rank_error_is_within_tolerance(data):
    bars = (
        load_pandas_bars(data)
        .merge(data.companies().toPandas())
        .dropna(subset=["gain", "sector"])
    )
    sector_returns = {
        sector: np.sort(group["gain"]) for sector, group in bars.groupby("sector")
    }
    rows = analytics.approx_return_quantiles(data.spark, data.folder).collect()

    assert len(rows) == 5 * len(sector_returns)
    for sector, percentile, count, estimate in rows:
        ranks = np.flatnonzero(sector_returns[sector] == estimate) + 1
        assert count == len(sector_returns[sector])
        assert np.abs(ranks - count * percentile / 100).min() <= 0.001 * count + 1


def test_approx_active_tickers_are_within_five_percent(data):
    trades = data.ticks().toArrow().to_pandas().drop_duplicates("tick_id")
    result = (
        analytics.approx_active_tickers(data.spark, data.folder)
        .toPandas()
        .sort_values("period_start")
    )
    for level, unit in (("hour", "h"), ("day", "D")):
        periods = trades.groupby(trades["traded_at"].dt.floor(unit))
        estimated = result[result["level"] == level]
        assert estimated["period_start"].tolist() == list(periods.groups)
        assert estimated["tick_count"].tolist() == periods.size().tolist()
        np.testing.assert_allclose(
            estimated["active_tickers"], periods["ticker"].nunique(), rtol=0.05
        )


@pytest.mark.parametrize("bucket_size", [4, 128])
def test_lsh_finds_correlated_pairs_with_high_recall_and_no_false_positives(
    data, bucket_size
):
    matrix = build_return_matrix(data, RECENT_AFTER)
    exact_corr = (
        matrix.corr(min_periods=100)
        .round(4)
        .rename_axis(index="a", columns="b")
        .stack()
    )
    expected = {
        (a, b): value
        for (a, b), value in exact_corr[exact_corr >= 0.85].items()
        if a < b
    }
    actual = values(
        peers.find_correlated_pairs(
            data.valid_rows(), RECENT_AFTER, bucket_size=bucket_size
        )
    )

    assert len(actual) == len({row[:2] for row in actual}) >= 0.9 * len(expected) > 0
    for a, b, common_days, correlation in actual:
        assert (common_days, correlation) == (
            len(matrix[[a, b]].dropna()),
            expected[a, b],
        )


@pytest.mark.parametrize("max_dense_days", [factors.MAX_DENSE_DAYS, 100])
def test_market_factor_matches_leading_singular_vector(
    spark, odd_tables, max_dense_days
):
    data = Dataset(spark, odd_tables)
    matrix = build_return_matrix(data)
    _, singular_values, vt = np.linalg.svd(
        ((matrix - matrix.mean()) / matrix.std()).fillna(0), full_matrices=False
    )

    result = (
        factors.market_factor(data.valid_rows(), max_dense_days=max_dense_days)
        .toPandas()
        .sort_values("ticker")
    )

    assert (
        dict(zip(result["ticker"], result["return_count"])) == matrix.count().to_dict()
    )
    np.testing.assert_allclose(
        result["loading"], vt[0] * np.sign(vt[0].sum()), atol=1e-10
    )
    np.testing.assert_allclose(
        result["explained_share"], singular_values[0] ** 2 / (singular_values**2).sum()
    )


def test_risk_parity_equalizes_risk_contributions(data):
    matrix = build_return_matrix(data, RECENT_AFTER)
    result = risk_parity.compute_risk_parity_weights(
        data.valid_rows(), data.watchlists(), RECENT_AFTER
    ).toPandas()

    eligible = [
        member for member in values(data.watchlists().distinct()) if member[1] in matrix
    ]
    assert sorted(zip(result["watchlist_id"], result["ticker"])) == eligible
    for _, members in result.groupby("watchlist_id"):
        weights = members["weight"].to_numpy()
        covariance = matrix[members["ticker"]].dropna(how="all").fillna(
            0
        ).cov() + 1e-8 * np.eye(len(members))
        risk_contributions = weights * (covariance.to_numpy() @ weights)
        assert weights.min() > 0 and weights.sum() == pytest.approx(1)
        np.testing.assert_allclose(
            risk_contributions, risk_contributions.mean(), rtol=1e-8
        )
        np.testing.assert_allclose(
            members["portfolio_volatility"],
            np.sqrt(risk_contributions.sum()),
            rtol=1e-8,
        )


def test_risk_parity_weights_match_when_watchlist_exceeds_task_limit(spark, odd_tables):
    data = Dataset(spark, odd_tables)
    inputs = data.valid_rows(), data.watchlists(), RECENT_AFTER
    assert_same_rows(
        risk_parity.compute_risk_parity_weights(*inputs, max_task_members=8),
        risk_parity.compute_risk_parity_weights(*inputs),
    )


def test_risk_profiles_have_expected_features_and_compact_clusters(data):
    bars = load_pandas_bars(data)
    returns = bars["gain"].clip(-0.2, 0.2).groupby(bars["ticker"])
    drawdowns = (bars["close"] / bars.groupby("ticker")["close"].cummax() - 1).groupby(
        bars["ticker"]
    )
    features = pd.concat([returns.mean(), returns.std(), drawdowns.min()], axis=1)[
        returns.count() >= 60
    ]

    result = (
        profiles.cluster_risk_profiles(data.bars("close"))
        .toPandas()
        .set_index("ticker")
        .sort_index()
    )

    np.testing.assert_allclose(result[list(profiles.FEATURES)], features, atol=1e-12)
    points = ((features - features.mean()) / features.std()).to_numpy()
    labels = result["profile"].to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.stack([points[labels == label].mean(axis=0) for label in range(5)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.55 * (points**2).sum()


def test_profile_count_is_capped_by_distinct_feature_vectors(spark):
    bars = (
        make_daily_bars("FLAT", [5] * 70)
        + make_daily_bars("STILL", [9] * 70)
        + make_daily_bars("WILD", [5, 6] * 35)
    )
    result = profiles.cluster_risk_profiles(frame(spark, bars))
    assert values(result, "ticker", "profile") == [
        ("FLAT", 0),
        ("STILL", 0),
        ("WILD", 1),
    ]


def select_test_examples(bars, earlier, later):
    by_ticker = bars.groupby("ticker")
    has_full_window = (by_ticker.cumcount() >= earlier) & (
        by_ticker.cumcount(ascending=False) >= later
    )
    return bars[has_full_window & (bars["date"] >= pd.Timestamp(TEST_FROM))]


def to_sorted_pandas(df):
    return df.toArrow().to_pandas().sort_values(["ticker", "date"])


def test_volatility_forecast_beats_baseline(data):
    bars = load_pandas_bars(data)
    examples = select_test_examples(bars, earlier=30, later=20)
    returns = bars["gain"].to_numpy()

    result = forecasts.volatility_forecast(data.bars("close"), TEST_FROM)

    pdf = to_sorted_pandas(result.rows)
    indices = examples.index.to_numpy()[:, None]
    np.testing.assert_array_equal(pdf[["ticker", "date"]], examples[["ticker", "date"]])
    np.testing.assert_allclose(
        pdf["actual"],
        returns[indices + np.arange(1, 21)].std(axis=1, ddof=1),
        atol=1e-12,
    )
    np.testing.assert_allclose(
        pdf["baseline"],
        returns[indices - np.arange(30)].std(axis=1, ddof=1),
        atol=1e-12,
    )
    assert pdf["predicted"].min() >= 0
    assert result.scores["model_error"] == pytest.approx(
        (pdf["predicted"] - pdf["actual"]).abs().mean()
    )
    assert (
        len(pdf) < 5000
        or result.scores["model_error"] < result.scores["baseline_error"]
    )


def test_volume_forecast_distinguishes_spikes_from_normal_days(data):
    bars = load_pandas_bars(data)
    volume_window = bars.groupby("ticker")["volume"].rolling(30, min_periods=1)
    is_spike = (
        2 * bars["volume"] * volume_window.count().to_numpy()
        > 3 * volume_window.sum().to_numpy()
    )
    examples = select_test_examples(bars, earlier=29, later=1)

    result = forecasts.volume_spike_forecast(data.bars("close", "volume"), TEST_FROM)

    pdf = to_sorted_pandas(result.rows)
    assert pdf["next_is_spike"].tolist() == is_spike[examples.index + 1].tolist()
    assert pdf["probability"].between(0, 1).all()
    positive_ranks = pdf["probability"].rank()[pdf["next_is_spike"]]
    auc = (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        len(pdf) - len(positive_ranks)
    )
    assert result.scores["area_under_roc"] == pytest.approx(auc, abs=0.002)
    assert len(pdf) < 5000 or auc >= 0.7


def test_direction_forecast_learns_synthetic_mean_reversion(spark):
    noise = np.random.default_rng(0).normal(100, 1, (3, 300))
    bars = [
        row
        for i, prices in enumerate(noise)
        for row in make_daily_bars(f"T{i}", prices, first_day=-200)
    ]
    result = forecasts.direction_forecast(
        frame(spark, bars + make_daily_bars("YOUNG", [1, 2])), TEST_FROM, pending=True
    )
    assert result.rows.where("next_is_up IS NOT NULL").count() == 3 * 98
    assert (
        values(result.rows.where("next_is_up IS NULL AND probability > 0"), "date")
        == [day(99)] * 3
    )
    assert result.scores["area_under_roc"] > 0.75


@pytest.mark.parametrize(
    ("forecast", "column"),
    [
        (forecasts.volatility_forecast, "predicted"),
        (forecasts.volume_spike_forecast, "probability"),
        (forecasts.direction_forecast, "probability"),
    ],
)
def test_forecasts_have_no_lookahead_bias(spark, odd_tables, forecast, column):
    bars = Dataset(spark, odd_tables).bars()
    is_future = "date > '2025-01-02'"
    perturbed_bars = bars.withColumns(
        {
            name: expr(f"if({is_future}, {name} * day(date), {name})")
            for name in ("close", "volume")
        }
    )
    original_df, perturbed_df = (
        forecast(df, TEST_FROM)
        .rows.where(f"NOT {is_future}")
        .select("ticker", "date", F.round(column, 7))
        for df in (bars, perturbed_bars)
    )
    assert values(original_df) == values(perturbed_df) != []


def test_sector_prediction_is_accurate_on_held_out_tickers(large):
    result = sectors.predict_sectors(
        large.bars("close"), large.companies(), col("ticker") < "G"
    )
    held_out = result.rows.where("known_sector IS NOT NULL").toPandas()
    assert len(held_out) >= 100
    assert result.scores["accuracy"] == pytest.approx(
        (held_out["known_sector"] == held_out["predicted_sector"]).mean()
    )
    assert result.scores["accuracy"] >= 0.75


def test_predicts_only_sectors_seen_in_training(spark, odd_tables):
    data = Dataset(spark, odd_tables)

    def collect_predictions(held_out):
        return values(
            sectors.predict_sectors(data.bars("close"), data.companies(), held_out).rows
        )

    rows = collect_predictions(col("ticker").isin("KRUNEQ", "VYXANO"))
    assert [row[:2] for row in rows] == [
        ("KRUNEQ", ""),
        ("MKTALL", None),
        ("UNLISTED", None),
        ("VYXANO", "Tech"),
    ]
    assert {row[2] for row in rows} <= {"Tech", "tech", " Tech "}
    assert {row[2] for row in collect_predictions(lit(True))} == {None}


def test_garch_recovers_parameters_from_simulated_returns(spark):
    omega, alpha, beta = 1e-5, 0.12, 0.83
    variance, returns = omega / (1 - alpha - beta), []
    for shock in np.random.default_rng(1).standard_normal(6000):
        returns.append(shock * variance**0.5)
        variance = omega + alpha * returns[-1] ** 2 + beta * variance
    prices_with_split = np.cumprod([100.0, 0.25, *(1 + np.array(returns))])
    bars = (
        make_daily_bars("A", prices_with_split)
        + make_daily_bars("FLAT", [5] * 200)
        + make_daily_bars("YOUNG", [1, 1.1, 0.99])
        + make_daily_bars("NEW", [1])
    )

    fit, flat_fit, single_bar_fit, short_history_fit = fits = sorted(
        garch.fit_garch(frame(spark, bars)).collect()
    )

    assert [row["fit_status"] for row in fits] == [
        "converged",
        "no_variation",
        "too_few_returns",
        "too_few_returns",
    ]
    assert [row["excluded_returns"] for row in fits] == [1, 0, 0, 0]
    assert [
        row["next_day_volatility"]
        for row in (flat_fit, single_bar_fit, short_history_fit)
    ] == [0, None, pytest.approx(0.1)]
    assert single_bar_fit["last_date"] == day(1)
    assert fit[:3] == ("A", day(len(prices_with_split)), len(returns))
    assert (fit["alpha"], fit["beta"]) == pytest.approx((alpha, beta), abs=0.03)
    variance = fit["long_run_volatility"] ** 2
    log_likelihood = 0.0
    for squared_residual in (np.array(returns) - fit["mean_return"]) ** 2:
        log_likelihood -= (
            np.log(2 * np.pi * variance) + squared_residual / variance
        ) / 2
        variance = (
            fit["omega"] + fit["alpha"] * squared_residual + fit["beta"] * variance
        )
    assert (fit["next_day_volatility"], fit["log_likelihood"]) == pytest.approx(
        (variance**0.5, log_likelihood)
    )


def test_garch_forecasts_are_stable_under_tighter_tolerances(
    spark, sample_tables, monkeypatch
):
    bars = Dataset(spark, sample_tables).valid_rows()

    def compute_forecasts():
        return dict(
            values(
                garch.fit_garch(bars).where("fit_status = 'converged'"),
                "ticker",
                "next_day_volatility",
            )
        )

    baseline = compute_forecasts()
    monkeypatch.setattr(garch, "_FINEST_REACH", 1e-5)
    monkeypatch.setattr(garch, "_LEAST_GAIN", 1e-8)
    assert baseline == pytest.approx(compute_forecasts(), rel=2e-3)


def test_split_adjustment_reverses_synthetic_splits(spark):
    true_prices = 50 * np.cumprod(1 + np.random.default_rng(0).normal(0, 0.01, 40))
    split_factors = [3 * 0.1 * 2] * 10 + [0.1 * 2] * 10 + [2] * 10 + [1] * 10
    raw_bars = [
        make_bar("A", n, true_prices[n] * factor, volume=round(600 / factor))
        for n, factor in enumerate(split_factors)
    ]

    adjusted_df = history.adjust_for_splits(frame(spark, raw_bars))

    np.testing.assert_allclose(values_by_date(adjusted_df, "close"), true_prices)
    assert set(values(adjusted_df, "volume")) == {600}
    assert values_by_date(
        adjusted_df.where("split_ratio IS NOT NULL"), "split_ratio"
    ) == [3, 0.1, 2]


def test_split_adjustment_ignores_bad_prints_crashes_and_unconfirmed_jumps(spark):
    bars = [
        *make_daily_bars("PRINT", [10, 10, 10, 100, 10, 10, 10]),
        *make_daily_bars("CRASH", [10, 10, 10]),
        make_bar("CRASH", 4, 5.0, open=10.0, high=10.0),
        *make_daily_bars("CRASH", [5, 5], first_day=5),
        *make_daily_bars("LAST", [10, 10, 10, 5]),
        make_bar("ALONE", 1, volume=None),
    ]
    adjusted_df = history.adjust_for_splits(frame(spark, bars))
    assert_same_rows(adjusted_df.select(*frame(spark, []).columns), frame(spark, bars))
