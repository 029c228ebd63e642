"""SQL definitions of the gold views, since a catalog can only persist views as SQL.

Each statement returns the same rows as the function of the same name in this package. Tests enforce this parity.
"""

from datetime import date

from barlake.functions.numeric import round_half_up_sql, integer_mean_sql
from barlake.functions.quality import VALID
from barlake.gold.performance import PERIOD_DAYS
from barlake.gold.prices import MOVING_AVERAGE_WINDOWS, VOLATILITY_WINDOWS
from barlake.operators import rolling
from barlake.operators.ranking import log_bucket_sql
from barlake.operators.rolling import TICKER_WINDOW_SQL, CUMULATIVE_WINDOW_SQL

FULL_MATRIX_VIEW = "gold_correlation_full"
PAIR_VIEWS = ("gold_correlation", FULL_MATRIX_VIEW)

_PREVIOUS_CLOSE = {"prev_close": f"lag(close) OVER ({TICKER_WINDOW_SQL})"}


def build_view_statements(
    silver_table: str, companies_table: str, as_of: date | None = None
) -> dict[str, str]:
    """Map each view name to its SELECT over `silver_table` and `companies_table`, with periods ending on `as_of`."""
    as_of_sql = f"DATE '{as_of:%Y-%m-%d}'" if as_of else "current_date()"
    ma_windows = {f"ma_{size}d": size for size in MOVING_AVERAGE_WINDOWS}
    volatility_windows = {f"volatility_{size}d": size for size in VOLATILITY_WINDOWS}
    queries = {
        "gold_daily_returns": _per_bar_sql(
            [_PREVIOUS_CLOSE],
            "sector, close, prev_close",
            _pct_change_sql("close", "prev_close", "daily_return_pct"),
        ),
        "gold_moving_average": _per_bar_sql(
            rolling.build_moving_average_steps(ma_windows),
            "close",
            *map(_rounded_column_sql, ma_windows),
        ),
        "gold_performance_summary": _performance_summary_sql(as_of_sql),
        "gold_cumulative_returns": _per_bar_sql(
            [{"first_close": f"first(close) OVER ({CUMULATIVE_WINDOW_SQL})"}],
            "sector, close",
            _pct_change_sql("close", "first_close", "cumulative_return_pct"),
        ),
        "gold_volatility": _per_bar_sql(
            rolling.build_moving_stddev_steps(volatility_windows),
            "sector",
            *map(_rounded_column_sql, volatility_windows),
        ),
        "gold_drawdown": _per_bar_sql(
            [{"peak_price": f"max(close) OVER ({CUMULATIVE_WINDOW_SQL})"}],
            "close, peak_price",
            _pct_change_sql("close", "peak_price", "drawdown_pct"),
        ),
        "gold_monthly_volume": _monthly_volume_sql(),
        "gold_volume_vs_price": _per_bar_sql(
            rolling.volume_signal(), "close, volume", *rolling.volume_signal()[-1]
        ),
        "gold_sector_comparison": _sector_comparison_sql(),
        "gold_correlation": _pair_correlations_sql("<"),
        "gold_best_worst_performers": _best_worst_performers_sql(as_of_sql),
        FULL_MATRIX_VIEW: _full_matrix_sql(),
    }
    source_ctes = f"bars AS (SELECT * FROM {silver_table} WHERE status = '{VALID}'), companies AS (SELECT * FROM {companies_table})"
    return {name: f"WITH {source_ctes}\n{query}" for name, query in queries.items()}


def _per_bar_sql(steps: rolling.ProjectionSteps, *columns: str) -> str:
    return f"SELECT date, ticker, company_name, {', '.join(columns)} FROM {_nested_subquery_sql(steps)} JOIN companies USING (ticker)"


def _performance_summary_sql(as_of_sql: str) -> str:
    start_dates = {
        "ytd": f"trunc({as_of_sql}, 'year')",
        "one_month": f"add_months({as_of_sql}, -1)",
        "three_month": f"add_months({as_of_sql}, -3)",
    }
    base_exprs = (
        f"min_by(close, if(date >= {_midnight_sql(start)}, date, NULL)) AS {period}"
        for period, start in start_dates.items()
    )
    return_exprs = (
        _pct_change_sql("latest", period, f"{period}_return_pct")
        for period in start_dates
    )
    return f"""
        SELECT ticker, company_name, sector, {round_half_up_sql("latest")} AS current_price, {", ".join(return_exprs)}
        FROM (SELECT ticker, max_by(close, date) AS latest, {", ".join(base_exprs)} FROM bars GROUP BY ticker)
        JOIN companies USING (ticker)"""


def _best_worst_performers_sql(as_of_sql: str) -> str:
    cutoffs = {
        f"close_{days}d": _midnight_sql(f"date_sub({as_of_sql}, {days})")
        for days in PERIOD_DAYS
    }
    base_exprs = (
        f"max_by(close, if(date <= {cutoff}, date, NULL)) AS {name}"
        for name, cutoff in cutoffs.items()
    )
    return_exprs = (
        _pct_change_sql("latest_close", f"close_{days}d", f"return_{days}d_pct")
        for days in PERIOD_DAYS
    )
    base_col = f"close_{PERIOD_DAYS[0]}d"
    return f""",
        closes AS (
            SELECT ticker, max(date) AS last_date, max_by(close, date) AS latest_close, {", ".join(base_exprs)}
            FROM bars GROUP BY ticker),
        trading AS (
            SELECT *, coalesce(({base_col} - latest_close) / {base_col}, double('-inf')) AS loss, {log_bucket_sql("loss")} AS band
            FROM closes JOIN companies USING (ticker) WHERE last_date = (SELECT max(date) FROM bars)),
        bands AS (SELECT band, sum(count(*)) OVER (ORDER BY band) - count(*) AS ahead FROM trading GROUP BY band)
        SELECT ticker, company_name, sector, {", ".join(map(_rounded_column_sql, ["latest_close", *cutoffs]))},
            {", ".join(return_exprs)}, ahead + rank() OVER (PARTITION BY band ORDER BY loss) AS rank_best
        FROM trading JOIN bands USING (band) ORDER BY return_{PERIOD_DAYS[0]}d_pct DESC NULLS FIRST"""


def _monthly_volume_sql() -> str:
    return f"""
        SELECT month, ticker, company_name, sector, {integer_mean_sql("total_volume", "known")} AS avg_daily_volume,
            total_volume
        FROM (
            SELECT ticker, {_midnight_sql("trunc(date(date), 'month')")} AS month, sum(volume) AS total_volume,
                count(volume) AS known
            FROM bars GROUP BY ALL)
        JOIN companies USING (ticker) ORDER BY month, ticker"""


def _sector_comparison_sql() -> str:
    return f"""
        SELECT date, sector, {round_half_up_sql("level")} AS avg_close, {_pct_change_sql("level", "base", "sector_return_pct")}
        FROM (
            SELECT sector, date, avg(close) AS level, first(avg(close)) OVER (PARTITION BY sector ORDER BY date) AS base
            FROM bars JOIN companies USING (ticker) WHERE sector IS NOT NULL GROUP BY sector, date)
        ORDER BY date, sector"""


def _pair_correlations_sql(order: str) -> str:
    """Build the pairwise correlation query for ticker lookups. Filters on either ticker are pushed down to the scan.

    `gold.correlation` is much faster for computing all pairs in a large universe.
    """
    return_step = {"gain": "(close - prev_close) / prev_close"}
    returns_sql = f"(SELECT ticker, date, gain FROM {_nested_subquery_sql([_PREVIOUS_CLOSE, return_step])} WHERE prev_close IS NOT NULL)"
    correlation_sql = (
        "try_divide(covar_pop(a.gain, b.gain), stddev_pop(a.gain) * stddev_pop(b.gain))"
    )
    return f"""
        SELECT a.ticker AS ticker_a, b.ticker AS ticker_b,
            if(min(a.gain) < max(a.gain) AND min(b.gain) < max(b.gain), {round_half_up_sql(correlation_sql, 4)}, NULL) AS correlation
        FROM {returns_sql} a JOIN {returns_sql} b ON a.date = b.date AND a.ticker {order} b.ticker
        GROUP BY a.ticker, b.ticker"""


def _full_matrix_sql() -> str:
    return_dates_sql = f"(SELECT ticker, date FROM {_nested_subquery_sql([_PREVIOUS_CLOSE])} WHERE prev_close IS NOT NULL)"
    return f"""{_pair_correlations_sql("!=")}
        UNION ALL
        SELECT /*+ BROADCAST(shared) */ DISTINCT ticker AS ticker_a, ticker AS ticker_b, 1D AS correlation
        FROM {return_dates_sql} LEFT SEMI JOIN (SELECT date FROM {return_dates_sql} GROUP BY date HAVING count(*) > 1) shared USING (date)"""


def _nested_subquery_sql(steps: rolling.ProjectionSteps) -> str:
    source = "bars"
    for step in steps:
        source = f"(SELECT *, {', '.join(rolling.to_select_exprs(step))} FROM {source})"
    return source


def _rounded_column_sql(name: str) -> str:
    return f"{round_half_up_sql(name)} AS {name}"


def _pct_change_sql(value: str, base: str, name: str) -> str:
    return f"{round_half_up_sql(f'({value} - {base}) / {base} * 100')} AS {name}"


def _midnight_sql(date_sql: str) -> str:
    return f"CAST({date_sql} AS TIMESTAMP_NTZ)"
