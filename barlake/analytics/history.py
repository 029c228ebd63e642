"""Price history transformations: monthly resampling, forward filling, split adjustment and outlier cleaning."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    date_sub,
    explode,
    expr,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    product,
    sequence,
    sort_array,
    to_date,
    when,
)

from barlake.functions.dates import truncate_to_month
from barlake.functions.numeric import pct_change
from barlake.functions.quality import NORMAL_PRICE_RATIO_BOUNDS
from barlake.operators.calendar import broadcast_daily
from barlake.operators.rolling import ticker_window, cumulative_window
from barlake.schemas import BAR_KEY, PRICE_COLUMNS

# Common split ratios, as new shares per old share. Their reciprocals are the reverse splits.
SPLIT_RATIOS = (1.5, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 25, 30, 40, 50)
GAP_TOLERANCE, LEVEL_TOLERANCE = 0.05, 0.18


def monthly_bars(bars: DataFrame) -> DataFrame:
    """Aggregate to one bar per ticker and calendar month, with the return since the previous available month."""
    monthly = bars.groupBy("ticker", truncate_to_month("date").alias("month")).agg(
        min_by("open", "date").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", "date").alias("close"),
        F.sum("volume").alias("volume"),
        count("*").alias("bar_count"),
    )
    lagged = monthly.withColumn(
        "prev_close", lag("close").over(Window.partitionBy("ticker").orderBy("month"))
    )
    return lagged.select(
        *monthly.columns, pct_change("close", "prev_close").alias("return_pct")
    )


def forward_fill_closes(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Forward-fill closes for every `date` in `calendar` from a ticker's first bar to its last."""
    fill_end = coalesce(
        date_sub(lead("date").over(ticker_window()), 1), to_date("date")
    )
    intervals = bars.select(
        "ticker",
        "close",
        col("date").alias("source_date"),
        fill_end.alias("last_covered"),
    )
    exploded = intervals.withColumn(
        "day", explode(sequence(to_date("source_date"), "last_covered"))
    )
    filled = exploded.withColumn("date", col("day").cast("timestamp_ntz")).join(
        broadcast_daily(calendar.select("date").distinct()), "date", "left_semi"
    )
    return filled.selectExpr(
        *BAR_KEY, "close", "source_date", "source_date < date AS filled"
    )


def adjust_for_splits(
    bars: DataFrame,
    gap_tolerance: float = GAP_TOLERANCE,
    level_tolerance: float = LEVEL_TOLERANCE,
) -> DataFrame:
    """Back-adjust bars to the current share basis so that splits do not distort returns and drawdowns.

    There is no corporate actions feed, so splits are inferred from prices. A split is a persistent overnight
    change: the ratio of the previous close to the open must be within `gap_tolerance` of a common split ratio,
    and the ratio of the three-bar median closes on either side within `level_tolerance` of it. This excludes
    intraday crashes, bad prints and their reversals, and jumps not yet confirmed by a later bar.

    `split_ratio` is set on the first bar after a split. `adjustment_factor` is the product of all later
    ratios; prices are divided by it and volumes multiplied.
    """
    with_splits = _with_price_ratios(bars).withColumn(
        "split_ratio", _match_split_ratio(gap_tolerance, level_tolerance)
    )
    ratio_product = product(coalesce("split_ratio", lit(1.0)))
    full_window = ticker_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return with_splits.withColumn(
        "adjustment_factor",
        ratio_product.over(full_window) / ratio_product.over(cumulative_window()),
    ).selectExpr(
        "date",
        "ticker",
        *(f"{column} / adjustment_factor AS {column}" for column in PRICE_COLUMNS),
        "if(adjustment_factor = 1, volume, try_cast(rint(volume * adjustment_factor) AS BIGINT)) AS volume",
        "close AS unadjusted_close",
        "split_ratio",
        "adjustment_factor",
    )


def clean_closes(bars: DataFrame) -> DataFrame:
    """Return `ticker`, `date` and a `close` corrected for outliers and splits, for use in cross-ticker averages.

    An outlier is a close far from the median of its centered five-bar window, and is replaced by the nearest middle
    value. Splits are detected as in `adjust_for_splits`. Any remaining jump outside `NORMAL_PRICE_RATIO_BOUNDS` is
    treated as a unit change, such as a split with an uncommon ratio, and removed entirely; this also hides a real
    crash of that size. `repaired` flags bars with any of these corrections. Closes use the initial share basis.
    """
    sorted_closes = sort_array(
        collect_list("close").over(ticker_window().rowsBetween(-2, 2))
    )
    median = expr(
        "least(greatest(close, around[int((size(around) - 1) / 2)]), around[int(size(around) / 2)])"
    )
    replacement = when(
        ~(col("close") / median).between(*NORMAL_PRICE_RATIO_BOUNDS), median
    )
    flagged = bars.withColumn("around", sorted_closes).withColumn("bridge", replacement)
    imputed = flagged.withColumns(
        {column: coalesce("bridge", column) for column in PRICE_COLUMNS}
    )

    split_ratio = _match_split_ratio(GAP_TOLERANCE, LEVEL_TOLERANCE)
    close_ratio = col("close") / col("before")[0]
    unit_change = when(
        ~(close_ratio * coalesce("split", lit(1.0))).between(
            *NORMAL_PRICE_RATIO_BOUNDS
        ),
        1 / close_ratio,
    )
    with_ratios = (
        _with_price_ratios(imputed)
        .withColumn("split", split_ratio)
        .withColumn("ratio", coalesce(unit_change, "split"))
    )
    return with_ratios.select(
        *BAR_KEY,
        (
            col("close")
            * product(coalesce("ratio", lit(1.0))).over(cumulative_window())
        ).alias("close"),
        coalesce("bridge", "ratio").isNotNull().alias("repaired"),
    )


def _with_price_ratios(bars: DataFrame) -> DataFrame:
    """Add old-to-new price ratios: `gap` for the overnight move, `shift` for the median closes before and after."""
    open_in_range = expr("coalesce(open >= low, true) AND coalesce(open <= high, true)")
    opening_price = when(open_in_range, col("open")).otherwise(col("close"))
    prev_closes = [lag("close", offset).over(ticker_window()) for offset in (1, 2, 3)]
    next_closes = [lead("close", offset).over(ticker_window()) for offset in (1, 2)]
    with_adjacent = bars.withColumns(
        {"before": array(*prev_closes), "after": array(*next_closes, "close")}
    )
    return with_adjacent.withColumns(
        {
            "gap": col("before")[0] / opening_price,
            "shift": _median_close("before") / _median_close("after"),
        }
    )


def _match_split_ratio(gap_tolerance: float, level_tolerance: float) -> Column:
    """Return the split ratio matching both `gap` and `shift`, or null. Normal overnight gaps short-circuit."""
    cases = (
        f"WHEN abs(gap / {ratio}D - 1) <= {gap_tolerance} AND abs(shift / {ratio}D - 1) <= {level_tolerance} "
        f"THEN {ratio}D"
        for ratio in (*SPLIT_RATIOS, *(1 / ratio for ratio in SPLIT_RATIOS))
    )
    return expr(f"CASE WHEN gap BETWEEN 0.8 AND 1.25 THEN NULL {' '.join(cases)} END")


def _median_close(array_column: str) -> Column:
    """Return the median of an array of three closes, or its first element if any is null."""
    a, b, c = (f"{array_column}[{index}]" for index in range(3))
    return expr(
        f"coalesce({a} + {b} + {c} - least({a}, {b}, {c}) - greatest({a}, {b}, {c}), {a})"
    )
