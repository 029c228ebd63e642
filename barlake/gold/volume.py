"""Trading volume views."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from barlake.functions.dates import truncate_to_month
from barlake.functions.numeric import integer_mean
from barlake.gold.companies import with_company
from barlake.operators.rolling import SPIKE_BARS, SPIKE_FACTOR, with_volume_signal


def monthly_volume(bars: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute the average and total non-null volume per ticker and calendar month, sorted by month and ticker."""
    monthly_stats = bars.groupBy(
        "ticker", truncate_to_month("date").alias("month")
    ).agg(
        integer_mean(F.sum("volume"), count("volume")).alias("avg_daily_volume"),
        F.sum("volume").alias("total_volume"),
    )
    return (
        with_company(monthly_stats, companies, "company_name", "sector")
        .select(
            "month",
            "ticker",
            "company_name",
            "sector",
            "avg_daily_volume",
            "total_volume",
        )
        .orderBy("month", "ticker")
    )


def volume_vs_price(
    bars: DataFrame,
    companies: DataFrame,
    window_size: int = SPIKE_BARS,
    spike_factor: float = SPIKE_FACTOR,
) -> DataFrame:
    """Compare each bar's volume with its moving average, flagging volume above `spike_factor` times that average."""
    return with_company(
        with_volume_signal(bars, window_size, spike_factor), companies, "company_name"
    ).select(
        "date",
        "ticker",
        "company_name",
        "close",
        "volume",
        f"avg_volume_{window_size}d",
        "volume_signal",
    )
