"""Read and unpivot wide-format price files: a date column plus one `metric_ticker` column per ticker and metric."""

import logging
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from barlake.functions.quality import nan_to_null
from barlake.schemas import BAR_SCHEMA, OHLCV_COLUMNS
from barlake.sources.frames import create_empty_dataframe

log = logging.getLogger(__name__)


def read_wide(spark: SparkSession, path: str) -> DataFrame:
    """Read a wide-format file or folder: as CSV with a header if `path` ends in `.csv`, otherwise as Parquet."""
    return (
        spark.read.csv(path, header=True)
        if path.endswith(".csv")
        else spark.read.parquet(path)
    )


def find_missing_columns(
    columns: Iterable[str], tickers: Iterable[str]
) -> dict[str, list[str]]:
    """Map each incomplete ticker to its missing OHLCV columns. Matching is case-insensitive."""
    present = {name.lower() for name in columns}
    required = {
        ticker: [f"{metric}_{ticker.lower()}" for metric in OHLCV_COLUMNS]
        for ticker in tickers
    }
    missing = {
        ticker: [name for name in names if name not in present]
        for ticker, names in required.items()
    }
    return {ticker: names for ticker, names in missing.items() if names}


def wide_to_long(wide_df: DataFrame, tickers: Iterable[str]) -> DataFrame:
    """Unpivot to one bar per input row and ticker with a close, in one scan. Log and skip tickers missing columns."""
    tickers = list(dict.fromkeys(tickers))
    missing_columns = find_missing_columns(wide_df.columns, tickers)
    for ticker, names in missing_columns.items():
        log.warning(
            "wide file: %s is left out for lack of %s", ticker, ", ".join(names)
        )
    valid_tickers = [ticker for ticker in tickers if ticker not in missing_columns]
    if not valid_tickers:
        return create_empty_dataframe(wide_df.sparkSession, BAR_SCHEMA)

    escaped_names = {name.lower(): name.replace("`", "``") for name in wide_df.columns}

    def cast_column(name: str, data_type: str) -> Column:
        return col(f"`{escaped_names[name.lower()]}`").cast(data_type)

    def build_bar(ticker: str) -> Column:
        values = (
            cast_column(f"{metric}_{ticker}", "double").alias(metric)
            for metric in OHLCV_COLUMNS
        )
        return struct(lit(ticker).alias("ticker"), *values)

    return cells_to_bars(
        wide_df.select(
            cast_column("date", "timestamp_ntz").alias("date"),
            inline(array(*map(build_bar, valid_tickers))),
        )
    )


def cells_to_bars(ohlcv_df: DataFrame) -> DataFrame:
    """Convert OHLCV doubles to bars: replace NaN with null, drop rows with no close and truncate volume to bigint."""
    return (
        nan_to_null(ohlcv_df)
        .filter("close IS NOT NULL")
        .withColumn("volume", col("volume").try_cast("bigint"))
    )
