"""Sector classification from a ticker's daily returns."""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    mode,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from barlake.functions.numeric import clip
from barlake.models.features import RETURN_LIMIT, Scored
from barlake.operators.calendar import broadcast_daily
from barlake.operators.rolling import returns
from barlake.operators.skew import broadcast_if_small
from barlake.session import checkpoint

log = logging.getLogger(__name__)

# Shrink each sector's daily mean as if this many extra tickers had a zero residual, to reduce noise in small sectors.
SHRINKAGE_TICKERS = 3


def predict_sectors(
    bars: DataFrame, companies: DataFrame, is_holdout: Column, min_returns: int = 60
) -> Scored:
    """Predict sectors for unlabelled tickers, and for those matching `is_holdout` to measure accuracy.

    After removing the market factor, each sector's factor is estimated from the residuals of its training
    tickers. A ticker is assigned to the sector whose factor is most similar to its own residual returns.
    """
    labels = companies.selectExpr("ticker", "sector AS known_sector")
    labelled = _compute_market_residuals(bars, min_returns).join(
        labels, "ticker", "left"
    )
    residuals = checkpoint(
        labelled.withColumn("trains", isnotnull("known_sector") & ~is_holdout)
    )
    train_df = residuals.filter("trains").withColumnRenamed("known_sector", "sector")
    predictions = checkpoint(
        _predict_nearest_sectors(residuals.filter("NOT trains"), train_df)
    )

    accuracy = predictions.selectExpr(
        "avg(int(known_sector = predicted_sector))"
    ).first()[0]
    log.info("sector classifier: held-out accuracy %s", accuracy)
    return Scored(predictions, {"accuracy": accuracy})


def _compute_market_residuals(bars: DataFrame, min_returns: int) -> DataFrame:
    """Regress each ticker's standardized returns on the market average and return the residuals."""
    by_ticker = Window.partitionBy("ticker")
    clipped = clip("daily_return", RETURN_LIMIT)
    z_score = try_divide(
        clipped - avg(clipped).over(by_ticker), stddev_samp(clipped).over(by_ticker)
    )
    standardized = returns(bars).withColumns(
        {"z": z_score, "count": count("*").over(by_ticker)}
    )
    z_scores = standardized.filter(col("count") >= min_returns).withColumn(
        "z", coalesce(clip("z", 3.0), lit(0.0))
    )

    market = z_scores.groupBy("date").agg(avg("z").alias("market"))
    beta = try_divide(
        F.sum(expr("z * market")).over(by_ticker),
        F.sum(expr("market * market")).over(by_ticker),
    )
    residual = col("z") - coalesce(beta, lit(0.0)) * col("market")
    return z_scores.join(broadcast_daily(market), "date").select(
        "ticker", "date", residual.alias("residual")
    )


def _predict_nearest_sectors(residuals: DataFrame, train_df: DataFrame) -> DataFrame:
    """Return the most similar sector for each ticker as `predicted_sector`.

    Falls back to the most common sector if no sector factor is nonzero on any of the ticker's dates.
    """
    sector_factors = train_df.groupBy("sector", "date").agg(
        (F.sum("residual") / (count("*") + SHRINKAGE_TICKERS)).alias("sector_move")
    )
    similarity = expr(
        "try_divide(sum(residual * sector_move), sqrt(sum(sector_move * sector_move)))"
    )
    joined = residuals.join(broadcast_if_small(sector_factors), "date", "left")
    candidates = joined.groupBy("ticker", "known_sector", "sector").agg(
        similarity.alias("likeness")
    )
    nearest = candidates.groupBy("ticker", "known_sector").agg(
        F.max(struct("likeness", "sector")).alias("best")
    )

    most_common = train_df.agg(mode("sector", deterministic=True)).scalar()
    prediction = when(isnull("best.likeness"), most_common).otherwise(
        col("best.sector")
    )
    return nearest.select(
        "ticker", "known_sector", prediction.alias("predicted_sector")
    )
