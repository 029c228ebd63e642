"""Risk profiles: k-means clustering on each ticker's mean return, volatility and maximum drawdown."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    count_distinct,
    lit,
    stddev_pop,
    stddev_samp,
    when,
)

from barlake.functions.numeric import change, is_non_constant
from barlake.models.features import with_moves
from barlake.operators.rolling import with_peak_price
from barlake.session import checkpoint

FEATURES = ("mean_return", "return_volatility", "max_drawdown")

# Retry with a new seed if a fit leaves a cluster empty or more than this fraction of the variance unexplained.
_MAX_UNEXPLAINED, _MAX_STARTS = 0.5, 8


def cluster_risk_profiles(
    bars: DataFrame, profiles: int = 5, min_returns: int = 60
) -> DataFrame:
    """Return features and `profile` (numbered by ascending volatility) for tickers with at least `min_returns` returns."""
    by_ticker = with_peak_price(with_moves(bars)).groupBy("ticker")
    ticker_stats = by_ticker.agg(
        count("move").alias("count"),
        avg("move").alias("mean_return"),
        stddev_samp("move").alias("return_volatility"),
        F.min(change("close", "peak_price")).alias("max_drawdown"),
    )
    features_df = checkpoint(
        ticker_stats.filter(col("count") >= min_returns).drop("count")
    )
    summary = features_df.agg(
        count("*").alias("tickers"),
        count_distinct(*FEATURES).alias("distinct"),
        array(*map(avg, FEATURES)).alias("means"),
        array(
            *(when(is_non_constant(name), stddev_pop(name)) for name in FEATURES)
        ).alias("deviations"),
    ).first()
    num_clusters = min(profiles, summary["distinct"])
    if num_clusters < 2:
        return features_df.withColumn("profile", lit(0))

    standardized = (
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, mean, stddev in zip(
            FEATURES, summary["means"], summary["deviations"], strict=True
        )
    )
    vectors = features_df.withColumn("features", array_to_vector(array(*standardized)))
    total_sum_of_squares = summary["tickers"] * sum(map(bool, summary["deviations"]))

    attempts = []
    for seed in range(_MAX_STARTS):
        model = KMeans(
            k=num_clusters, seed=seed, initSteps=2 + seed, maxIter=100, tol=0.01
        ).fit(vectors)
        num_empty = num_clusters - sum(map(bool, model.summary.clusterSizes))
        cost = model.summary.trainingCost
        attempts.append((num_empty, cost, seed, model))
        if not num_empty and cost <= _MAX_UNEXPLAINED * total_sum_of_squares:
            break
    model = min(attempts)[-1]

    centers = model.clusterCenters()
    volatility_order = sorted(
        range(len(centers)),
        key=lambda i: centers[i][FEATURES.index("return_volatility")],
    )
    profile = array_position(lit(volatility_order), col("prediction")) - 1
    return model.transform(vectors).select(
        "ticker", *FEATURES, profile.cast("int").alias("profile")
    )
