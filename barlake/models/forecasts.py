"""Forecasts for every bar from one MLlib model pooled over all tickers.

A model learns from the examples whose outcome was known before `test_from`, and predicts the examples
dated from then on. With `pending`, that includes each ticker's newest bars, whose outcome is still null.
"""

import logging
from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    exp,
    expr,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    rint,
)

from barlake.functions.dates import timestamp
from barlake.models.features import (
    RETURN_LIMIT,
    Scored,
    with_moves,
    with_trailing_means,
)
from barlake.operators.rolling import (
    HIGH_VOLUME,
    SPIKE_BARS,
    ticker_window,
    with_moving_stddevs,
    with_peak_price,
    with_volume_signal,
)
from barlake.schemas import BAR_KEY
from barlake.session import checkpoint

log = logging.getLogger(__name__)

# Added to a volatility before taking its logarithm, for tickers whose price stands still.
VOLATILITY_FLOOR = 0.001


def volatility_forecast(
    bars: DataFrame,
    test_from: date,
    horizon: int = 20,
    lookback: int = 30,
    pending: bool = False,
) -> Scored:
    """Forecast the standard deviation of the next `horizon` returns; that of the last `lookback` is the baseline.

    Log volatility is regressed on its averages over a week, a month, a quarter and the ticker's life
    (Corsi, 2009). Undoing the logarithm gives a median forecast, which suits the absolute error.
    """
    lengths = {"week": 5, "month": 22, "quarter": 66, "life": None}
    sized = with_trailing_means(
        with_moves(bars),
        **{name: ("abs(move)", length) for name, length in lengths.items()},
    )
    frames = {"baseline": lookback, "realized": horizon}
    scattered = with_moving_stddevs(
        sized.filter("position > 1"), frames, "daily_return"
    )
    examples = scattered.withColumns(
        {
            "actual": lead("realized", horizon).over(ticker_window()),
            "known_on": lead("date", horizon).over(ticker_window()),
        }
    ).filter(col("position") > lookback)
    features = [f"ln({name} + {VOLATILITY_FLOOR})" for name in lengths]
    label = f"ln(least(actual, {RETURN_LIMIT}) + {VOLATILITY_FLOOR})"
    train, test = _train_test_split(
        examples, features, label, ["actual", "baseline"], test_from, pending
    )

    if train.agg(F.min("label") < F.max("label")).first()[0]:
        log_volatility = _fit_linear_predictor(
            LinearRegression(solver="normal", regParam=1e-4), train
        )
        predicted = greatest(
            exp(least(log_volatility, lit(0.0))) - VOLATILITY_FLOOR, lit(0.0)
        )
    else:
        predicted = col("baseline")

    rows = test.select(*BAR_KEY, "actual", "baseline", predicted.alias("predicted"))
    errors = rows.selectExpr(
        "avg(abs(predicted - actual)) AS model_error",
        "avg(abs(baseline - actual)) AS baseline_error",
    )
    scores = errors.first().asDict()
    log.info(
        "volatility forecast: mean absolute error %(model_error)s, baseline %(baseline_error)s",
        scores,
    )
    return Scored(rows, scores)


def volume_spike_forecast(
    bars: DataFrame, test_from: date, pending: bool = False
) -> Scored:
    """The probability that a ticker's next bar raises the high-volume signal.

    Volume is persistent, so the features set recent volumes against the 29 bars that will stay in the mean.
    """
    measured = with_trailing_means(
        with_volume_signal(with_moves(bars)),
        staying=("volume", SPIKE_BARS - 1),
        last_three=("ln(volume)", 3),
        last_ten=("ln(volume)", 10),
        life=("ln(volume)", None),
        usual_move=("abs(move)", SPIKE_BARS),
    )
    examples = measured.withColumns(
        {
            "next_is_spike": lead("volume_signal").over(ticker_window()) == HIGH_VOLUME,
            "known_on": lead("date").over(ticker_window()),
        }
    ).filter(col("position") >= SPIKE_BARS)
    features = [
        *(
            f"{level} - ln(staying)"
            for level in ("ln(volume)", "last_three", "last_ten", "life")
        ),
        f"abs(move) / (usual_move + {VOLATILITY_FLOOR})",
        "staying IS NULL",
    ]
    return _fit_and_score_classifier(
        examples, features, "next_is_spike", test_from, pending
    )


def direction_forecast(
    bars: DataFrame, test_from: date, lookback: int = 30, pending: bool = False
) -> Scored:
    """The probability that a ticker's next close is higher, for bars with `lookback` earlier ones.

    Prices are close to unpredictable, so expect probabilities near one half; the score tells how near.
    """
    measured = with_trailing_means(
        with_peak_price(with_moves(bars)),
        week=("move", 5),
        month=("move", 22),
        usual_move=("abs(move)", lookback),
        still_share=("move = 0", lookback),
        fast_mean=("close", 30),
        slow_mean=("close", 90),
        usual_volume=("volume", SPIKE_BARS),
    )
    examples = measured.withColumns(
        {
            "next_is_up": lead("close").over(ticker_window()) > col("close"),
            "known_on": lead("date").over(ticker_window()),
        }
    ).filter(col("position") > lookback)
    features = [
        *(
            f"{move} / (usual_move + {VOLATILITY_FLOOR})"
            for move in ("move", "week", "month")
        ),
        *(
            f"ln(try_divide(close, {level}))"
            for level in ("fast_mean", "slow_mean", "peak_price")
        ),
        "ln(try_divide(volume, usual_volume))",
        "still_share",
    ]
    return _fit_and_score_classifier(
        examples, features, "next_is_up", test_from, pending
    )


def _train_test_split(
    examples: DataFrame,
    features: Sequence[str],
    label: str,
    shown: Sequence[str],
    test_from: date,
    pending: bool,
) -> tuple[DataFrame, DataFrame]:
    """Training and test examples with `features` and `label`. An unknown feature is 0, and none passes ±10."""
    values = array(
        *(
            expr(f"least(greatest(coalesce(double({feature}), 0), -10), 10)")
            for feature in features
        )
    )
    wanted = examples.filter(isnotnull("known_on") | lit(pending)).select(
        *BAR_KEY,
        *shown,
        "known_on",
        values.alias("features"),
        expr(f"double({label})").alias("label"),
    )
    stored = checkpoint(wanted)
    split = timestamp(test_from)
    return stored.filter(col("known_on") < split), stored.filter(col("date") >= split)


def _fit_linear_predictor(
    estimator: LinearRegression | LogisticRegression, train: DataFrame
) -> Column:
    """Fit a linear model and return its weighted sum as a plain expression, which scores rows in generated code."""
    model = estimator.fit(
        train.select("label", array_to_vector(col("features")).alias("features"))
    )
    terms = (
        col("features")[index] * weight
        for index, weight in enumerate(model.coefficients.toArray().tolist())
    )
    return sum(terms, lit(model.intercept))


def _fit_and_score_classifier(
    examples: DataFrame,
    features: Sequence[str],
    outcome: str,
    test_from: date,
    pending: bool,
) -> Scored:
    """Logistic regression for the boolean `outcome`. Without both outcomes to learn from, a smoothed base rate."""
    train, test = _train_test_split(
        examples, features, outcome, [outcome], test_from, pending
    )
    count, positives = train.agg(F.count("*"), count_if(outcome)).first()
    if 0 < positives < count:
        probability = 1 / (
            1
            + exp(
                -_fit_linear_predictor(
                    LogisticRegression(regParam=1e-4, tol=1e-4), train
                )
            )
        )
    else:
        probability = lit((positives + 1) / (count + 2))

    rows = test.select(*BAR_KEY, outcome, probability.alias("probability"))
    area = area_under_roc(rows, outcome)
    log.info("%s forecast: area under the ROC curve %s", outcome, area)
    return Scored(rows, {"area_under_roc": area})


def area_under_roc(rows: DataFrame, outcome: str) -> float | None:
    """The chance that a true `outcome` has a higher `probability` than a false one; None if either is lacking.

    Probabilities are taken to four decimals, so at most 10,001 pairs of counts leave the cluster.
    """
    steps = rows.groupBy(rint(col("probability") * 1e4))
    counts = sorted(steps.agg(count_if(outcome), count_if(~col(outcome))).collect())
    _, true, false = np.array(counts, dtype=float).reshape(-1, 3).T
    pairs = true.sum() * false.sum()
    return float(true @ (false.cumsum() - false / 2) / pairs) if pairs else None
