"""Market models: next-bar price range forecasting and liquidity segmentation of symbols."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    element_at,
    exp,
    greatest,
    lag,
    least,
    lit,
    log,
    stddev_pop,
    when,
)

from tickloom.functions.times import MINUTE, midnight, period_start, utc_date
from tickloom.operators.indicators import get_valid_range_bars
from tickloom.operators.ordered import with_trailing_window
from tickloom.operators.ticks import real_trades
from tickloom.workspace import materialize

# Lookback window sizes, in bars, for the rolling mean range features.
_HORIZONS = (1, 3, 8, 20)
# Added before taking a logarithm, as a bar with a single price has a range of zero.
_RANGE_FLOOR = 1e-5

_SEGMENT_FEATURES = ("log_trades", "mean_log_value", "log_density")


def forecast_ranges(bars: DataFrame, cutoff: date) -> DataFrame:
    """Train on the bars before `cutoff` and return the remaining bars with their `predicted_range`.

    Because of volatility clustering, the range is regressed on its own trailing means. The log transform lets
    one model fit both low- and high-volatility symbols, and keeps individual bad prints from dominating the fit.
    """

    def build_lag_features(window: WindowSpec) -> dict[str, Column]:
        rolling_means = (
            avg("label").over(window.rowsBetween(-lookback, -1))
            for lookback in _HORIZONS
        )
        return {
            "previous_range": lag("log_range").over(window),
            "means": array(*rolling_means),
        }

    ranges = (
        get_valid_range_bars(bars)
        .select("symbol", "ts", log(col("high_px") / col("low_px")).alias("log_range"))
        .withColumn("label", log(col("log_range") + _RANGE_FLOOR))
    )
    examples = materialize(
        with_trailing_window(
            ranges,
            ["symbol"],
            utc_date("ts"),
            ["ts"],
            max(_HORIZONS),
            build_lag_features,
        ).dropna(subset="previous_range")
    ).withColumn("features", array_to_vector("means"))
    train_df = examples.filter(col("ts") < midnight(cutoff))
    test_df = examples.filter(col("ts") >= midnight(cutoff))
    if train_df.isEmpty():
        scored = test_df.withColumn("prediction", element_at("means", -1))
    else:
        scored = LinearRegression(regParam=1e-3).fit(train_df).transform(test_df)
    # Clip the prediction, since the log range between two doubles is at most about e ** 7.
    predicted_range = greatest(
        exp(least("prediction", lit(7.0))) - _RANGE_FLOOR, lit(0.0)
    )
    return scored.select(
        "symbol",
        "ts",
        "log_range",
        "previous_range",
        predicted_range.alias("predicted_range"),
    )


def segment_symbols(
    ticks: DataFrame, n_segments: int = 5, n_runs: int = 3
) -> DataFrame:
    """Cluster symbols by trade count, value and density, using the lowest-cost model of `n_runs` k-means runs."""
    symbol_features = materialize(_build_trading_features(ticks))
    stddevs = symbol_features.agg(
        *(
            when(F.min(name) < F.max(name), stddev_pop(name)).alias(name)
            for name in _SEGMENT_FEATURES
        )
    ).first()
    scaled_features = [
        col(name) / stddevs[name] for name in _SEGMENT_FEATURES if stddevs[name]
    ]
    if not scaled_features:
        return symbol_features.withColumn("segment", lit(0))
    train_df = symbol_features.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )

    @inheritable_thread_target(ticks.sparkSession)
    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(
            k=n_segments, seed=seed, maxIter=100, tol=1e-3, predictionCol="segment"
        ).fit(train_df)

    with ThreadPoolExecutor(n_runs) as pool:
        best_model = min(
            pool.map(fit_kmeans, range(n_runs)),
            key=lambda model: model.summary.trainingCost,
        )
    return best_model.transform(train_df).drop("features")


def _build_trading_features(ticks: DataFrame) -> DataFrame:
    total_trades = F.sum("trades")
    return (
        real_trades(ticks)
        .groupBy("symbol", period_start("trade_time", MINUTE))
        .agg(
            count("*").alias("trades"),
            F.sum(log("last_px") + log("volume")).alias("log_values"),
        )
        .groupBy("symbol")
        .agg(
            log(total_trades).alias("log_trades"),
            (F.sum("log_values") / total_trades).alias("mean_log_value"),
            log(total_trades / count("*")).alias("log_density"),
        )
    )
