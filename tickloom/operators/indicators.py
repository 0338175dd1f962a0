"""Technical indicators and risk measures over served minute bars."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    greatest,
    lag,
    least,
    lit,
    log,
    pmod,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    unix_micros,
    unix_seconds,
    var_pop,
    when,
)

from tickloom.functions.aggregates import sum_where
from tickloom.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    period_start,
    seconds_between,
    utc_date,
)
from tickloom.operators.bars import deduplicate_bars
from tickloom.operators.ordered import (
    with_running_aggregates,
    with_trailing_window,
    with_previous,
)
from tickloom.operators.rows import max_row_per_key, min_row_per_key, top_n_per_key
from tickloom.operators.singular import leading_singular_vector
from tickloom.operators.smoothing import with_decayed_sums
from tickloom.operators.ticks import filter_by_tickers
from tickloom.workspace import materialize

# When deduplicating closes for a symbol and minute, keep the row that sorts highest by these columns.
CLOSE_PRECEDENCE = ("volume", "close_px")


def get_valid_closes(bars: DataFrame) -> DataFrame:
    """Return one positive `close_px` per symbol and minute, with its `volume`."""
    return max_row_per_key(
        bars.filter(col("close_px") > 0), ["ts", "symbol"], CLOSE_PRECEDENCE
    )


def get_valid_range_bars(bars: DataFrame) -> DataFrame:
    """Keep bars with `0 < low_px <= high_px` and deduplicate them by symbol and minute."""
    return deduplicate_bars(
        bars.filter((col("low_px") > 0) & (col("low_px") <= col("high_px")))
    )


def compute_minute_returns(bars: DataFrame) -> DataFrame:
    """Compute the one-minute close-to-close `log_return`, which is null if the previous minute is missing."""
    is_consecutive = seconds_between("previous_ts", "ts") == MINUTE
    log_return = when(is_consecutive, log(col("close_px") / col("previous_close_px")))
    return _with_previous_close(bars).select(
        "symbol", "ts", log_return.alias("log_return")
    )


def bollinger_bands(
    bars: DataFrame, window_size: int = 20, num_stddevs: float = 2.0
) -> DataFrame:
    """Compute the moving average of `window_size` closes, with bands at +/- `num_stddevs` standard deviations."""

    def build_band_columns(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(1 - window_size, 0)
        average = when(
            count("*").over(frame) == window_size, avg("close_px").over(frame)
        )
        band_offset = num_stddevs * stddev_pop("close_px").over(frame)
        return {
            "moving_average": average,
            "upper_band": average + band_offset,
            "lower_band": average - band_offset,
        }

    closes = get_valid_closes(bars).select("symbol", "ts", "close_px")
    return with_trailing_window(
        closes, ["symbol"], utc_date("ts"), ["ts"], window_size - 1, build_band_columns
    )


def macd(bars: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9) -> DataFrame:
    """Compute the fast and slow exponential moving averages (EMAs) of the close, the MACD and its signal line.

    Each EMA is computed as an offset from the close to preserve the precision of small differences.
    An EMA of an EMA is a linear combination of the two individual EMAs, so the signal line does not
    need a second pass.
    """
    if signal in (fast, slow):
        raise ValueError("the signal span must differ from the other two")
    decay = {span: (span - 1) / (span + 1) for span in (fast, slow, signal)}
    price_change = coalesce(col("close_px") - col("previous_close_px"), lit(0.0))
    smoothed = with_decayed_sums(
        _with_previous_close(bars).select(
            "symbol", "ts", "close_px", price_change.alias("change")
        ),
        {
            f"lag_{span}": (-factor * col("change"), factor)
            for span, factor in decay.items()
        },
    )
    offsets = {span: col(f"lag_{span}") for span in decay}

    def apply_signal_ema(span: int) -> Column:
        return (
            (1 - decay[signal])
            * decay[span]
            / (decay[span] - decay[signal])
            * (offsets[span] - offsets[signal])
        )

    return smoothed.select(
        "symbol",
        "ts",
        *(
            (col("close_px") + offsets[span]).alias(f"ema_{span}")
            for span in (fast, slow)
        ),
        (offsets[fast] - offsets[slow]).alias("macd"),
        (apply_signal_ema(fast) - apply_signal_ema(slow)).alias("macd_signal"),
    )


def rsi_and_atr(bars: DataFrame, window_size: int = 14) -> DataFrame:
    """Compute Wilder's relative strength index and average true range; null for a symbol's first `window_size` bars."""

    def build_lookback_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "before": lag("close_px").over(window),
            "changes": count("*").over(window.rowsBetween(-window_size, -1)),
        }

    close = col("close_px")
    previous_close = col("before")
    change_count = col("changes")
    decay = (window_size - 1) / window_size
    # Scale up the warm-up values to cancel their remaining decay, so the first result is their simple average.
    weight = when(
        change_count > 0, F.pow(decay, change_count - window_size) / window_size
    ).otherwise(0.0)
    inputs = with_trailing_window(
        get_valid_range_bars(bars),
        ["symbol"],
        utc_date("ts"),
        ["ts"],
        window_size,
        build_lookback_columns,
    ).select(
        "symbol",
        "ts",
        (change_count == window_size).alias("ready"),
        (weight * greatest(close - previous_close, lit(0.0))).alias("up"),
        (weight * greatest(previous_close - close, lit(0.0))).alias("down"),
        (
            weight
            * (greatest("high_px", previous_close) - least("low_px", previous_close))
        ).alias("span"),
    )
    smoothed = with_decayed_sums(
        inputs,
        {
            "gain": (col("up"), decay),
            "loss": (col("down"), decay),
            "range": (col("span"), decay),
        },
    )
    rsi = 100 * coalesce(try_divide(col("gain"), col("gain") + col("loss")), lit(0.5))
    is_warmed_up = col("ready")
    return smoothed.select(
        "symbol",
        "ts",
        when(is_warmed_up, rsi).alias("rsi"),
        when(is_warmed_up, col("range")).alias("atr"),
    )


def realized_volatility(bars: DataFrame) -> DataFrame:
    """Compute total and downside realized volatility (root sum of squared minute returns) per symbol and day."""
    log_return = col("log_return")
    downside_volatility = sqrt(sum_where(log_return < 0, log_return * log_return))
    return (
        compute_minute_returns(bars)
        .groupBy("symbol", utc_date("ts").alias("trade_date"))
        .agg(
            count(log_return).alias("return_count"),
            sqrt(F.sum(log_return * log_return)).alias("volatility"),
            when(count(log_return) > 0, downside_volatility).alias(
                "downside_volatility"
            ),
            F.max(F.abs(log_return)).alias("largest_move"),
        )
    )


def max_drawdown(bars: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown and the time its close first recovered to the preceding peak."""
    closes = materialize(get_valid_closes(bars).drop("volume"))
    # Break ties for the peak in favour of the earliest close.
    peak_candidate = struct("close_px", (-unix_micros("ts")).alias("earliness"), "ts")
    peak = greatest("level_before", peak_candidate)
    drawdowns = with_running_aggregates(
        closes, ["symbol"], utc_date("ts"), ["ts"], F.max, level=peak_candidate
    ).select(
        "symbol",
        (col("close_px") / peak["close_px"]).alias("ratio"),
        col("ts").alias("trough_ts"),
        col("close_px").alias("trough_px"),
        peak["ts"].alias("peak_ts"),
        peak["close_px"].alias("peak_px"),
    )
    max_drawdowns = materialize(
        min_row_per_key(
            drawdowns,
            ["symbol"],
            ["ratio", "trough_ts", "trough_px", "peak_ts", "peak_px"],
        )
    )
    recoveries = (
        closes.join(max_drawdowns, "symbol")
        .filter((col("ts") > col("trough_ts")) & (col("close_px") >= col("peak_px")))
        .groupBy("symbol")
        .agg(F.min("ts").alias("recovered_ts"))
    )
    return max_drawdowns.join(recoveries, "symbol", "left").select(
        "symbol",
        "peak_ts",
        "peak_px",
        "trough_ts",
        "trough_px",
        (1 - col("ratio")).alias("drawdown"),
        "recovered_ts",
    )


def rank_daily_movers(bars: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank each day's top gainers and losers relative to each symbol's previous daily close."""
    dated_bars = bars.filter(col("close_px") > 0).withColumn(
        "trade_date", utc_date("ts")
    )
    ratio = col("price_ratio")
    daily_moves = (
        max_row_per_key(dated_bars, ["trade_date", "symbol"], ["ts", *CLOSE_PRECEDENCE])
        .withColumn(
            "previous_close",
            lag("close_px").over(Window.partitionBy("symbol").orderBy("trade_date")),
        )
        .withColumn("price_ratio", col("close_px") / col("previous_close"))
        .filter(ratio != 1)
        .withColumn("side", when(ratio > 1, "gainer").otherwise("loser"))
    )
    sort_key = when(ratio > 1, -ratio).otherwise(ratio)
    return top_n_per_key(
        daily_moves, ["trade_date", "side"], [sort_key, "symbol"], top_n
    ).select(
        "trade_date",
        "side",
        "place",
        "symbol",
        "previous_close",
        "close_px",
        "price_ratio",
    )


def compute_correlation_and_beta(
    bars: DataFrame, tickers: DataFrame, min_common_minutes: int = 20
) -> DataFrame:
    """Compute minute-return correlation and beta per benchmark ticker. The join fans out by ticker, not by symbol."""
    returns = materialize(compute_minute_returns(bars).dropna(subset="log_return"))
    benchmarks = filter_by_tickers(returns, tickers).select(
        col("symbol").alias("benchmark_symbol"),
        "ts",
        col("log_return").alias("benchmark_return"),
    )

    def has_variance(column: str) -> Column:
        return F.min(column) < F.max(column)

    covariance = covar_pop("log_return", "benchmark_return")
    correlation = try_divide(
        covariance, stddev_pop("log_return") * stddev_pop("benchmark_return")
    )
    return (
        returns.join(benchmarks, "ts")
        .filter(col("symbol") != col("benchmark_symbol"))
        .groupBy("benchmark_symbol", "symbol")
        .agg(
            count("*").alias("common_minutes"),
            when(
                has_variance("log_return") & has_variance("benchmark_return"),
                correlation,
            ).alias("correlation"),
            when(
                has_variance("benchmark_return"),
                try_divide(covariance, var_pop("benchmark_return")),
            ).alias("beta"),
        )
        .filter(col("common_minutes") >= min_common_minutes)
    )


def compute_relative_volume(bars: DataFrame, lookback_days: int = 5) -> DataFrame:
    """Compare each hour's volume with the mean for the same hour of day over the previous `lookback_days` days."""
    start_seconds = unix_seconds("hour_start")
    baseline_window = (
        Window.partitionBy("symbol", pmod(start_seconds, lit(DAY)))
        .orderBy(start_seconds)
        .rangeBetween(-lookback_days * DAY, -1)
    )
    return (
        deduplicate_bars(bars)
        .groupBy("symbol", period_start("ts", HOUR).alias("hour_start"))
        .agg(F.sum("volume").alias("volume"))
        .withColumns(
            {
                "baseline_days": count("*").over(baseline_window).cast("int"),
                "baseline_volume": avg("volume").over(baseline_window),
            }
        )
        .withColumn("volume_ratio", try_divide("volume", "baseline_volume"))
    )


def market_factor(bars: DataFrame) -> DataFrame:
    """Compute each symbol's loading on the leading factor of minute returns, and that factor's share of variance."""
    matrix_entries = (
        compute_minute_returns(bars)
        .dropna(subset="log_return")
        .toDF("row", "column", "value")
    )
    return leading_singular_vector(matrix_entries).toDF(
        "symbol", "return_count", "loading", "variance_share"
    )


def _with_previous_close(bars: DataFrame) -> DataFrame:
    return with_previous(
        get_valid_closes(bars), ["symbol"], utc_date("ts"), ["ts"], "ts", "close_px"
    )
