"""Price and volume statistics over ticks.

Ticks are the largest input and can be heavily skewed towards one symbol. Each operator therefore
pre-aggregates them, or splits them into balanced blocks, before applying any window function.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    grouping,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    nullif,
    percentile_approx,
    posexplode,
    row_number,
    sequence,
    size,
    struct,
    transform,
    try_divide,
    unix_seconds,
    when,
)

from tickloom.functions.aggregates import sum_where
from tickloom.functions.payloads import parse_json, string_list
from tickloom.functions.symbols import instrument, venue
from tickloom.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    add_seconds,
    period_start,
    seconds_between,
    utc_date,
)
from tickloom.operators.ordered import (
    BLOCK_COLUMN,
    assign_balanced_blocks,
    with_running_sums,
    with_previous,
)
from tickloom.operators.quantiles import nearest_rank_percentile, rank_distinct_values
from tickloom.operators.rows import evaluate_once, join_aggregate_skew_safe
from tickloom.operators.ticks import TRADE_ORDER, get_closing_prices, real_trades
from tickloom.workspace import materialize


def compute_running_vwap(ticks: DataFrame) -> DataFrame:
    """Compute the volume-weighted average price (VWAP) per minute, and for the day through the end of that minute."""
    minute_totals = (
        real_trades(ticks)
        .groupBy("symbol", period_start("trade_time", MINUTE).alias("ts"))
        .agg(F.sum("volume").alias("volume"), _turnover())
    )
    day_window = Window.partitionBy("symbol", utc_date("ts")).orderBy("ts")
    return minute_totals.select(
        "symbol",
        "ts",
        "volume",
        (col("turnover") / col("volume")).alias("vwap"),
        F.sum("volume").over(day_window).alias("day_volume"),
        (F.sum("turnover").over(day_window) / F.sum("volume").over(day_window)).alias(
            "day_vwap"
        ),
    )


def hourly_twap(ticks: DataFrame) -> DataFrame:
    """Compute the hourly time-weighted average price (TWAP), carrying the last price forward into the next hour."""
    hour_window = Window.partitionBy("symbol", "hour_start").orderBy("second")
    hourly_stats = (
        get_closing_prices(ticks, SECOND)
        .withColumn("hour_start", period_start("ts", HOUR))
        .withColumn("second", seconds_between("hour_start", "ts"))
        .withColumn(
            "held", lead("second", default=HOUR).over(hour_window) - col("second")
        )
        .groupBy("symbol", "hour_start")
        .agg(
            F.min("second").alias("first_second"),
            F.sum(col("last_px") * col("held")).alias("area"),
            max_by("last_px", "second").alias("close_px"),
        )
    )
    previous_close = col("previous_close_px")
    gap_seconds = col("first_second")
    priced_seconds = when(previous_close.isNull(), HOUR - gap_seconds).otherwise(HOUR)
    return with_previous(
        hourly_stats, ["symbol"], utc_date("hour_start"), ["hour_start"], "close_px"
    ).select(
        "symbol",
        "hour_start",
        priced_seconds.cast("int").alias("priced_seconds"),
        (
            (col("area") + coalesce(previous_close * gap_seconds, lit(0.0)))
            / priced_seconds
        ).alias("twap"),
    )


def order_flow(ticks: DataFrame) -> DataFrame:
    """Compute hourly buys and sells using the tick rule: the latest price change determines a trade's side.

    Each block of trades is classified independently. Trades before a block's first price change get
    their side from the summaries of the preceding blocks.
    """
    trades = real_trades(ticks).select("symbol", *TRADE_ORDER, "last_px", "volume")
    block_keys = ["symbol", "hour_start", BLOCK_COLUMN]
    block_window = Window.partitionBy(*block_keys).orderBy(*TRADE_ORDER, "last_px")
    side = col("side")
    block_summaries = (
        assign_balanced_blocks(trades, ["symbol"], [*TRADE_ORDER, "last_px"])
        .withColumn("hour_start", period_start("trade_time", HOUR))
        .withColumns(
            {
                "move": _price_direction(lag("last_px").over(block_window), "last_px"),
                "place": row_number().over(block_window),
            }
        )
        .withColumn("side", last("move", ignorenulls=True).over(block_window))
        .groupBy(*block_keys)
        .agg(
            min_by("last_px", "place").alias("open_px"),
            max_by("last_px", "place").alias("close_px"),
            max_by("side", "place").alias("closing_side"),
            count_if(side > 0).alias("buys"),
            count_if(side < 0).alias("sells"),
            count_if(side.isNull()).alias("opening_trades"),
            sum_where(side > 0, "volume").alias("buy_volume"),
            sum_where(side < 0, "volume").alias("sell_volume"),
            sum_where(side.isNull(), "volume").alias("opening_volume"),
        )
    )
    symbol_window = Window.partitionBy("symbol").orderBy("hour_start", BLOCK_COLUMN)
    preceding_window = symbol_window.rowsBetween(Window.unboundedPreceding, -1)
    previous_side = last(coalesce("closing_side", "move"), ignorenulls=True).over(
        preceding_window
    )
    return (
        block_summaries.withColumn(
            "move", _price_direction(lag("close_px").over(symbol_window), "open_px")
        )
        .withColumn("side", coalesce("move", previous_side))
        .groupBy("symbol", "hour_start")
        .agg(
            (F.sum("buys") + sum_where(side > 0, "opening_trades")).alias("buys"),
            (F.sum("sells") + sum_where(side < 0, "opening_trades")).alias("sells"),
            (F.sum("buy_volume") + sum_where(side > 0, "opening_volume")).alias(
                "buy_volume"
            ),
            (F.sum("sell_volume") + sum_where(side < 0, "opening_volume")).alias(
                "sell_volume"
            ),
            sum_where(side.isNull(), "opening_volume").alias("unsided_volume"),
        )
    )


def compute_volume_profile(ticks: DataFrame) -> DataFrame:
    """Compute each symbol's daily volume per price level, and the cumulative share traded at or below that price."""
    price_levels = (
        real_trades(ticks)
        .groupBy("symbol", utc_date("trade_time").alias("trade_date"), "last_px")
        .agg(count("*").alias("trades"), F.sum("volume").alias("volume"))
    )
    running_totals = with_running_sums(
        price_levels,
        ["symbol", "trade_date"],
        ["last_px"],
        volume=col("volume"),
        levels=lit(1),
    )
    # Set the top level's share to exactly 1: the running sum and the total add in different orders and may round differently.
    is_top_level = col("levels_before") + 1 == col("levels_total")
    share = least(
        (col("volume_before") + col("volume")) / col("volume_total"), lit(1.0)
    )
    return running_totals.select(
        *price_levels.columns,
        when(is_top_level, 1.0).otherwise(share).alias("cumulative_share"),
    )


def compute_condition_mix(ticks: DataFrame) -> DataFrame:
    """Aggregate tick count and volume by symbol and condition code. Each list is parsed once per symbol, not per tick."""
    condition_lists = ticks.groupBy(
        "symbol", coalesce(nullif("conditions", lit("")), lit("[]")).alias("text")
    ).agg(count("*").alias("tick_count"), F.sum("volume").alias("volume"))
    parsed_codes = string_list(col("parsed"))
    codes = (
        when(parsed_codes.isNull(), lit(["(unreadable)"]))
        .when(size(parsed_codes) == 0, lit(["(none)"]))
        .otherwise(array_distinct(parsed_codes))
    )
    # Counting each list only under its first code gives the symbol's total tick count without a second pass.
    total_ticks = F.sum("first_listed").over(Window.partitionBy("symbol"))
    return (
        evaluate_once(condition_lists, parsed=parse_json(col("text"), "variant"))
        .select(
            "symbol", "tick_count", "volume", posexplode(codes).alias("place", "code")
        )
        .groupBy("symbol", "code")
        .agg(
            F.sum("tick_count").alias("tick_count"),
            F.sum("volume").alias("volume"),
            sum_where(col("place") == 0, "tick_count").alias("first_listed"),
        )
        .withColumn("tick_share", col("tick_count") / total_ticks)
        .drop("first_listed")
    )


def roll_up_turnover(ticks: DataFrame) -> DataFrame:
    """Roll up daily turnover to the symbol, venue and market levels, with each row's market share."""
    symbol_totals = materialize(
        real_trades(ticks)
        .groupBy(utc_date("trade_time").alias("trade_date"), "symbol")
        .agg(count("*").alias("trades"), _turnover(), venue("symbol").alias("venue"))
    )
    market_totals = symbol_totals.groupBy("trade_date").agg(
        F.sum("turnover").alias("market_turnover")
    )
    scope = (
        when(grouping("venue") == 1, "market")
        .when(grouping("symbol") == 1, "venue")
        .otherwise("symbol")
    )
    rollup_keys = ["trade_date", "venue", "symbol"]
    rollup_totals = symbol_totals.groupingSets(
        [rollup_keys, rollup_keys[:2], rollup_keys[:1]], *rollup_keys
    ).agg(
        scope.alias("scope"),
        F.sum("trades").alias("trades"),
        count("*").alias("symbols"),
        F.sum("turnover").alias("turnover"),
    )
    return (
        join_aggregate_skew_safe(rollup_totals, market_totals, ["trade_date"])
        .withColumn("market_share", try_divide("turnover", "market_turnover"))
        .select(
            "trade_date",
            "scope",
            "venue",
            "symbol",
            "trades",
            "symbols",
            "turnover",
            "market_share",
        )
    )


def cross_venue_prices(ticks: DataFrame, ttl_minutes: int = 5) -> DataFrame:
    """Return an instrument's lowest and highest unexpired price across venues, for each minute in which it trades."""
    ages = sequence(lit(0), lit(ttl_minutes - 1))
    valid_hours = array_distinct(
        transform(ages, lambda age: period_start(add_seconds("ts", age * MINUTE), HOUR))
    )
    # Shuffle each price once per hour in which it is valid, and only then explode it into minutes.
    quotes = (
        get_closing_prices(ticks.filter(col("symbol").contains(":")), MINUTE)
        .withColumns(
            {
                "instrument": instrument("symbol"),
                "venue": venue("symbol"),
                "hour": explode(valid_hours),
            }
        )
        .repartition("instrument", "hour")
        .withColumn("age", explode(ages))
        .withColumn("ts", add_seconds("ts", col("age") * MINUTE))
        .filter(period_start("ts", HOUR) == col("hour"))
        .groupBy("instrument", "hour", "ts", "venue")
        .agg(min_by("last_px", "age").alias("price"), F.min("age").alias("age"))
    )
    return (
        quotes.groupBy("instrument", "hour", "ts")
        .agg(
            count("*").cast("int").alias("venues"),
            F.min(struct("price", "venue"))["venue"].alias("low_venue"),
            F.min("price").alias("low_px"),
            F.min(struct(-col("price"), "venue"))["venue"].alias("high_venue"),
            F.max("price").alias("high_px"),
            (F.max("price") / F.min("price")).alias("price_ratio"),
            F.min("age").alias("age"),
        )
        .filter((col("age") == 0) & (col("venues") >= 2))
        .drop("hour", "age")
    )


def find_price_spikes(
    ticks: DataFrame, min_ratio: float = 0.75, max_ratio: float = 1.25
) -> DataFrame:
    """Return ticks whose price is non-positive or outside the given multiples of the symbol's hourly median."""
    hour_keys = ["symbol", "hour_start"]
    price = col("last_px")
    priced_ticks = ticks.filter(price.isNotNull()).withColumn(
        "hour_start", period_start("trade_time", HOUR)
    )
    medians = _percentile_per_group(
        priced_ticks.filter(price > 0), hour_keys, "last_px", 50, "median_px"
    )
    reason = (
        when(price <= 0, "not_positive")
        .when(price > max_ratio * col("median_px"), "high")
        .when(price < min_ratio * col("median_px"), "low")
    )
    return (
        priced_ticks.join(medians, hour_keys, "left")
        .select(
            "symbol",
            "trade_time",
            "msg_offset",
            "last_px",
            "median_px",
            reason.alias("reason"),
        )
        .filter(col("reason").isNotNull())
    )


def block_trade_impact(ticks: DataFrame, percentile: int = 99) -> DataFrame:
    """Compute the VWAP for the minute before and after each second with a trade above the daily size percentile."""
    day_keys = ["symbol", "trade_date"]
    trades = real_trades(ticks).withColumn("trade_date", utc_date("trade_time"))
    is_block_trade = col("volume") > col("threshold")
    per_second_totals = (
        trades.join(
            _percentile_per_group(trades, day_keys, "volume", percentile, "threshold"),
            day_keys,
        )
        .groupBy("symbol", "trade_time")
        .agg(
            count_if(is_block_trade).alias("blocks"),
            sum_where(is_block_trade, "volume").alias("block_volume"),
            F.sum("volume").alias("volume"),
            _turnover(),
        )
    )
    # Windows are partitioned by hour, so rows within a minute of a boundary are replicated to the adjacent hour.
    overlapping_hours = array(
        *(
            period_start(add_seconds("trade_time", offset), HOUR)
            for offset in (-MINUTE, MINUTE)
        )
    )
    hour_window = Window.partitionBy("symbol", "hour_start").orderBy(
        unix_seconds("trade_time")
    )

    def compute_vwap(start: int, end: int) -> Column:
        range_window = hour_window.rangeBetween(start, end)
        return F.sum("turnover").over(range_window) / F.sum("volume").over(range_window)

    return (
        per_second_totals.withColumn(
            "hour_start", explode(array_distinct(overlapping_hours))
        )
        .withColumns(
            {
                "vwap_before": compute_vwap(-MINUTE, -1),
                "vwap_after": compute_vwap(1, MINUTE),
            }
        )
        .filter(
            (col("blocks") > 0)
            & (col("hour_start") == period_start("trade_time", HOUR))
        )
        .select(
            "symbol",
            "trade_time",
            "blocks",
            "block_volume",
            "vwap_before",
            "vwap_after",
        )
    )


def estimate_trade_size_quantiles(ticks: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate the median, p90 and p99 trade size per symbol, with a rank error of at most `1 / accuracy`."""
    percentiles = (50, 90, 99)
    sizes = percentile_approx(
        "volume", [percentile / 100 for percentile in percentiles], accuracy
    )
    quantiles = (
        sizes[i].alias(f"p{percentile}_volume")
        for i, percentile in enumerate(percentiles)
    )
    return (
        real_trades(ticks).groupBy("symbol").agg(count("*").alias("trades"), *quantiles)
    )


def _percentile_per_group(
    df: DataFrame, keys: list[str], column: str, percentile: int, alias: str
) -> DataFrame:
    """Materialize a percentile per group, so the join back to the ticks is a broadcast if small, or a skew join if not."""
    return materialize(
        rank_distinct_values(df, keys, column)
        .groupBy(*keys)
        .agg(nearest_rank_percentile(column, percentile).alias(alias))
    )


def _turnover() -> Column:
    return F.sum(col("last_px") * col("volume")).alias("turnover")


def _price_direction(previous_price: Column, price_column: str) -> Column:
    """Return 1 for an uptick, -1 for a downtick, and null for no change."""
    return when(col(price_column) > previous_price, 1).when(
        col(price_column) < previous_price, -1
    )
