"""Incremental load logic and audits for the bars in the serving table."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count_distinct,
    count_if,
    floor,
    lit,
    struct,
    when,
)

from tickloom.functions.aggregates import bit_mask
from tickloom.functions.symbols import symbol_key
from tickloom.functions.times import (
    HOUR,
    MINUTE,
    midnight,
    is_on_day,
    period_start,
    seconds_between,
    utc_date,
)
from tickloom.operators.bars import BAR_PRECEDENCE, deduplicate_bars
from tickloom.operators.rows import max_row_per_key, join_aggregate_skew_safe
from tickloom.operators.ticks import filter_complete_ticks, filter_by_tickers
from tickloom.schemas import BAR_SCHEMA, BAR_NUMERIC_COLUMNS


def filter_after_symbol_watermark(bars: DataFrame, stored_bars: DataFrame) -> DataFrame:
    """Return the bars newer than the latest stored timestamp for their symbol."""
    bars_with_watermark = join_aggregate_skew_safe(
        bars,
        stored_bars.groupBy("symbol").agg(F.max("ts").alias("mark")),
        ["symbol"],
        "left",
    )
    return bars_with_watermark.filter(
        coalesce(col("ts") > col("mark"), lit(True))
    ).select(*bars.columns)


def filter_after_table_watermark(bars: DataFrame, stored_bars: DataFrame) -> DataFrame:
    """Return the bars newer than the latest stored timestamp across all symbols."""
    return bars.filter(
        coalesce(col("ts") > stored_bars.agg(F.max("ts")).scalar(), lit(True))
    )


def get_last_bars_after_table_watermark(
    bar_lines: DataFrame, stored_bars: DataFrame
) -> DataFrame:
    """Return each file's last bar if it is newer than the latest stored timestamp across all symbols."""
    return filter_after_table_watermark(
        max_row_per_key(bar_lines, ["folder", "file_name"], ["line_no", *BAR_SCHEMA]),
        stored_bars,
    )


def compare_for_upsert(bars: DataFrame, stored_bars: DataFrame) -> DataFrame:
    """Select the bar to serve for each symbol and minute that has an incoming bar or stored duplicates.

    `outcome` is inserted, updated, unchanged, or kept (a stored bar with no incoming match). `needs_write`
    is false if the table already holds an identical bar with no duplicates.
    """
    bar_values = struct(*BAR_PRECEDENCE)
    incoming = col("offered")
    existing = col("old")
    outcome = (
        when(existing.isNull(), "inserted")
        .when(incoming.isNull(), "kept")
        .when(incoming == existing, "unchanged")
    ).otherwise("updated")
    return (
        bars.select("ts", "symbol", bar_values.alias("offered"))
        .unionByName(
            stored_bars.select("ts", "symbol", bar_values.alias("old")),
            allowMissingColumns=True,
        )
        .groupBy("ts", "symbol")
        .agg(
            F.max(incoming).alias("offered"),
            F.max(existing).alias("old"),
            (F.count(existing) > 1).alias("repeated"),
        )
        .filter(incoming.isNotNull() | col("repeated"))
        .select(
            "ts",
            "symbol",
            *(
                coalesce(incoming, existing)[name].alias(name)
                for name in BAR_NUMERIC_COLUMNS
            ),
            outcome.alias("outcome"),
            (col("repeated") | (outcome != "unchanged")).alias("needs_write"),
        )
    )


def union_stored_and_live(stored_bars: DataFrame, live_bars: DataFrame) -> DataFrame:
    """Union deduplicated stored bars (`layer` = batch) with each symbol's newer live bars (`layer` = speed)."""
    batch_bars = deduplicate_bars(stored_bars).withColumn("layer", lit("batch"))
    return batch_bars.unionByName(
        filter_after_symbol_watermark(live_bars, stored_bars).withColumn(
            "layer", lit("speed")
        )
    )


def compute_table_status(stored_bars: DataFrame, since: date) -> DataFrame:
    """Compute row counts, duplicate counts and freshness per symbol, plus a table-wide row with a null symbol."""
    # An hour's distinct minutes fit in one bitmask, so only one row per symbol and hour is shuffled.
    hour = period_start("ts", HOUR)
    counts = {
        "row_count": F.count("*"),
        "rows_since": count_if(col("ts") >= midnight(since)),
        "surplus_rows": F.count("*")
        - bit_count(bit_mask(seconds_between(hour, "ts") / MINUTE)),
    }
    hourly_stats = stored_bars.groupBy("symbol", hour).agg(
        *(count.alias(name) for name, count in counts.items()),
        F.min("ts").alias("first"),
        F.max("ts").alias("last"),
    )
    rollup_aggs = [
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in counts),
        F.min("first").alias("first_ts"),
        F.max("last").alias("last_ts"),
    ]
    latest_ts = stored_bars.agg(F.max("ts")).scalar()
    return (
        hourly_stats.groupBy("symbol")
        .agg(*rollup_aggs)
        .unionByName(hourly_stats.agg(*rollup_aggs), allowMissingColumns=True)
        .withColumn(
            "minutes_behind", floor(seconds_between("last_ts", latest_ts) / MINUTE)
        )
    )


def reconcile_bars(stored_bars: DataFrame, ticks: DataFrame) -> DataFrame:
    """Count the minutes per symbol and day that have only ticks, only a stored bar, or matching or differing ranges."""
    tick_bars = (
        filter_complete_ticks(ticks)
        .groupBy(period_start("trade_time", MINUTE).alias("ts"), "symbol")
        .agg(
            F.max("last_px").alias("tick_high"),
            F.min("last_px").alias("tick_low"),
            F.sum("volume").alias("traded"),
        )
    )
    ranges_match = (col("high_px") == col("tick_high")) & (
        col("low_px") == col("tick_low")
    )
    return (
        deduplicate_bars(stored_bars)
        .join(tick_bars, ["ts", "symbol"], "full")
        .groupBy("symbol", utc_date("ts").alias("trade_date"))
        .agg(
            count_if(col("high_px").isNull()).alias("unserved_minutes"),
            count_if(col("tick_high").isNull()).alias("unbacked_minutes"),
            count_if(ranges_match).alias("matching_minutes"),
            count_if(~ranges_match).alias("differing_minutes"),
            coalesce(F.sum("traded"), lit(0.0)).alias("tick_volume"),
            coalesce(F.sum("volume"), lit(0.0)).alias("served_volume"),
        )
    )


def ticker_coverage(
    tickers: DataFrame,
    ticks: DataFrame,
    pending_bars: DataFrame,
    stored_bars: DataFrame,
    trade_date: date,
) -> DataFrame:
    """Count each ticker's bars on `trade_date` at each stage: derived from ticks, pending in files and served."""
    day_ticks = (
        filter_complete_ticks(ticks)
        .filter(is_on_day("trade_time", trade_date))
        .withColumn("ts", period_start("trade_time", MINUTE))
    )
    stages = {
        "traded_minutes": day_ticks,
        "waiting_minutes": pending_bars.filter(is_on_day("ts", trade_date)),
        "served_minutes": stored_bars.filter(is_on_day("ts", trade_date)),
    }
    coverage = tickers.distinct()
    for name, rows in stages.items():
        by_ticker = filter_by_tickers(rows, tickers).groupBy(
            symbol_key("symbol").alias("symbol_key")
        )
        coverage = coverage.join(
            by_ticker.agg(count_distinct("symbol", "ts").alias(name)),
            "symbol_key",
            "left",
        )
    return coverage.fillna(0)


def last_only_losses(bar_lines: DataFrame, stored_bars: DataFrame) -> DataFrame:
    """Count each symbol's new bars in the pending lines, and how many of them the last-only rule would skip."""
    new_bars = filter_after_symbol_watermark(
        bar_lines.select("symbol", "ts").distinct(), stored_bars
    )
    bars_to_load = (
        bar_lines
        if stored_bars.isEmpty()
        else get_last_bars_after_table_watermark(bar_lines, stored_bars)
    )
    is_skipped = col("loaded").isNull()
    return (
        new_bars.join(
            bars_to_load.select("symbol", "ts", lit(True).alias("loaded")).distinct(),
            ["symbol", "ts"],
            "left",
        )
        .groupBy("symbol")
        .agg(
            F.count("*").alias("new_bars"),
            count_if(is_skipped).alias("lost_bars"),
            F.min(when(is_skipped, col("ts"))).alias("first_lost"),
        )
    )
