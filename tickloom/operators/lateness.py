"""Late tick detection using per-symbol watermarks, since Spark's built-in watermark is global to the stream."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
)

from tickloom.functions.times import HOUR, add_seconds, period_start, seconds_between
from tickloom.operators.ordered import with_running_aggregates

# Per-symbol watermark state: the latest arrival time, and the maximum trade time excluding and including that arrival.
# Both are needed because more ticks with the same arrival time may follow in the next batch.
SYMBOL_WATERMARK_SCHEMA = {
    "symbol": "string",
    "sys_time": "timestamp",
    "newest_trade": "timestamp",
    "newest_after": "timestamp",
}

# Number of symbol hash buckets. Each has its own watermark upper bound, so a skewed clock loosens only one bound.
_SYMBOL_GROUPS = 1024


def summarize_arrivals(ticks: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Return the `newest` and `oldest` trade time per symbol and arrival time. `watermarks` represent earlier ticks."""
    before_arrival = timestamp_micros(unix_micros("sys_time") - 1)
    state_rows = watermarks.select("symbol", "sys_time", "newest_after").union(
        watermarks.select("symbol", before_arrival, "newest_trade")
    )
    return (
        ticks.select("symbol", "sys_time", "trade_time")
        .union(state_rows)
        .groupBy("symbol", "sys_time")
        .agg(F.max("trade_time").alias("newest"), F.min("trade_time").alias("oldest"))
    )


def compute_watermark_steps(
    arrivals: DataFrame, max_lateness_seconds: int
) -> DataFrame:
    """Compute the watermark at each arrival time with a late tick, and at each symbol's last arrival (`is_last`)."""
    hour = period_start("sys_time", HOUR)
    return (
        with_running_aggregates(
            arrivals,
            ["symbol"],
            hour,
            ["sys_time"],
            F.max,
            newest=col("newest"),
            arrival=col("sys_time"),
        )
        .withColumnRenamed("newest_before", "newest_trade")
        .withColumn("newest_after", greatest("newest_trade", "newest"))
        .withColumn("is_last", col("sys_time") == col("arrival_total"))
        .filter(col("is_last") | _is_late("oldest", max_lateness_seconds))
        .select(*SYMBOL_WATERMARK_SCHEMA, "is_last")
    )


def mark_late_ticks(
    ticks: DataFrame, watermark_steps: DataFrame, max_lateness_seconds: int
) -> DataFrame:
    """Add a `late` flag and, for late ticks, the watermark on arrival (`newest_trade`) and lag (`seconds_behind`)."""
    late_candidates, on_time_ticks = _split_by_delay(
        ticks, watermark_steps, max_lateness_seconds
    )
    return (
        late_candidates.join(
            watermark_steps.select("symbol", "sys_time", "newest_trade"),
            ["symbol", "sys_time"],
            "left",
        )
        .unionByName(on_time_ticks, allowMissingColumns=True)
        .withColumn(
            "newest_trade",
            when(_is_late("trade_time", max_lateness_seconds), col("newest_trade")),
        )
        .withColumn("seconds_behind", seconds_between("trade_time", "newest_trade"))
        .withColumn("late", col("newest_trade").isNotNull())
    )


def _split_by_delay(
    ticks: DataFrame, watermark_steps: DataFrame, max_lateness_seconds: int
) -> tuple[DataFrame, DataFrame]:
    """Split ticks by arrival delay into potentially late ticks and on-time ticks, which can skip the shuffle.

    A watermark is at most its arrival time plus the maximum lead (watermark minus arrival) in its symbol's bucket.
    """
    bucket = pmod(F.hash("symbol"), lit(_SYMBOL_GROUPS)).alias("_group")
    arrival_micros = unix_micros("sys_time")
    max_leads = watermark_steps.groupBy(bucket).agg(
        F.max(unix_micros("newest_trade") - arrival_micros).alias("_lead")
    )
    ticks_with_bound = (
        ticks.select("*", bucket)
        .join(broadcast(max_leads), "_group", "left")
        .withColumn("newest_trade", timestamp_micros(arrival_micros + col("_lead")))
    )
    may_be_late = coalesce(_is_late("trade_time", max_lateness_seconds), lit(False))
    return ticks_with_bound.filter(may_be_late).select(
        *ticks.columns
    ), ticks_with_bound.filter(~may_be_late).select(*ticks.columns)


def _is_late(trade_time_col: str, max_lateness_seconds: int) -> Column:
    return col("newest_trade") > add_seconds(trade_time_col, max_lateness_seconds)
