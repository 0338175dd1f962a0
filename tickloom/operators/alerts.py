"""Price move alerts, each measured against the price of the previous alert (the anchor).

Each alert resets the anchor, so this is the only calculation here that requires a sequential scan.
Spark first aggregates the bars into one row of at most 1,440 closes per symbol and day. The scan then
streams through those rows, processing symbols in parallel without holding a symbol's history in memory.
It finds each subsequent alert with a vectorized search of the day's array.
"""

from collections.abc import Callable, Iterator
from itertools import chain, groupby, islice, pairwise

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tickloom.functions.times import utc_date
from tickloom.operators.indicators import get_valid_closes

ALERT_SCHEMA = {
    "symbol": "string",
    "ts": "timestamp",
    "alert_no": "bigint",
    "direction": "string",
    "anchor_px": "double",
    "close_px": "double",
}

# Per-symbol state: anchor price, alert count and latest bar. The bar stays open while its minute is the
# latest in the stream: a higher-precedence row may still replace it, so its alert is provisional.
ANCHOR_SCHEMA = {
    "symbol": "string",
    "ts": "timestamp",
    "alert_no": "bigint",
    "anchor_px": "double",
    "close_px": "double",
    "volume": "double",
}

_ALERT_SCAN_SCHEMA = "symbol string, micros long, alert_no long, anchor_px double, close_px double, volume double, open boolean"


def advance_anchors(
    bars: DataFrame, anchors: DataFrame, rise: float, fall: float
) -> DataFrame:
    """Scan new bars for alerts, resuming from the state in `anchors`.

    Returns the triggered alerts, plus each symbol's latest bar flagged as `open` with the anchor in effect
    before it. Late bars (see `find_out_of_order_bars`) are excluded.
    """
    bar_columns = ["symbol", "ts", "volume", "close_px"]
    minutes = sort_array(
        collect_list(struct(unix_micros("ts").alias("micros"), "close_px", "volume"))
    )
    state = anchors.select(
        "symbol", "alert_no", "anchor_px", col("ts").alias("open_ts")
    )
    pending = F.filter(
        "minutes",
        lambda minute: coalesce(minute["micros"] >= unix_micros("open_ts"), lit(True)),
    )
    daily_closes = (
        get_valid_closes(
            bars.select(*bar_columns).unionByName(anchors.select(*bar_columns))
        )
        .groupBy("symbol", utc_date("ts").alias("day"))
        .agg(minutes.alias("minutes"))
        .join(state, "symbol", "left")
        .withColumns({"minutes": pending, "alert_no": coalesce("alert_no", lit(0))})
        .repartition("symbol")
        .sortWithinPartitions("symbol", "day")
        .select(
            "symbol",
            "alert_no",
            "anchor_px",
            "minutes.micros",
            "minutes.close_px",
            "minutes.volume",
        )
    )
    scanned = daily_closes.mapInPandas(
        _make_alert_scanner(rise, fall), _ALERT_SCAN_SCHEMA
    )
    return _with_direction(
        scanned.withColumn("ts", timestamp_micros("micros")).drop("micros")
    )


def find_out_of_order_bars(bars: DataFrame, anchors: DataFrame) -> DataFrame:
    """Return late bars, which are older than the latest minute already scanned for their symbol."""
    watermarks = anchors.select("symbol", col("ts").alias("newest_ts"))
    return bars.join(watermarks, "symbol").where(col("ts") < col("newest_ts"))


def finalize_alerts(
    scanned: DataFrame, rise: float, fall: float
) -> tuple[DataFrame, DataFrame]:
    """Split the scan output into final alerts (`ALERT_SCHEMA`) and updated anchors (`ANCHOR_SCHEMA`).

    An alert is final once any symbol has a later minute, so an idle symbol doesn't wait for its next bar.
    """
    triggers = (
        col("open")
        & (col("ts") < scanned.agg(F.max("ts")).scalar())
        & _breaches_threshold(rise, fall)
    )
    fired = col("fired")
    numbered = scanned.withColumn("fired", triggers).withColumn(
        "alert_no", col("alert_no") + fired.cast("int")
    )
    new_anchor = when(fired, col("close_px")).otherwise(col("anchor_px"))
    return (
        numbered.where(~col("open") | fired).select(*ALERT_SCHEMA),
        numbered.where("open")
        .withColumn("anchor_px", new_anchor)
        .select(*ANCHOR_SCHEMA),
    )


def get_provisional_alerts(anchors: DataFrame, rise: float, fall: float) -> DataFrame:
    """Return alerts triggered by open bars, which a higher-precedence row for the same minute may still replace."""
    breached = anchors.where(_breaches_threshold(rise, fall))
    return _with_direction(breached.withColumn("alert_no", col("alert_no") + 1)).select(
        *ALERT_SCHEMA
    )


def _breaches_threshold(rise: float, fall: float) -> Column:
    close = col("close_px")
    anchor = col("anchor_px")
    return anchor.isNotNull() & ((close >= anchor * rise) | (close <= anchor * fall))


def _with_direction(alerts: DataFrame) -> DataFrame:
    return alerts.withColumn(
        "direction", when(col("close_px") > col("anchor_px"), "up").otherwise("down")
    )


def _make_alert_scanner(
    rise: float, fall: float
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Build the scanner from closures, which are serialized with the task so executors don't need this package."""

    def scan_symbol(symbol: str, days: Iterator[tuple]) -> Iterator[tuple]:
        alert_no, anchor = None, None
        for day, next_day in pairwise(chain(days, [None])):
            if alert_no is None:
                alert_no = day.alert_no
                anchor = None if pd.isna(day.anchor_px) else day.anchor_px
            final_closes = day.close_px[: None if next_day else -1]
            index = 0
            if anchor is None and len(final_closes):
                anchor = final_closes[0]
            while index < len(final_closes):
                breached = (final_closes[index:] >= anchor * rise) | (
                    final_closes[index:] <= anchor * fall
                )
                if not breached[offset := breached.argmax()]:
                    break
                index, alert_no = index + offset, alert_no + 1
                yield symbol, day.micros[index], alert_no, anchor, final_closes[
                    index
                ], day.volume[index], False
                anchor, index = final_closes[index], index + 1
        yield symbol, day.micros[-1], alert_no, anchor, day.close_px[-1], day.volume[
            -1
        ], True

    def scan_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        days = (day for batch in batches for day in batch.itertuples(index=False))
        rows = (
            row
            for symbol, group in groupby(days, lambda day: day.symbol)
            for row in scan_symbol(symbol, group)
        )
        while chunk := list(islice(rows, 10_000)):
            yield pd.DataFrame(chunk)

    return scan_partition
