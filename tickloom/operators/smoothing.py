"""Exponential smoothing over full histories, parallelized by day.

The recurrence `y[t] = decay * y[t-1] + x[t]` is linear, so each value is the day's partial sum, starting
from zero, plus the carryover from earlier days, decayed by the number of elapsed bars.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    floor,
    lit,
    max_by,
    row_number,
    struct,
    unix_seconds,
)

from tickloom.functions.times import utc_date
from tickloom.workspace import materialize

_MINUTES_PER_DAY = 1440
# Natural logarithms of the largest weight used within a block, and of a weight that underflows to zero.
_LOG_MAX_WEIGHT = 350
_LOG_UNDERFLOW_WEIGHT = -746


def with_decayed_sums(
    bars: DataFrame, series: Mapping[str, tuple[Column, float]]
) -> DataFrame:
    """For each `name: (x, decay)`, add the column `name` with `y[t] = decay * y[t-1] + x[t]`, starting from 0.

    `bars` must have at most one row per `symbol` and minute `ts`.
    """
    decays = {name: decay for name, (_, decay) in series.items()}
    if not all(0 < decay < 1 for decay in decays.values()):
        raise ValueError("a decay must lie strictly between 0 and 1")
    block_window = Window.partitionBy("symbol", "_block").orderBy("ts")
    step = col("_step")

    def compute_partial_sum(x: Column, decay: float) -> Column:
        return F.sum(x * F.pow(decay, -step)).over(block_window) * F.pow(decay, step)

    partial_sums = materialize(
        bars.withColumn("_block", _overflow_safe_block(min(decays.values())))
        .withColumn("_step", row_number().over(block_window) - 1)
        .withColumns(
            {name: compute_partial_sum(x, decay) for name, (x, decay) in series.items()}
        )
    )
    return partial_sums.join(
        _compute_block_carryover(partial_sums, decays), ["symbol", "_block"]
    ).select(
        *bars.columns,
        *(
            (col(name) + col(f"_{name}") * F.pow(decay, step + 1)).alias(name)
            for name, decay in decays.items()
        ),
    )


def _overflow_safe_block(fastest_decay: float) -> Column:
    """Return the block key: the day, or a shorter period if `decay ** -step` would overflow within a day."""
    max_minutes = int(_LOG_MAX_WEIGHT / -math.log(fastest_decay))
    return (
        utc_date("ts")
        if max_minutes >= _MINUTES_PER_DAY
        else floor(unix_seconds("ts") / (60 * max(max_minutes, 1)))
    )


def _compute_block_carryover(
    partial_sums: DataFrame, decays: Mapping[str, float]
) -> DataFrame:
    """Return the decayed sum at the last bar before each block, as `_<name>`."""
    block_ends = partial_sums.groupBy("symbol", "_block").agg(
        count("*").alias("bars"),
        *(max_by(name, "_step").alias(name) for name in decays),
    )
    # Weights beyond this lookback underflow to zero in double precision, which bounds the collected lists.
    lookback_bars = (
        math.ceil(_LOG_UNDERFLOW_WEIGHT / math.log(max(decays.values())))
        + _MINUTES_PER_DAY
    )
    lookback_window = (
        Window.partitionBy("symbol").orderBy("end").rangeBetween(-lookback_bars, -1)
    )
    block_start = col("end") - col("bars")

    def sum_carryover(name: str, decay: float) -> Column:
        return aggregate(
            "earlier",
            lit(0.0),
            lambda acc, block: acc
            + block[name] * F.pow(decay, block_start - block["end"]),
        )

    return (
        block_ends.withColumn(
            "end", F.sum("bars").over(Window.partitionBy("symbol").orderBy("_block"))
        )
        .withColumn(
            "earlier", collect_list(struct("end", *decays)).over(lookback_window)
        )
        .select(
            "symbol",
            "_block",
            *(
                sum_carryover(name, decay).alias(f"_{name}")
                for name, decay in decays.items()
            ),
        )
    )
