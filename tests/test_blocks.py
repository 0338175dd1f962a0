"""Tests that skew-aware operators split hot keys into blocks and match a single-window or sequential reference."""

import random
from datetime import timedelta
from itertools import accumulate, pairwise

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, floor

from tests.support import assert_rows_equal, utc_timestamp, make_df
from tickloom.operators.asof import join_as_of
from tickloom.operators.bars import build_volume_bars
from tickloom.operators.components import connected_components
from tickloom.operators.monitoring import find_offset_gaps
from tickloom.operators.ordered import (
    BLOCK_COLUMN,
    assign_balanced_blocks,
    with_running_sums,
    with_trailing_window,
)
from tickloom.operators.quantiles import (
    interpolated_quantile,
    nearest_rank_percentile,
    rank_distinct_values,
)
from tickloom.schemas import TICK_SCHEMA, TOPIC_RECORD_SCHEMA

SERIES_SCHEMA = {"key": "string", "time": "bigint", "value": "bigint"}

pytestmark = pytest.mark.usefixtures("many_blocks")


@pytest.fixture(scope="module")
def series() -> dict[str | None, list[tuple]]:
    """Return sorted (time, value) points per key: one dense, two sparse and one single-row series."""
    rng = random.Random(3)
    row_counts = {"hot": 600, None: 40, "sparse": 12, "single": 1}
    return {
        key: [
            (time, rng.randint(-5, 20))
            for time in sorted(rng.sample(range(1000), row_count))
        ]
        for key, row_count in row_counts.items()
    }


@pytest.fixture
def rows(spark, series):
    return make_df(
        spark,
        SERIES_SCHEMA,
        [(key, *point) for key, points in series.items() for point in points],
    )


@pytest.mark.parametrize("depth", [1, 4, 25])
def test_trailing_window_matches_native_window(rows, depth):
    def build_window_columns(window):
        return {"recent": collect_list("value").over(window.rowsBetween(-depth, 0))}

    result_df = with_trailing_window(
        rows, ["key"], floor(col("time") / 30), ["time"], depth, build_window_columns
    )
    assert_rows_equal(
        result_df,
        rows.withColumns(
            build_window_columns(Window.partitionBy("key").orderBy("time"))
        ),
    )


def test_running_sums(rows, series):
    expected = []
    for key, points in series.items():
        prefix_sums = list(accumulate((value for _, value in points), initial=0))
        expected += [
            (key, time, prefix_sum, prefix_sums[-1])
            for (time, _), prefix_sum in zip(points, prefix_sums, strict=False)
        ]
    result_df = with_running_sums(rows, ["key"], ["time"], value=col("value"))
    assert_rows_equal(
        result_df.select("key", "time", "value_before", "value_total"), expected
    )


def test_quantiles(rows, series):
    values_by_key = {
        key: [value for _, value in points] for key, points in series.items()
    }
    assert_rows_equal(
        rank_distinct_values(rows, ["key"], "value")
        .groupBy("key")
        .agg(nearest_rank_percentile("value", 95), interpolated_quantile("value", 0.3)),
        [
            (
                key,
                int(np.quantile(values, 0.95, method="inverted_cdf")),
                float(np.quantile(values, 0.3)),
            )
            for key, values in values_by_key.items()
        ],
    )


def test_as_of_join(spark, rows, series):
    probes = [
        (key, time)
        for key in ("hot", "sparse", "unknown", None)
        for time in range(-1, 1100, 13)
    ] * 2

    def get_latest_point(key, time):
        return max(
            (point for point in series.get(key, []) if key and point[0] <= time),
            default=(None, None),
        )

    joined_df = join_as_of(
        make_df(spark, {"key": "string", "time": "bigint"}, probes), rows, "key", "time"
    )
    assert_rows_equal(
        joined_df.select("key", "time", "latest.value"),
        [(*probe, get_latest_point(*probe)[1]) for probe in probes],
    )


def test_balanced_blocks_distribute_duplicate_rows(spark):
    skewed_time = col("id") % 2 * col("id")
    skewed_df = spark.range(0, 60_000, numPartitions=24).select(
        skewed_time.alias("time")
    )
    block_sizes_df = (
        assign_balanced_blocks(skewed_df, [], ["time"]).groupBy(BLOCK_COLUMN).count()
    )
    assert block_sizes_df.agg(F.max("count")).first()[0] < 60_000 / 4


def test_finds_offset_gaps_at_bitmask_boundaries(spark):
    offsets = [-65, -1, 0, 2, 62, *range(64, 192), 193, 255, 256, 2**62]
    timestamps = {
        offset: utc_timestamp("10:00") + timedelta(seconds=i)
        for i, offset in enumerate(offsets)
    }
    records_df = make_df(
        spark,
        TOPIC_RECORD_SCHEMA,
        [(0, offset, timestamps[offset], None) for offset in offsets * 2],
    )
    expected = [
        (0, a + 1, b - 1, b - a - 1, timestamps[a], timestamps[b])
        for a, b in pairwise(offsets)
        if b > a + 1
    ]
    assert_rows_equal(find_offset_gaps(records_df), expected)


@pytest.mark.parametrize("lot", [0.1, 1e13])
def test_volume_bars_have_exact_boundaries_for_extreme_volumes(spark, lot):
    ticks = [
        (
            "A",
            1.0 + n,
            utc_timestamp("10:00"),
            lot,
            None,
            None,
            utc_timestamp("10:00"),
            n,
        )
        for n in range(100)
    ]
    bars_df = build_volume_bars(make_df(spark, TICK_SCHEMA, ticks)).select(
        "bar_no", "open_px", "close_px"
    )
    assert_rows_equal(bars_df, [(n, 1.0 + 2 * n, 2.0 + 2 * n) for n in range(50)])


def test_connected_components_handle_long_chain_star_and_self_loop(spark):
    chain = random.Random(5).sample(range(300), 300)
    edges = [
        *pairwise(chain),
        *((1999, node) for node in range(1000, 1200)),
        (5000, 5000),
        (1999, 1000),
    ]
    expected = [(node, 0) for node in range(1, 300)] + [
        (node, 1000) for node in [*range(1001, 1200), 1999]
    ]
    assert_rows_equal(
        connected_components(make_df(spark, {"a": "bigint", "b": "bigint"}, edges)),
        expected,
    )
