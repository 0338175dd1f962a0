"""Tests for physical plan properties that let jobs scale to large or skewed data."""

import re
import subprocess
import sys
from datetime import date
from unittest.mock import Mock

import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import (
    col,
    input_file_name,
    least,
    lit,
    timestamp_seconds,
    when,
)

from tests.support import (
    assert_rows_equal,
    utc_timestamp,
    data_dir,
    list_data_files,
    get_final_plan,
    make_df,
    collect_rows,
    settings,
)
from tickloom.functions.times import is_on_day
from tickloom.jobs.archive import compact_archive
from tickloom.operators import alerts, lateness
from tickloom.operators.rows import join_aggregate_skew_safe
from tickloom.operators.trade_feed import to_archive_ticks, decode_ticks
from tickloom.plans.catalog import named_queries
from tickloom.schemas import TICK_SCHEMA
from tickloom.sinks.generations import VersionedDirectory
from tickloom.sinks.layout import partition_by_column
from tickloom.sinks.served import ServedBars
from tickloom.sinks.table import FolderTable
from tickloom.sources.tables import read_table

# Make Spark plan a few thousand rows the way it would plan terabytes.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
}


@pytest.fixture
def data() -> str:
    return data_dir("sf0.01")


def test_minute_bars_partially_aggregate_before_single_shuffle(spark, data):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(named_queries()["ohlcv_minute_bars"](spark, data))
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("partial_sum")
    assert "PushedFilters: [IsNotNull(last_px), IsNotNull(volume)]" in plan
    assert "conditions" not in plan and "sys_time" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "hourly_twap",
        "order_flow",
        "bollinger_bands",
        "realized_volatility",
        "top_titles_per_company",
        "visa_field_profile",
    ],
)
def test_plan_branches_share_single_scan(spark, data, name):
    with settings(spark, LARGE_SCALE_CONF):
        plan = get_final_plan(named_queries()[name](spark, data))
    assert plan.count("FileScan") == 1
    assert not re.search("Broadcast|Cartesian|SinglePartition|Python", plan)


def test_only_delayed_ticks_are_joined_with_watermarks(spark):
    delay = when(col("id") % 100 == 99, 300).otherwise(1)
    timestamp_cols = timestamp_seconds("id"), timestamp_seconds(col("id") - delay)
    ticks_df = (
        spark.range(300)
        .select("id", lit("A"), *timestamp_cols)
        .toDF("id", "symbol", "sys_time", "trade_time")
    )
    watermarks_df = lateness.compute_watermark_steps(
        lateness.summarize_arrivals(
            ticks_df, make_df(spark, lateness.SYMBOL_WATERMARK_SCHEMA, [])
        ),
        60,
    )
    possibly_late_df, on_time_df = lateness._split_by_delay(ticks_df, watermarks_df, 60)
    assert_rows_equal(possibly_late_df.select("id"), [(99,), (199,), (299,)])
    assert on_time_df.count() == 297


def test_title_sketches_use_map_side_aggregation(spark, data):
    plan = get_final_plan(named_queries()["approx_frequent_titles"](spark, data))
    assert "Coalesce" not in plan and "partial_approx_top_k_accumulate" in plan


def test_decoding_small_raw_table_does_not_shuffle(spark, data):
    assert "Exchange" not in get_final_plan(
        decode_ticks(read_table(spark, data, "tick_topic"))
    )


def test_payload_is_parsed_once_with_multiple_filters(spark, data):
    ticks_df = to_archive_ticks(
        decode_ticks(read_table(spark, data, "tick_topic"))
    ).filter("last_px > 0 AND volume > 0")
    assert get_final_plan(ticks_df).count("StructField(last_px") == 1


def test_run_date_filter_is_pushed_down_to_scans(spark, data, tmp_path):
    run_date = date(2024, 2, 28)
    served_bars = ServedBars(spark, str(tmp_path))
    served_bars.append(read_table(spark, data, "stock_px"))
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "LessThan(trade_time" in get_final_plan(
            read_table(spark, data, "ticks").filter(is_on_day("trade_time", run_date))
        )
    assert {
        file.split("/")[-2] for file in served_bars.read_since(run_date).inputFiles()
    } == {"trade_date=2024-02-28"}


def test_join_to_aggregate_splits_skewed_partition(spark):
    df = spark.range(0, 100_000, numPartitions=8).withColumn(
        "key", least("id", lit(1000))
    )
    with settings(spark, LARGE_SCALE_CONF):
        assert "skew=true" in get_final_plan(
            join_aggregate_skew_safe(df, df.groupBy("key").count(), ["key"], "left")
        )


def test_write_splits_only_skewed_partitions_across_tasks(spark, tmp_path):
    df = spark.range(0, 100_000, numPartitions=8).withColumn(
        "key", (col("id") % 1000 == 0).cast("int") * 2
    )
    with settings(spark, LARGE_SCALE_CONF):
        FolderTable(
            spark, str(tmp_path), {"id": "bigint"}, [partition_by_column("key", "int")]
        ).append(df)
    assert len(list_data_files(tmp_path / "key=0")) > 4
    assert len(list_data_files(tmp_path / "key=2")) == 1


def test_compaction_deduplicates_only_after_single_shuffle(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(VersionedDirectory, "write", mock_write := Mock())
    compact_archive(
        make_df(
            spark,
            TICK_SCHEMA,
            [{"symbol": "X:AAA", "trade_time": utc_timestamp("03:04")}] * 2,
        ),
        str(tmp_path),
    )
    plan = get_final_plan(*mock_write.call_args.args)
    assert plan.count("Exchange") == 1
    assert plan.rindex("Aggregate") < plan.index("Exchange")


def test_compaction_splits_skewed_timestamp_and_removes_all_duplicates(spark, tmp_path):
    ticks = [
        (
            "X:AAA",
            float(price),
            utc_timestamp("03:04"),
            None,
            None,
            None,
            utc_timestamp("03:05"),
            7,
        )
        for price in range(10_000)
    ]
    duplicates = [*ticks, *[("X:AAA", -0.0, *ticks[0][2:])] * 2000]
    compacted_df = compact_archive(
        make_df(spark, TICK_SCHEMA, ticks + duplicates),
        str(tmp_path),
        rows_per_task=500,
    ).read()
    assert_rows_equal(compacted_df.select(*TICK_SCHEMA), ticks)
    assert (
        max(
            row_count
            for _, row_count in collect_rows(
                compacted_df.groupBy(input_file_name()).count()
            )
        )
        <= 500
    )


@pytest.mark.parametrize("name", ["order_flow", "volume_at_price"])
def test_blocks_are_deterministic_when_lost_shuffle_output_is_recomputed(
    spark, many_blocks, data, name
):
    result_df = named_queries()[name](spark, data)
    expected = collect_rows(result_df)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_rows_equal(result_df, expected)


def test_alert_scanner_unpickles_without_tickloom_installed(tmp_path):
    pickled_scanner = cloudpickle.dumps(alerts._make_alert_scanner(1.005, 0.995))
    script = "import pickle, sys; sys.modules['tickloom'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=pickled_scanner,
        cwd=tmp_path,
        check=True,
        timeout=120,
    )
