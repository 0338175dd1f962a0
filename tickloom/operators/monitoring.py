"""Health checks for feeds, topics and typed records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bitwise_not,
    call_function,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    getbit,
    greatest,
    inline,
    lag,
    length,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    transform,
    trim,
    unix_micros,
)

from tickloom.functions.aggregates import bit_mask, sum_where
from tickloom.functions.payloads import payload_text
from tickloom.functions.symbols import symbol_key, venue
from tickloom.functions.times import (
    HOUR,
    MINUTE,
    day_key,
    period_start,
    seconds_between,
    utc_date,
)
from tickloom.operators.ordered import with_previous
from tickloom.operators.quantiles import nearest_rank_percentile, rank_distinct_values
from tickloom.operators.trade_feed import describe_frames
from tickloom.schemas import VISA_RECORD_SCHEMA
from tickloom.workspace import materialize

# Offset runs are processed in blocks of 2 ** 18 consecutive offsets.
_OFFSET_BLOCK_BITS = 18


def compute_feed_health(frames: DataFrame) -> DataFrame:
    """Compute hourly frame counts by type, trade counts and the longest gap between frames."""
    counts = {
        "frames": F.count("*"),
        "unparsable": count_if(~col("readable")),
        "pings": count_if(col("message_type") == "ping"),
        "errors": count_if(col("message_type") == "error"),
        "trades": coalesce(F.sum("trade_count"), lit(0)),
    }
    hourly_counts = (
        describe_frames(frames)
        .groupBy(period_start("received_at", HOUR).alias("hour_start"))
        .agg(*(count.alias(name) for name, count in counts.items()))
    )
    return hourly_counts.join(_find_longest_frame_gaps(frames), "hour_start")


def _find_longest_frame_gaps(frames: DataFrame) -> DataFrame:
    """Find each hour's longest frame gap. Roll up by minute first, so no window holds over a minute of raw arrivals."""
    spans = (
        frames.select("received_at")
        .distinct()
        .select(
            col("received_at").alias("first"),
            col("received_at").alias("last"),
            lit(None).alias("silence"),
        )
    )
    max_gap_micros = greatest(
        "silence", unix_micros("first") - unix_micros("previous_last")
    )
    for period_seconds in (MINUTE, HOUR):
        spans = (
            spans.withColumn("period", period_start("first", period_seconds))
            .withColumn(
                "previous_last",
                lag("last").over(Window.partitionBy("period").orderBy("first")),
            )
            .groupBy("period")
            .agg(
                F.min("first").alias("first"),
                F.max("last").alias("last"),
                F.max(max_gap_micros).alias("silence"),
            )
        )
    return with_previous(spans, [], utc_date("period"), ["period"], "last").select(
        col("period").alias("hour_start"),
        call_function("div", max_gap_micros, lit(1000)).alias("longest_silence_ms"),
    )


def dump_records(records: DataFrame) -> DataFrame:
    """Return topic records with the payload decoded as text, or null if it is not valid UTF-8."""
    return records.select(
        "msg_partition",
        "msg_offset",
        "broker_time",
        length("payload").cast("bigint").alias("payload_bytes"),
        payload_text(col("payload")).alias("payload_text"),
    )


def find_offset_gaps(
    records: DataFrame, keys: Sequence[str] = ("msg_partition",)
) -> DataFrame:
    """Find missing offset ranges in each partition, with the broker times before and after each gap."""
    block = shiftright("first", _OFFSET_BLOCK_BITS)
    offset_before = col("previous_last")
    offset_after = col("first")
    runs = with_previous(
        _find_offset_runs(records, keys), keys, block, ["first"], "last"
    )
    gaps = materialize(runs.filter(offset_before + 1 < offset_after).drop("last"))
    return (
        records.join(
            gaps.withColumn("msg_offset", explode(array(offset_before, offset_after))),
            [*keys, "msg_offset"],
        )
        .groupBy(
            *keys,
            (offset_before + 1).alias("first_missing"),
            (offset_after - 1).alias("last_missing"),
        )
        .agg(
            F.max(offset_after - offset_before - 1).alias("missing"),
            min_by("broker_time", "msg_offset").alias("time_before"),
            max_by("broker_time", "msg_offset").alias("time_after"),
        )
    )


def _find_offset_runs(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find runs of consecutive offsets from `first` to `last`. Offsets are packed into 64-bit masks for the shuffle."""
    bit_index = pmod("msg_offset", lit(64))
    bits = col("bits")
    masks = records.groupBy(*keys, (col("msg_offset") - bit_index).alias("base")).agg(
        bit_mask(bit_index).alias("bits")
    )

    def find_run_boundaries(neighbour_bits: Column) -> Column:
        boundary_bits = bits.bitwiseAND(bitwise_not(neighbour_bits))
        bit_indices = F.filter(
            sequence(lit(0), lit(63)), lambda bit: getbit(boundary_bits, bit) == 1
        )
        return transform(bit_indices, lambda bit: col("base") + bit)

    runs = arrays_zip(
        find_run_boundaries(shiftleft(bits, 1)),
        find_run_boundaries(shiftrightunsigned(bits, 1)),
    )
    return masks.select(*keys, inline(runs).alias("first", "last"))


def compute_throughput(
    records: DataFrame, keys: Sequence[str] = ("msg_partition",)
) -> DataFrame:
    """Count distinct records, their payload bytes and redeliveries per partition and hour."""
    return (
        records.groupBy(
            *keys, "msg_offset", period_start("broker_time", HOUR).alias("hour_start")
        )
        .agg(F.count("*").alias("deliveries"), F.max(length("payload")).alias("size"))
        .groupBy(*keys, "hour_start")
        .agg(
            F.count("*").alias("records"),
            F.sum(col("deliveries") - 1).alias("redeliveries"),
            coalesce(F.sum("size"), lit(0)).alias("payload_bytes"),
        )
    )


def compute_ingest_latency(ticks: DataFrame) -> DataFrame:
    """Compute exact percentiles of trade-to-broker latency in seconds, per venue and arrival hour."""
    latencies = ticks.select(
        venue("symbol").alias("venue"),
        period_start("sys_time", HOUR).alias("hour_start"),
        seconds_between("trade_time", "sys_time").alias("delay"),
        (utc_date("sys_time") > utc_date("trade_time")).alias("next_day"),
    )
    return (
        rank_distinct_values(
            latencies,
            ["venue", "hour_start"],
            "delay",
            count_if("next_day").alias("next_day_ticks"),
        )
        .groupBy("venue", "hour_start")
        .agg(
            F.sum("copies").alias("tick_count"),
            *(
                nearest_rank_percentile("delay", percent).alias(f"p{percent}_seconds")
                for percent in (50, 95, 99)
            ),
            F.max("delay").alias("max_seconds"),
            sum_where(col("delay") < 0, "copies").alias("early_ticks"),
            F.sum("next_day_ticks").alias("next_day_ticks"),
        )
    )


def summarize_archive(ticks: DataFrame) -> DataFrame:
    """Summarize archived ticks by symbol key and trade date."""
    return ticks.groupBy(
        symbol_key("symbol").alias("symbol_key"),
        day_key("trade_time").alias("trade_date"),
    ).agg(
        F.count("*").alias("row_count"),
        count_distinct("symbol").alias("symbols"),
        F.count("last_px").alias("priced_rows"),
        F.count("conditions").alias("condition_rows"),
        F.sum("volume").alias("volume"),
        F.min("trade_time").alias("first_trade"),
        F.max("trade_time").alias("last_trade"),
    )


def profile_fields(applications: DataFrame) -> DataFrame:
    """Compute null, blank and exact distinct counts for each column in the visa schema, per arrival date."""
    # Adding zero normalizes -0.0 to 0.0; otherwise they would count as two values after the cast to string.
    columns = {
        name: col(name) + 0.0 if dtype == "double" else col(name)
        for name, dtype in VISA_RECORD_SCHEMA.items()
    }
    value = col("value")
    return (
        applications.distinct()
        .select(
            utc_date("arrived_at").alias("arrival_date"),
            *(column.cast("string").alias(name) for name, column in columns.items()),
        )
        .unpivot("arrival_date", list(columns), "column_name", "value")
        .groupBy("arrival_date", "column_name", "value")
        .agg(F.count("*").alias("copies"))
        .groupBy("arrival_date", "column_name")
        .agg(
            F.sum("copies").alias("records"),
            sum_where(value.isNull(), "copies").alias("null_count"),
            sum_where(trim(value) == "", "copies").alias("blank_count"),
            F.count(value).alias("distinct_count"),
        )
    )
