"""Convert raw trade feed frames to tick messages, and decode tick messages into typed ticks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    length,
    lit,
    posexplode,
    struct,
    timestamp_millis,
    to_json,
    transform,
    when,
)

from tickloom.functions.parsing import finite_or_null
from tickloom.functions.payloads import (
    is_missing,
    extract_list_objects,
    parse_object,
    payload_text,
    string_list,
    string_value,
)
from tickloom.functions.times import SECOND, period_start
from tickloom.operators.rows import filter_accepted, evaluate_once
from tickloom.schemas import to_ddl

# Schema of a trade in a frame: symbol, price, epoch milliseconds, volume and condition codes.
_TRADE_FIELDS = {
    "s": "variant",
    "p": "double",
    "t": "bigint",
    "v": "double",
    "c": "variant",
}

# Schema of a message on the tick topic.
_MESSAGE_FIELDS = {
    "symbol": "variant",
    "last_px": "double",
    "timestamp": "bigint",
    "volume": "double",
    "condition": "string",
    "message_type": "string",
}

# 9999-12-31 23:59:59.999 UTC. Timestamps mistakenly sent in microseconds exceed this limit.
_MAX_EPOCH_MS = 253_402_300_799_999

TRADE_COLUMNS = (
    "symbol",
    "last_px",
    "trade_ms",
    "volume",
    "conditions",
    "message_type",
)


def describe_frames(frames: DataFrame) -> DataFrame:
    """Add each frame's `readable` flag, `message_type` and `trade_count`, which is null without a trade list."""
    parsed = evaluate_once(
        frames,
        frame=parse_object(
            col("payload"), {"type": "variant", "data": "array<string>"}
        ),
    )
    return parsed.select(
        *frames.columns,
        col("frame").isNotNull().alias("readable"),
        string_value(col("frame.type")).alias("message_type"),
        array_size("frame.data").alias("trade_count"),
    )


def flatten_frames(frames: DataFrame, symbols: Sequence[str] = ()) -> DataFrame:
    """Explode frames into one row per trade with the tick message fields, filtered to `symbols` if given.

    A missing or mistyped field becomes null, and its row is kept. `condition` is a variant: the list of
    codes, or an empty string if the list is missing.
    """
    payload = col("payload")
    frame = parse_object(
        payload, {"type": "variant", "data": f"array<struct<{to_ddl(_TRADE_FIELDS)}>>"}
    )
    # A single non-object element nulls the whole typed array. Fall back to per-element parsing only in that case.
    raw_trades = extract_list_objects(
        payload, "data", parse_object(payload, {"data": "array<string>"})["data"]
    )
    fallback_trades = transform(
        raw_trades, lambda element: parse_object(element, _TRADE_FIELDS)
    )
    trade_array = coalesce(
        "frame.data", when(col("frame").isNotNull(), fallback_trades)
    )
    codes = col("trade.c")
    condition = when(is_missing(codes), lit("").cast("variant")).when(
        string_list(codes).isNotNull(), codes
    )
    trades = (
        evaluate_once(frames, frame=frame)
        .withColumn("message_type", string_value(col("frame.type")))
        .select(
            "frame_id",
            "received_at",
            "message_type",
            posexplode(trade_array).alias("item_no", "trade"),
        )
        .select(
            "frame_id",
            "item_no",
            "received_at",
            string_value(col("trade.s")).alias("symbol"),
            finite_or_null(col("trade.p")).alias("last_px"),
            col("trade.t").alias("timestamp"),
            finite_or_null(col("trade.v")).alias("volume"),
            condition.alias("condition"),
            "message_type",
        )
    )
    return trades.filter(col("symbol").isin(list(symbols))) if symbols else trades


def build_tick_messages(trades: DataFrame) -> DataFrame:
    """Serialize flattened trades as JSON topic messages, keyed by symbol to preserve per-symbol ordering."""
    return trades.select(
        col("symbol").alias("key"),
        to_json(struct(*_MESSAGE_FIELDS), {"ignoreNullFields": "false"}).alias("value"),
        col("received_at").alias("sent_at"),
        col("frame_id").alias("origin_id"),
        "item_no",
    )


def decode_ticks(records: DataFrame) -> DataFrame:
    """Add each topic record's trade columns and rejection `reason`, which is null for a valid tick.

    Single-quoted messages are also accepted, because older producers wrote them that way.
    """
    payload = col("payload")
    parsed = evaluate_once(
        records,
        tick=parse_object(payload_text(payload), _MESSAGE_FIELDS, single_quotes=True),
    )
    typed = evaluate_once(
        parsed,
        symbol=string_value(col("tick.symbol")),
        last_px=finite_or_null(col("tick.last_px")),
        trade_ms=col("tick.timestamp"),
        volume=finite_or_null(col("tick.volume")),
        conditions=col("tick.condition"),
        message_type=col("tick.message_type"),
    )
    rejection_reason = (
        when(payload.isNull() | (length(payload) == 0), "empty")
        .when(col("tick").isNull(), "unparsable")
        .when(col("symbol").isNull(), "symbol")
        .when(col("last_px").isNull(), "last_px")
        .when(
            col("trade_ms").isNull() | ~col("trade_ms").between(0, _MAX_EPOCH_MS),
            "timestamp",
        )
        .when(col("volume").isNull(), "volume")
    )
    return typed.withColumn("reason", rejection_reason).drop("tick")


def to_archive_ticks(decoded: DataFrame) -> DataFrame:
    """Convert valid decoded records to archive ticks, with trade and broker time floored to seconds."""
    return filter_accepted(decoded).withColumns(
        {
            "trade_time": period_start(
                timestamp_millis(_null_if_rejected("trade_ms")), SECOND
            ),
            "sys_time": period_start("broker_time", SECOND),
            "conditions": coalesce("conditions", lit("")),
            "message_type": coalesce("message_type", lit("")),
        }
    )


def _null_if_rejected(column: str) -> Column:
    """Null out rejected values: Catalyst may run a later filter before the `reason` one, and bad timestamps can overflow."""
    return when(col("reason").isNull(), col(column))
