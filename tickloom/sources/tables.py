"""Landing tables, each stored as a Parquet file or directory `<name>.parquet` in a shared data directory."""

from pyspark.sql import DataFrame, SparkSession

from tickloom import schemas

TABLES = {
    "trade_frames": schemas.TRADE_FRAME_SCHEMA,
    "tick_topic": schemas.TOPIC_RECORD_SCHEMA,
    "ticks": schemas.TICK_SCHEMA,
    "tick_csv_lines": schemas.FILE_LINE_SCHEMA,
    "bar_tsv_lines": schemas.FILE_LINE_SCHEMA,
    "stock_px": schemas.BAR_SCHEMA,
    "tickers": {"symbol_key": "string"},
    "visa_responses": schemas.VISA_RESPONSE_SCHEMA,
    "visa_topic": schemas.TOPIC_RECORD_SCHEMA,
    "visa_applications": schemas.VISA_APPLICATION_SCHEMA,
    "visa_requests": schemas.VISA_REQUEST_SCHEMA,
    "documents": {"doc_id": "bigint", "text": "string"},
    "events": {"event_id": "bigint"},
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landing table with its declared schema."""
    return spark.read.schema(schemas.to_ddl(TABLES[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream a landing table from the beginning. Files added to the table arrive as new rows.

    `batch_bytes` limits the micro-batch size. If unset, a batch includes all available files. Jobs that
    need time-ordered input rely on this when the files themselves are unordered.
    """
    reader = spark.readStream.schema(schemas.to_ddl(TABLES[name]))
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    # The file stream source rejects a path to a single file, but accepts a glob that matches it.
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")
