"""Message topics, backed by Kafka or by a file-based substitute.

Both accept messages with the columns `key`, `value`, `sent_at`, `origin_id` and `item_no`; the last two
identify the source frame or response and the message's position in it. Both return records with
`msg_partition`, `msg_offset`, `broker_time` and `payload`.
"""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tickloom.files import HadoopFileSystem
from tickloom.schemas import TOPIC_RECORD_SCHEMA
from tickloom.sinks.generations import VersionedDirectory
from tickloom.sinks.layout import partition_by_day
from tickloom.sinks.table import BatchId, FolderTable

START_POSITIONS = ("earliest", "latest")


class FolderTopic:
    """A topic stored as Parquet files in `root/name`. Each message is published exactly once.

    There is no broker to assign offsets, so a record uses its `origin_id` as its offset, and keeps `item_no`
    to order records with the same origin. `batch_bytes` limits the size of a consumer's micro-batches.
    """

    def __init__(
        self, spark: SparkSession, root: str, name: str, batch_bytes: int | None = None
    ):
        self._batch_bytes = batch_bytes
        path = f"{root}/{_validate_topic_name(name)}"
        schema = {**TOPIC_RECORD_SCHEMA, "item_no": "int"}
        self._table = FolderTable(
            spark,
            path,
            schema,
            [partition_by_day("day", "broker_time")],
            arrives_grouped=True,
        )

    def publish(self, messages: DataFrame, batch_id: BatchId | None = None) -> None:
        records = messages.select(
            lit(0).cast("bigint").alias("msg_partition"),
            col("origin_id").alias("msg_offset"),
            col("sent_at").alias("broker_time"),
            col("value").cast("binary").alias("payload"),
            "item_no",
        )
        self._table.append(records, batch_id)

    def land(self, records: DataFrame) -> None:
        """Append records that already have broker-assigned offsets."""
        self._table.append(records.withColumn("item_no", lit(0)))

    def read(self) -> DataFrame:
        return self._table.rows()

    def stream(
        self,
        checkpoint: str,
        start_position: str = "earliest",
        started_at: datetime | None = None,
    ) -> DataFrame:
        """Stream the records for the consumer that uses `checkpoint`; see `apply_start_position`."""
        records = self._table.stream(self._batch_bytes).select(*self._table.schema)
        return apply_start_position(
            records, self.read, checkpoint, start_position, started_at
        )


class KafkaTopic:
    """A Kafka topic with at-least-once publishing. Requires the `spark-sql-kafka` package."""

    def __init__(
        self, spark: SparkSession, bootstrap_servers: str, name: str, **options: str
    ):
        self._spark = spark
        self._name = _validate_topic_name(name)
        self._options = {"kafka.bootstrap.servers": bootstrap_servers, **options}

    def publish(self, messages: DataFrame, batch_id: BatchId | None = None) -> None:
        messages.select("key", "value").write.format("kafka").options(
            **self._options, topic=self._name
        ).save()

    def read(self) -> DataFrame:
        return kafka_to_topic_records(
            self._spark.read.format("kafka").options(**self.read_options()).load()
        )

    def stream(
        self,
        checkpoint: str,
        start_position: str = "earliest",
        started_at: datetime | None = None,
    ) -> DataFrame:
        """Stream the records. Spark itself saves the starting offsets in the consumer's checkpoint."""
        options = self.read_options(start_position, started_at)
        return kafka_to_topic_records(
            self._spark.readStream.format("kafka").options(**options).load()
        )

    def read_options(
        self, start_position: str = "earliest", started_at: datetime | None = None
    ) -> dict[str, str]:
        _validate_start_position(start_position)
        offset_options = {"startingOffsets": start_position}
        if start_position == "latest" and started_at:
            offset_options = {
                "startingTimestamp": str(int(started_at.timestamp() * 1000)),
                "startingOffsetsByTimestampStrategy": "latest",
            }
        return {**self._options, "subscribe": self._name, **offset_options}


Topic = FolderTopic | KafkaTopic


def apply_start_position(
    records: DataFrame,
    read_snapshot: Callable[[], DataFrame],
    checkpoint: str,
    start_position: str,
    started_at: datetime | None,
) -> DataFrame:
    """A stream of stored topic records from a start position. `snapshot` reads the same records as a batch.

    "latest" skips each partition up to its last record from before `started_at`, by default now. The
    start is saved with the checkpoint, so the arguments only count the first time.
    """
    _validate_start_position(start_position)
    spark = records.sparkSession
    offset_store = VersionedDirectory(
        spark,
        f"{checkpoint}/start",
        {"msg_partition": "bigint", "skipped_through": "bigint"},
    )
    has_started = offset_store.latest() or set(
        HadoopFileSystem(spark, checkpoint).names(checkpoint)
    ) - {"start"}
    if start_position == "latest" and not has_started:
        backlog_df = read_snapshot().filter(
            col("broker_time") < (started_at or datetime.now(UTC))
        )
        offset_store.write(
            backlog_df.groupBy("msg_partition").agg(
                F.max("msg_offset").alias("skipped_through")
            )
        )
    if not offset_store.latest():
        return records
    is_after_start = coalesce(col("msg_offset") > col("skipped_through"), lit(True))
    return (
        records.join(offset_store.read(), "msg_partition", "left")
        .filter(is_after_start)
        .select(*records.columns)
    )


def kafka_to_topic_records(kafka_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to topic records."""
    return kafka_df.select(
        col("partition").cast("bigint").alias("msg_partition"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("broker_time"),
        col("value").alias("payload"),
        lit(0).alias("item_no"),
    )


def _validate_topic_name(name: str) -> str:
    if not isinstance(name, str) or not name.strip():
        raise ValueError("a topic needs a name that isn't empty")
    return name


def _validate_start_position(start_position: str) -> None:
    if start_position not in START_POSITIONS:
        raise ValueError(
            f"the start position must be one of {START_POSITIONS}, not {start_position!r}"
        )
