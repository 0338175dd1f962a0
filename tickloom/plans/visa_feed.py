"""Queries that publish, parse and validate the visa feed, and maintain its derived tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickloom.jobs.visa_tables import (
    CaseTable,
    store_case_sketches,
    write_status_history,
)
from tickloom.operators import monitoring, visa_feed
from tickloom.operators.hiring import estimate_distinct_cases
from tickloom.plans.defaults import BACKLOG_BATCH_BYTES, FOLLOW_FROM
from tickloom.schemas import TOPIC_RECORD_SCHEMA
from tickloom.sinks.quarantine import EmptyResponses, RejectedRecords
from tickloom.sources.tables import read_table, stream_table
from tickloom.sources.topics import FolderTopic, apply_start_position
from tickloom.streaming.consumers import tail_topic, read_tail_output
from tickloom.streaming.feeds import TypedVisaRecords, publish_visa_records
from tickloom.streaming.runner import Run
from tickloom.streaming.standing import ContinuousSqlQuery
from tickloom.workspace import new_scratch_path

FILINGS_BY_STATUS = """
    SELECT company, case_status, count(*) AS records, max(received_date) AS latest_received,
           avg(wage_range_from) AS average_lower_bound
    FROM live_visas
    GROUP BY company, case_status
"""


def visa_feed_publish(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish each polled record as a flat JSON message with its company, and summarize the topic's messages."""
    root = new_scratch_path(spark, "visa-feed")
    topic = FolderTopic(spark, root, "visa_records")
    empty_responses = EmptyResponses(spark, f"{root}/empty_responses")
    responses = stream_table(spark, sf_dir, "visa_responses", BACKLOG_BATCH_BYTES)
    publish_visa_records(
        responses, topic, empty_responses, Run(f"{root}/checkpoint")
    ).awaitTermination()
    message_summaries = visa_feed.summarize_messages(topic.read())
    return message_summaries.select(col("msg_offset").alias("response_id"), "*").drop(
        *TOPIC_RECORD_SCHEMA
    )


def visa_records_typed(
    spark: SparkSession, sf_dir: str, view: str = "visa_records"
) -> DataFrame:
    """Decode the visa topic into a table with the declared schema, and register it for SQL under the name `view`."""
    root = new_scratch_path(spark, "visa-records")
    typed_records = TypedVisaRecords(spark, f"{root}/records")
    rejects = RejectedRecords(spark, f"{root}/rejects")
    records = stream_table(spark, sf_dir, "visa_topic", BACKLOG_BATCH_BYTES)
    typed_records.start(records, rejects, Run(f"{root}/checkpoint")).awaitTermination()
    typed_records.register(view)
    return spark.table(view)


def visa_live_sql(
    spark: SparkSession, sf_dir: str, statement: str = FILINGS_BY_STATUS
) -> DataFrame:
    """Run a SQL statement as a continuous query over `live_visas`, and return its latest result."""
    root = new_scratch_path(spark, "live-sql")
    records = stream_table(spark, sf_dir, "visa_topic", BACKLOG_BATCH_BYTES)
    query = ContinuousSqlQuery(records, statement, f"{root}/result")
    query.start(
        RejectedRecords(spark, f"{root}/rejects"), Run(f"{root}/checkpoint")
    ).awaitTermination()
    return query.read()


def visa_requested_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter the polled records to the requested companies and filing date ranges."""
    return visa_feed.filter_requested_records(
        _read_parsed_responses(spark, sf_dir),
        read_table(spark, sf_dir, "visa_requests"),
    )


def empty_visa_responses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the poll responses that yielded no records, with their company and the cause."""
    return visa_feed.filter_empty_responses(_read_parsed_responses(spark, sf_dir))


def visa_schema_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the keys and value types observed in the polled records with the declared schema."""
    return visa_feed.detect_schema_drift(_read_parsed_responses(spark, sf_dir))


def topic_record_dump(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the visa topic's raw records as readable text, with their metadata."""
    return monitoring.dump_records(read_table(spark, sf_dir, "visa_topic"))


def topic_follow_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tail the visa topic from its latest offsets, write each new record as a text line, and return those records."""
    root = new_scratch_path(spark, "follower")
    run = Run(f"{root}/checkpoint")
    read_snapshot = partial(read_table, spark, sf_dir, "visa_topic")
    records = stream_table(spark, sf_dir, "visa_topic", BACKLOG_BATCH_BYTES)
    new_records = apply_start_position(
        records, read_snapshot, run.checkpoint, "latest", FOLLOW_FROM
    )
    tail_topic(new_records, run, f"{root}/lines").awaitTermination()
    return read_tail_output(spark, f"{root}/lines")


def visa_field_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the completeness and cardinality of each declared column per arrival date."""
    return monitoring.profile_fields(read_table(spark, sf_dir, "visa_applications"))


def visa_case_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the records day by day into a table of each case's current state, and return that table."""
    case_table = CaseTable(spark, new_scratch_path(spark, "cases"))
    case_table.merge_all_days(read_table(spark, sf_dir, "visa_applications"))
    return case_table.read()


def visa_status_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return each case's status history with validity intervals (SCD Type 2)."""
    return write_status_history(
        read_table(spark, sf_dir, "visa_applications"),
        new_scratch_path(spark, "history"),
    ).read()


def approx_distinct_cases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store a sketch of each company's cases per day, and estimate daily and cumulative distinct counts from them."""
    sketches = store_case_sketches(
        read_table(spark, sf_dir, "visa_applications"),
        new_scratch_path(spark, "sketches"),
    )
    return estimate_distinct_cases(sketches.read())


def _read_parsed_responses(spark: SparkSession, sf_dir: str) -> DataFrame:
    return visa_feed.parse_responses(read_table(spark, sf_dir, "visa_responses"))
