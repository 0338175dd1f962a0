"""Tests for topic sources, the line-numbered text reader and the shared folder."""

import json
from types import SimpleNamespace

import pytest

from tests.support import assert_rows_equal, utc_timestamp, make_df, settings
from tickloom.schemas import TOPIC_RECORD_SCHEMA
from tickloom.sinks.quarantine import RejectedRecords
from tickloom.sources.lines import read_lines
from tickloom.sources.topics import FolderTopic, KafkaTopic, kafka_to_topic_records
from tickloom.streaming.consumers import ConsumerOffsetTracker, tail_topic
from tickloom.streaming.runner import QueryGroup, Run
from tickloom.streaming.standing import ContinuousSqlQuery
from tickloom.workspace import materialize, scratch_copy, get_shared_folder


@pytest.mark.parametrize("topic_type", [FolderTopic, KafkaTopic])
@pytest.mark.parametrize("name", ["", "  ", None])
def test_topic_requires_name(spark, tmp_path, topic_type, name):
    with pytest.raises(ValueError, match="needs a name"):
        topic_type(spark, str(tmp_path), name)


@pytest.mark.parametrize(
    ("first_start", "second_start", "expected"),
    [
        ("earliest", "latest", [(0, 1, 5, 6, 10), (1, 7, 7, 1, 2)]),
        ("latest", "earliest", [(0, 4, 5, 3, 4), (1, 7, 7, 1, 2)]),
    ],
)
def test_checkpoint_overrides_start_position(
    spark, tmp_path, first_start, second_start, expected
):
    topic = FolderTopic(spark, str(tmp_path), "topic")
    offset_tracker = ConsumerOffsetTracker(spark, f"{tmp_path}/ledger")
    # Offset 2 has a timestamp after the start time, but precedes offset 3, which already existed at that time.
    arrivals = [
        (0, 1, "09:00"),
        (0, 2, "10:01"),
        (0, 3, "09:59"),
        (0, 4, "10:00"),
        (0, 4, "10:00"),
        (1, 7, "10:05"),
    ]
    backlog = [
        (partition, offset, utc_timestamp(time_str), b"ab")
        for partition, offset, time_str in arrivals
    ]
    for records, start_position in (
        (backlog, first_start),
        ([(0, 5, utc_timestamp("11:00"), None)], second_start),
    ):
        topic.land(make_df(spark, TOPIC_RECORD_SCHEMA, records))
        offset_tracker.start(
            topic, Run(f"{tmp_path}/checkpoint"), start_position, utc_timestamp("10:00")
        ).awaitTermination()
    assert_rows_equal(offset_tracker.read(), expected)


def test_running_consumer_reads_from_initially_empty_topic(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path), "topic")
    offset_tracker = ConsumerOffsetTracker(spark, f"{tmp_path}/ledger")
    consumer = offset_tracker.start(
        topic, Run(f"{tmp_path}/checkpoint", "100 milliseconds"), "latest"
    )
    try:
        for offset in (1, 2):
            topic.land(
                make_df(
                    spark,
                    TOPIC_RECORD_SCHEMA,
                    [(0, offset, utc_timestamp("10:00"), b"abc")],
                )
            )
            consumer.processAllAvailable()
    finally:
        consumer.stop()
    assert_rows_equal(offset_tracker.read(), [(0, 1, 2, 2, 6)])


def test_tail_topic_and_continuous_sql_process_new_records(spark, tmp_path, capsys):
    topic = FolderTopic(spark, str(tmp_path), "topic")
    tail_run, sql_run = (
        Run(f"{tmp_path}/{name}", "100 milliseconds")
        for name in ("following", "asking")
    )
    topic.land(
        make_df(
            spark,
            TOPIC_RECORD_SCHEMA,
            [(0, 1, utc_timestamp("10:00"), b'{"jobTitle":"early"}')],
        )
    )
    titles_sql = "SELECT job_title FROM live_visas"
    continuous_query = ContinuousSqlQuery(
        topic.stream(sql_run.checkpoint), titles_sql, f"{tmp_path}/titles", "append"
    )
    queries = QueryGroup(
        tail_topic(topic.stream(tail_run.checkpoint, "latest"), tail_run),
        continuous_query.start(RejectedRecords(spark, f"{tmp_path}/rejects"), sql_run),
    )
    try:
        queries.processAllAvailable()
        topic.land(
            make_df(
                spark,
                TOPIC_RECORD_SCHEMA,
                [(0, 2, utc_timestamp("10:01"), b'{"jobTitle":\n"late"}')],
            )
        )
        queries.processAllAvailable()
    finally:
        queries.stop()
    assert_rows_equal(continuous_query.read(), [("early",), ("late",)])
    assert (
        json.loads(capsys.readouterr().out)["payload_text"] == '{"jobTitle":\n"late"}'
    )


def test_batch_bytes_limits_micro_batch_size(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path), "topic", batch_bytes=1)
    run = Run(f"{tmp_path}/checkpoint")
    for offset in range(3):
        topic.land(
            make_df(
                spark,
                TOPIC_RECORD_SCHEMA,
                [(0, offset, utc_timestamp("10:00"), b"abc")],
            )
        )
    batch_sizes = []
    run.each_batch(
        topic.stream(run.checkpoint),
        lambda batch_df, _: batch_sizes.append(batch_df.count()),
    ).awaitTermination()
    assert batch_sizes == [1, 1, 1]


def test_kafka_options_and_columns(spark):
    topic = KafkaTopic(spark, "broker.example:9092", "ticks", maxOffsetsPerTrigger="5")
    assert topic.read_options("latest") == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "maxOffsetsPerTrigger": "5",
        "subscribe": "ticks",
        "startingOffsets": "latest",
    }
    assert (
        topic.read_options("latest", utc_timestamp("00:00"))["startingTimestamp"]
        == "1709078400000"
    )
    with pytest.raises(ValueError, match="start position"):
        topic.read_options("middle")
    kafka_schema = {
        "key": "binary",
        "value": "binary",
        "partition": "int",
        "offset": "bigint",
        "timestamp": "timestamp",
    }
    records_df = kafka_to_topic_records(
        make_df(spark, kafka_schema, [(None, b"{}", 3, 9, utc_timestamp("10:00"))])
    ).select(*TOPIC_RECORD_SCHEMA)
    assert records_df.dtypes == list(TOPIC_RECORD_SCHEMA.items())
    assert_rows_equal(records_df, [(3, 9, utc_timestamp("10:00"), b"{}")])


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    files = {
        ("A B+%41_20240228", "part.csv"): [
            f"line {line_number}" if line_number % 7 else ""
            for line_number in range(300)
        ],
        ("day=20240228/key=X", "part.csv"): ["x", "x"],
        ("", "top.csv"): ["top"],
    }
    for (folder, name), lines in {
        **files,
        ("", "part.csv.tmp"): ["unfinished"],
    }.items():
        (tmp_path / folder).mkdir(parents=True, exist_ok=True)
        (tmp_path / folder / name).write_text("".join(f"{line}\n" for line in lines))
    expected = [
        (*file, line_number, line)
        for file, lines in files.items()
        for line_number, line in enumerate(lines, start=1)
    ]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        assert_rows_equal(read_lines(spark, str(tmp_path), "*.csv"), expected)
    assert_rows_equal(
        read_lines(spark, str(tmp_path), "*.csv", folder_part="20240228"), expected[:-1]
    )


def test_scratch_data_is_written_to_configured_checkpoint_dir(spark, tmp_path):
    with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
        with scratch_copy(spark.range(3)) as scratch_df:
            assert scratch_df.count() == 3
        assert not list(tmp_path.iterdir())
        assert all(
            str(tmp_path) in file for file in materialize(spark.range(3)).inputFiles()
        )


def test_shared_folder_must_be_configured_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        get_shared_folder(cluster_session)
