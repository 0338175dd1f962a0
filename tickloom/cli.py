"""Command-line interface with one subcommand per job. Run with `python -m tickloom` or spark-submit."""

import argparse
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from tickloom.jobs import loading
from tickloom.jobs.archive import compact_archive, migrate_csv_archive
from tickloom.jobs.bars import run_csv_pipeline, run_daily_pipeline, write_daily_bars
from tickloom.jobs.end_to_end import run_batch_path, run_speed_path
from tickloom.jobs.visa_tables import CaseTable
from tickloom.jobs.word_count import count_words_in_files
from tickloom.operators.file_lines import parse_bar_lines
from tickloom.operators.monitoring import dump_records
from tickloom.plans.catalog import named_queries
from tickloom.session import build_session
from tickloom.sinks.bar_files import BarFiles
from tickloom.sinks.quarantine import EmptyResponses, RejectedLines, RejectedRecords
from tickloom.sinks.served import JdbcServedBars, ServedBars
from tickloom.sinks.tick_archive import FORMATS, TickArchive
from tickloom.sinks.wages import jdbc_wage_table, wage_table
from tickloom.sources.lines import read_lines
from tickloom.sources.tables import read_table, stream_table
from tickloom.sources.topics import START_POSITIONS, FolderTopic, KafkaTopic, Topic
from tickloom.streaming import consumers, feeds, market, wages, watches
from tickloom.streaming.runner import Run
from tickloom.streaming.standing import OUTPUT_MODES, ContinuousSqlQuery

Arguments = argparse.Namespace

_KAFKA, _JDBC = "kafka://", "jdbc:"

_APPEND_LOADERS = {
    "catch-up": loading.load_catch_up,
    "last-only": loading.load_last_only,
    "initial": loading.load_initial,
}

_VIEWS = {
    "bars": (market.LiveBars, ["tick_topic"]),
    "distinct-trades": (market.DistinctTrades, ["tick_topic"]),
    "quotes": (market.QuoteBoard, ["ticks"]),
    "vwap": (market.SlidingVwap, ["ticks"]),
    "bursts": (market.TradingSessionWindows, ["ticks"]),
    "filings": (market.FilingsWithTrades, ["visa_applications", "ticks"]),
    "late-ticks": (watches.LateTickRouter, ["ticks"]),
    "alerts": (watches.PriceMoveAlerts, ["stock_px"]),
}

_OPTIONS = {
    "name": {
        "choices": list(named_queries()),
        "metavar": "NAME",
        "help": "a name from the list command",
    },
    "view": {"choices": list(_VIEWS)},
    "--data": {"required": True, "help": "folder of the landed tables"},
    "--input": {"required": True, "help": "folder of the input files"},
    "--root": {"required": True, "help": "folder for the job's tables and state"},
    "--output": {"help": "new folder for the result, which is printed otherwise"},
    "--broker": {
        "required": True,
        "help": f"{_KAFKA}HOST:PORT, or a folder that stands in for Kafka",
    },
    "--topic": {"required": True, "help": "name of the topic"},
    "--start": {
        "choices": START_POSITIONS,
        "default": "earliest",
        "help": "where to begin without a checkpoint",
    },
    "--checkpoint": {
        "required": True,
        "help": "folder in which the stream saves its position",
    },
    "--every": {
        "help": "keep running at this interval, such as '30 seconds'; else stop once caught up"
    },
    "--batch-bytes": {"type": int, "help": "most bytes of files in one micro-batch"},
    "--batch-records": {"type": int, "help": "most Kafka records in one micro-batch"},
    "--statement": {"required": True, "help": "SQL over the table live_visas"},
    "--keep": {
        "choices": OUTPUT_MODES,
        "default": "complete",
        "help": "store each whole result, or append new rows",
    },
    "--symbols": {"nargs": "+", "default": (), "help": "publish these symbols only"},
    "--archive": {"required": True, "help": "folder of the tick archive"},
    "--format": {
        "choices": list(FORMATS),
        "default": "csv",
        "help": "format of the tick archive",
    },
    "--results": {"required": True, "help": "folder of the bar files"},
    "--rejects": {"required": True, "help": "folder for input that is set aside"},
    "--target": {
        "required": True,
        "help": f"folder of the served table, or a {_JDBC} URL",
    },
    "--table": {"help": "name of the table at a JDBC target"},
    "--delay": {
        "type": int,
        "default": 1,
        "help": "minutes that a window for a JDBC target waits for late records",
    },
    "--tickers": {
        "required": True,
        "nargs": "+",
        "help": "symbols without their colons",
    },
    "--date": {
        "type": date.fromisoformat,
        "help": "run date; by default the current UTC day",
    },
    "--mode": {
        "choices": [*_APPEND_LOADERS, "upsert"],
        "default": "catch-up",
        "help": "which bars are loaded",
    },
}


def list_queries(_: Arguments) -> None:
    """List the named queries."""
    for name, query in named_queries().items():
        print(f"{name:30} {query.__doc__}")


def run_query(args: Arguments) -> None:
    """Run a named query over the landed tables."""
    result_df = named_queries()[args.name](_get_session(args), args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.printSchema()
        result_df.show(truncate=False)


def publish_ticks(args: Arguments) -> None:
    """Flatten the landed trade frames and publish them to the tick topic."""
    frames_df = _stream_landed_table(args, "trade_frames")
    feeds.publish_ticks(
        frames_df, _open_topic(args), _build_run_config(args), args.symbols
    ).awaitTermination()


def archive_ticks(args: Arguments) -> None:
    """Consume the tick topic into the archive."""
    rejects = RejectedRecords(_get_session(args), args.rejects)
    feeds.archive_ticks(
        _stream_topic_records(args),
        _open_archive(args),
        rejects,
        _build_run_config(args),
    ).awaitTermination()


def run_day(args: Arguments) -> None:
    """Build a day's bars from the archive, write them, and load the new ones."""
    spark = _get_session(args)
    bar_files = BarFiles(spark, args.results)
    rejects = RejectedLines(spark, args.rejects)
    appended_df = run_daily_pipeline(
        _open_archive(args).read(args.date),
        _build_tickers_df(args),
        args.date,
        bar_files,
        _open_served_table(args),
        rejects,
    )
    print(f"appended {appended_df.count()} bars")


def csv_to_bars(args: Arguments) -> None:
    """Build a day's bar files from legacy CSV files named KEY_yyyyMMdd.csv."""
    write_daily_bars(
        _read_tick_lines(args),
        _build_tickers_df(args),
        args.date,
        BarFiles(_get_session(args), args.results),
    )


def run_csv_day(args: Arguments) -> None:
    """Build a day's bar files from legacy CSV files, and load each symbol's latest bar if newer than those stored."""
    spark = _get_session(args)
    bar_files = BarFiles(spark, args.results)
    rejects = RejectedLines(spark, args.rejects)
    appended_df = run_csv_pipeline(
        _read_tick_lines(args),
        _build_tickers_df(args),
        args.date,
        bar_files,
        _open_served_table(args),
        rejects,
    )
    print(f"appended {appended_df.count()} bars")


def load_bars(args: Arguments) -> None:
    """Load bar files from folders whose path contains the run date."""
    if args.mode == "upsert" and args.target.startswith(_JDBC):
        raise SystemExit("a JDBC target can only be appended to")
    lines_df = read_lines(
        _get_session(args), args.results, "*.csv", folder_part=f"{args.date:%Y%m%d}"
    )
    loader = (
        partial(loading.load_upsert, since=args.date)
        if args.mode == "upsert"
        else _APPEND_LOADERS[args.mode]
    )
    loader(
        parse_bar_lines(lines_df),
        _open_served_table(args),
        RejectedLines(_get_session(args), args.rejects),
    )


def migrate(args: Arguments) -> None:
    """Migrate legacy unquoted CSV tick files to a typed Parquet table."""
    spark = _get_session(args)
    migrate_csv_archive(
        read_lines(spark, args.input, "*.csv"),
        args.root,
        RejectedLines(spark, args.rejects),
    )


def compact(args: Arguments) -> None:
    """Deduplicate the tick archive and write it as a new version in Parquet."""
    print(compact_archive(_open_archive(args).read(), args.root).latest())


def publish_visas(args: Arguments) -> None:
    """Flatten the landed visa responses and publish them to the visa topic."""
    responses_df = _stream_landed_table(args, "visa_responses")
    empty_responses = EmptyResponses(_get_session(args), args.rejects)
    feeds.publish_visa_records(
        responses_df, _open_topic(args), empty_responses, _build_run_config(args)
    ).awaitTermination()


def average_wages(args: Arguments) -> None:
    """Average wages from the visa topic. Folder targets update every batch; JDBC targets receive closed windows."""
    spark = _get_session(args)
    rejects = RejectedRecords(spark, args.rejects)
    if args.target.startswith(_JDBC):
        table = jdbc_wage_table(spark, args.target, args.table or "wage_windows")
        query = wages.export_closed_windows(
            _stream_topic_records(args),
            table,
            rejects,
            _build_run_config(args),
            args.delay,
        )
    else:
        query = wages.stream_average_wages(
            _stream_topic_records(args),
            wage_table(spark, args.target),
            rejects,
            _build_run_config(args),
        )
    query.awaitTermination()


def keep_statement(args: Arguments) -> None:
    """Run a continuous SQL query over the visa topic and store its result."""
    continuous_query = ContinuousSqlQuery(
        _stream_topic_records(args), args.statement, args.root, args.keep
    )
    continuous_query.start(
        RejectedRecords(_get_session(args), args.rejects), _build_run_config(args)
    ).awaitTermination()


def keep_view(args: Arguments) -> None:
    """Incrementally update a live view as files are added to the landed tables."""
    spark, (view_type, tables) = _get_session(args), _VIEWS[args.view]
    inputs = [_stream_landed_table(args, table) for table in tables]
    if view_type is market.LiveBars:
        inputs.append(RejectedRecords(spark, f"{args.root}/rejects"))
    run = Run(f"{args.root}/checkpoint", args.every)
    view_type(spark, f"{args.root}/view").start(*inputs, run).awaitTermination()


def merge_cases(args: Arguments) -> None:
    """Merge one day's visa records into the table of current cases."""
    spark = _get_session(args)
    CaseTable(spark, args.root).merge_day(
        read_table(spark, args.data, "visa_applications"), args.date
    )


def dump_topic(args: Arguments) -> None:
    """Write or print a topic's records with their metadata."""
    records_df = dump_records(_open_topic(args).read())
    if args.output:
        records_df.write.parquet(args.output)
        return
    for record in records_df.toLocalIterator():
        print(*record, sep="\t")


def follow_topic(args: Arguments) -> None:
    """Tail a topic, writing or printing one line per record."""
    consumers.tail_topic(
        _stream_topic_records(args), _build_run_config(args), args.output
    ).awaitTermination()


def batch_path(args: Arguments) -> None:
    """Run the batch path end to end, from new trade frames to the served bars."""
    run_batch_path(_stream_landed_table(args, "trade_frames"), args.root)


def speed_path(args: Arguments) -> None:
    """Run the speed path end to end, from new visa responses to the wage table."""
    run_speed_path(_stream_landed_table(args, "visa_responses"), args.root)


def word_count(args: Arguments) -> None:
    """Count the words in text files."""
    count_words_in_files(_get_session(args), args.input, args.output)


_STREAM_OPTIONS = "--broker --topic --checkpoint --every --batch-bytes --batch-records"
_COMMANDS: dict[str, tuple[Callable[[Arguments], None], str]] = {
    "list": (list_queries, ""),
    "query": (run_query, "name --data --output"),
    "publish-ticks": (publish_ticks, f"--data {_STREAM_OPTIONS} --symbols"),
    "archive-ticks": (
        archive_ticks,
        f"{_STREAM_OPTIONS} --start --archive --format --rejects",
    ),
    "daily-run": (
        run_day,
        "--archive --format --tickers --date --results --target --table --rejects",
    ),
    "csv-to-bars": (csv_to_bars, "--input --tickers --date --results"),
    "csv-run": (
        run_csv_day,
        "--input --tickers --date --results --target --table --rejects",
    ),
    "load-bars": (load_bars, "--results --date --mode --target --table --rejects"),
    "migrate": (migrate, "--input --root --rejects"),
    "compact": (compact, "--archive --format --root"),
    "publish-visas": (publish_visas, f"--data {_STREAM_OPTIONS} --rejects"),
    "average-wages": (
        average_wages,
        f"{_STREAM_OPTIONS} --start --target --table --delay --rejects",
    ),
    "live-sql": (
        keep_statement,
        f"{_STREAM_OPTIONS} --start --statement --keep --root --rejects",
    ),
    "live": (keep_view, "view --data --root --every --batch-bytes"),
    "merge-cases": (merge_cases, "--data --date --root"),
    "dump-topic": (dump_topic, "--broker --topic --output"),
    "follow-topic": (follow_topic, f"{_STREAM_OPTIONS} --start --output"),
    "batch-path": (batch_path, "--data --root --batch-bytes"),
    "speed-path": (speed_path, "--data --root --batch-bytes"),
    "word-count": (word_count, "--input --output"),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tickloom", description="Spark jobs for market and visa data."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.set_defaults(
            handler=handler,
            date=datetime.now(UTC).date(),
            batch_bytes=None,
            batch_records=None,
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    args.handler(args)


def _get_session(args: Arguments) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(f"tickloom {args.command}")


def _build_run_config(args: Arguments) -> Run:
    return Run(args.checkpoint, args.every)


def _open_topic(args: Arguments) -> Topic:
    if args.broker.startswith(_KAFKA):
        kafka_options = (
            {"maxOffsetsPerTrigger": str(args.batch_records)}
            if args.batch_records
            else {}
        )
        return KafkaTopic(
            _get_session(args),
            args.broker.removeprefix(_KAFKA),
            args.topic,
            **kafka_options,
        )
    return FolderTopic(_get_session(args), args.broker, args.topic, args.batch_bytes)


def _stream_landed_table(args: Arguments, table: str) -> DataFrame:
    return stream_table(_get_session(args), args.data, table, args.batch_bytes)


def _read_tick_lines(args: Arguments) -> DataFrame:
    return read_lines(_get_session(args), args.input, f"*_{args.date:%Y%m%d}.csv")


def _stream_topic_records(args: Arguments) -> DataFrame:
    return _open_topic(args).stream(args.checkpoint, args.start)


def _open_archive(args: Arguments) -> TickArchive:
    return TickArchive(_get_session(args), args.archive, args.format, item_numbers=True)


def _build_tickers_df(args: Arguments) -> DataFrame:
    return (
        _get_session(args)
        .range(1)
        .select(explode(lit(args.tickers)).alias("symbol_key"))
    )


def _open_served_table(args: Arguments) -> loading.ServedTable:
    if args.target.startswith(_JDBC):
        return JdbcServedBars(_get_session(args), args.target, args.table or "stock_px")
    return ServedBars(_get_session(args), args.target)
