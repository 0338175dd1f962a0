"""Run a corpus query on a data directory: `python -m tickloom.llm NAME --data DATA [--output DIR]`."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tickloom.llm import queries
from tickloom.session import build_session

_QUERIES = (
    queries.quality_scores,
    queries.rule_verdicts,
    queries.toxicity_scores,
    queries.exact_copies,
    queries.near_copy_groups,
    queries.source_mix,
    queries.length_batches,
    queries.balanced_shards,
    queries.warc_round_trip,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="tickloom.llm", description="Spark jobs that prepare a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.splitlines()[0].replace("%", "%%")
        )
        subparser.add_argument(
            "--data", required=True, help="folder of the corpus tables"
        )
        subparser.add_argument(
            "--output",
            help="new folder for the result, whose start is printed otherwise",
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    result = args.query(
        SparkSession.getActiveSession() or build_session(args.query.__name__), args.data
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
