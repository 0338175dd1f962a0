"""Tests that the corpus operators tolerate data skew and executor loss."""

import re
import subprocess
import sys
from functools import partial

import pytest
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    format_string,
    lit,
    timestamp_seconds,
    when,
)

from tests.support import assert_rows_equal, get_final_plan, collect_rows, settings
from tickloom.llm import toxicity
from tickloom.llm.abuse_grammar import ABUSE, build_grammar
from tickloom.llm.corpus import word_count
from tickloom.llm.exact_dedup import mark_exact_copies
from tickloom.llm.mixing import mix_sources
from tickloom.llm.packing import plan_batches
from tickloom.llm.sharding import assign_shards, stored_size
from tickloom.llm.url_filter import apply_url_rules
from tickloom.llm.warc_source import WarcSource

# Make Spark plan thousands of rows as it would terabytes, without forcing skew join optimization.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def docs(spark) -> DataFrame:
    """Return a skewed corpus in which two thirds of the rows share the same text and source."""
    group_id = when(col("id") % 3 == 0, col("id") % 2000).otherwise(-1)
    df = spark.range(60_000, numPartitions=8).select(
        "id", format_string("text %d", group_id), group_id.cast("string")
    )
    return df.toDF("doc_id", "text", "source")


def judge(docs: DataFrame) -> DataFrame:
    url = concat("source", lit(".test"))
    timestamp = timestamp_seconds("doc_id")
    changes_df = docs.select(
        url,
        lit("block"),
        "text",
        timestamp,
        timestamp_seconds(col("doc_id") + col("doc_id") % 2),
    )
    columns = ("pattern", "action", "category", "effective_at", "expires_at")
    return apply_url_rules(
        docs.select(url.alias("url"), timestamp.alias("fetched_at")),
        changes_df.toDF(*columns),
    )


OPERATORS = {
    "sharding": lambda docs: assign_shards(docs, 8, stored_size("text")),
    "mixing": mix_sources,
    "url filter": judge,
    "packing": lambda docs: plan_batches(docs, word_count("text")),
    "exact copies": mark_exact_copies,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_handle_skew_and_are_deterministic_after_shuffle_loss(
    spark, docs, name
):
    with settings(spark, LARGE_SCALE_CONF):
        result_df = OPERATORS[name](docs)
        plan = get_final_plan(result_df)
        baseline_rows = collect_rows(result_df)
        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        assert_rows_equal(result_df, baseline_rows)
    assert not re.search("Cartesian|NestedLoop|Python|Arrow", plan)
    assert "skew=true" in plan or name not in ("mixing", "exact copies")


@pytest.mark.parametrize(
    "task",
    [
        WarcSource,
        partial(toxicity._score_texts, grammar=build_grammar(), lexicon=ABUSE),
    ],
)
def test_tasks_unpickle_without_tickloom_installed(tmp_path, task):
    script = "import pickle, sys; sys.modules['tickloom'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(task),
        cwd=tmp_path,
        check=True,
        timeout=120,
    )
