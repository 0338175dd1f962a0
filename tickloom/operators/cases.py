"""Derive the current state and status history of visa cases from repeatedly polled records."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    lag,
    lit,
    sequence,
    struct,
    when,
)

from tickloom.functions.text import normalize_code
from tickloom.functions.times import utc_date
from tickloom.operators.ordered import (
    BLOCK_COLUMN,
    assign_balanced_blocks,
    with_running_aggregates,
    with_previous,
)
from tickloom.operators.rows import max_row_per_key, min_row_per_key
from tickloom.workspace import materialize

POLL_ORDER = ("arrived_at", "record_id")

_CURRENT_FIELDS = {
    "company": "string",
    "case_status": "string",
    "job_title": "string",
    "wage_range_from": "double",
}

CASE_STATE_SCHEMA = {
    "case_number": "string",
    "record_id": "bigint",
    **_CURRENT_FIELDS,
    "first_seen": "timestamp",
    "last_seen": "timestamp",
    "records": "bigint",
}


def get_latest_records(applications: DataFrame, *columns: str) -> DataFrame:
    """Return the latest record for each case number, with the given columns."""
    return max_row_per_key(
        _drop_null_case_numbers(applications), ["case_number"], [*POLL_ORDER, *columns]
    )


def get_first_records(applications: DataFrame, *columns: str) -> DataFrame:
    """Return the first record for each case number, with the given columns."""
    return min_row_per_key(
        _drop_null_case_numbers(applications), ["case_number"], [*POLL_ORDER, *columns]
    )


def build_daily_case_states(applications: DataFrame) -> DataFrame:
    """Aggregate records into one `CASE_STATE_SCHEMA` row per case and arrival date."""
    records = (
        _drop_null_case_numbers(applications)
        .select("case_number", *POLL_ORDER, *_CURRENT_FIELDS)
        .distinct()
    )
    initial_state = {
        "first_seen": col("arrived_at"),
        "last_seen": col("arrived_at"),
        "records": lit(1),
    }
    return merge_case_states(records.withColumns(initial_state), utc_date("arrived_at"))


def merge_case_states(states: DataFrame, *extra_keys: Column) -> DataFrame:
    """Merge states built from disjoint records by case number and `extra_keys`, regardless of input order."""
    return (
        states.groupBy("case_number", *extra_keys)
        .agg(
            F.max(struct("last_seen", "record_id", *_CURRENT_FIELDS)).alias("latest"),
            F.min("first_seen").alias("first_seen"),
            F.sum("records").alias("records"),
        )
        .select("*", "latest.*")
        .select(*CASE_STATE_SCHEMA)
    )


def build_status_history(
    applications: DataFrame, skew_threshold: int = 10_000
) -> DataFrame:
    """Build an SCD Type 2 history with one numbered version per run of a case's records with the same status.

    Nearly all cases have only a few records and use a single window. Skewed cases, with at least
    `skew_threshold` records, are processed in blocks with the same result.
    """
    records = (
        _drop_null_case_numbers(applications)
        .filter(col("case_status").isNotNull())
        .select(
            "case_number", *POLL_ORDER, normalize_code("case_status").alias("status")
        )
    )
    hot_keys = materialize(
        records.groupBy("case_number").count().filter(col("count") >= skew_threshold)
    )
    if hot_keys.isEmpty():
        return _versions(_assign_versions(records))
    unskewed = _versions(
        _assign_versions(records.join(hot_keys, "case_number", "left_anti"))
    )
    return unskewed.unionByName(
        _versions(
            _assign_versions_in_blocks(
                records.join(hot_keys, "case_number", "left_semi")
            )
        )
    )


def _drop_null_case_numbers(applications: DataFrame) -> DataFrame:
    return applications.filter(col("case_number").isNotNull())


def _status_change_flag(previous_status: Column) -> Column:
    return (~col("status").eqNullSafe(previous_status)).cast("int")


def _assign_versions(records: DataFrame) -> DataFrame:
    case_window = Window.partitionBy("case_number").orderBy(*POLL_ORDER)
    return (
        records.repartition("case_number")
        .distinct()
        .withColumn("starts", _status_change_flag(lag("status").over(case_window)))
        .withColumn("version_no", F.sum("starts").over(case_window))
    )


def _assign_versions_in_blocks(records: DataFrame) -> DataFrame:
    keys, block = ["case_number"], col(BLOCK_COLUMN)
    with_blocks = materialize(
        assign_balanced_blocks(records.distinct(), keys, POLL_ORDER)
    )
    flagged = with_previous(with_blocks, keys, block, POLL_ORDER, "status")
    flagged = flagged.withColumn("starts", _status_change_flag(col("previous_status")))
    running_counts = with_running_aggregates(
        flagged, keys, block, POLL_ORDER, F.sum, starts=col("starts")
    )
    return running_counts.withColumn(
        "version_no", coalesce("starts_before", lit(0)) + col("starts")
    )


def _versions(versioned_records: DataFrame) -> DataFrame:
    """Aggregate records by version. A version's first record is copied to the previous one to set its `valid_to`."""
    is_original = col("back") == 0
    return (
        versioned_records.withColumn("back", explode(sequence(lit(0), "starts")))
        .groupBy(
            "case_number",
            (col("version_no") - col("back")).cast("int").alias("version_no"),
        )
        .agg(
            F.min(when(is_original, col("status"))).alias("status"),
            F.min(when(is_original, col("arrived_at"))).alias("valid_from"),
            F.min(when(~is_original, col("arrived_at"))).alias("valid_to"),
            count_if(is_original).alias("records"),
        )
        .filter(col("records") > 0)
    )
