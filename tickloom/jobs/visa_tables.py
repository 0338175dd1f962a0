"""Tables derived from typed visa records: current cases, status history and distinct-case sketches."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickloom.functions.times import is_on_day
from tickloom.operators.cases import (
    CASE_STATE_SCHEMA,
    build_daily_case_states,
    merge_case_states,
    build_status_history,
)
from tickloom.operators.hiring import build_daily_case_sketches
from tickloom.schemas import VISA_APPLICATION_SCHEMA
from tickloom.sinks.generations import VersionedDirectory
from tickloom.sinks.layout import partition_by_column, partition_by_day
from tickloom.sinks.table import FolderTable

_STATUS_VERSION_SCHEMA = {
    "case_number": "string",
    "version_no": "int",
    "status": "string",
    "valid_from": "timestamp",
    "valid_to": "timestamp",
    "records": "bigint",
}


class CaseTable:
    """The current state of each visa case. Daily merges are idempotent and can run in any order.

    A day's updates are scattered across all earlier cases, so applying them in place would rewrite the whole table.
    Instead, the table uses merge-on-read: writes store daily case states, and reads combine them into one row per case.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._cases = FolderTable(
            spark,
            f"{path}/cases",
            CASE_STATE_SCHEMA,
            [partition_by_day("arrival_date", "last_seen")],
        )
        self._unnumbered = FolderTable(
            spark,
            f"{path}/unnumbered",
            VISA_APPLICATION_SCHEMA,
            [partition_by_day("arrival_date", "arrived_at")],
        )

    def merge_day(self, applications: DataFrame, day: date) -> None:
        """Merge the records that arrived on `day`, quarantining those without a case number."""
        self.merge_all_days(applications.filter(is_on_day("arrived_at", day)))

    def merge_all_days(self, applications: DataFrame) -> None:
        """Merge every arrival date in `applications`. Dates are independent, so a single pass covers them all."""
        self._unnumbered.replace_partitions(
            applications.filter(col("case_number").isNull())
        )
        self._cases.replace_partitions(build_daily_case_states(applications))

    def read(self) -> DataFrame:
        return merge_case_states(self._cases.rows())

    def unnumbered(self) -> DataFrame:
        """Return the records quarantined for a missing case number."""
        return self._unnumbered.rows()


def write_status_history(applications: DataFrame, path: str) -> VersionedDirectory:
    """Rebuild the status history table in full, since a late record can renumber a case's versions."""
    table = VersionedDirectory(applications.sparkSession, path, _STATUS_VERSION_SCHEMA)
    table.write(build_status_history(applications))
    return table


def store_case_sketches(applications: DataFrame, path: str) -> FolderTable:
    """Write one sketch per company and date, overwriting the date partitions present in `applications`."""
    schema = {
        "company": "string",
        "arrival_date": "date",
        "records": "bigint",
        "sketch": "binary",
    }
    arrival_partition = partition_by_column("arrival_date", "date")
    table = FolderTable(applications.sparkSession, path, schema, [arrival_partition])
    table.replace_partitions(build_daily_case_sketches(applications))
    return table
