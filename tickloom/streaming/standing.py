"""Run a user-supplied SQL statement on the live visa topic and continuously update a result table."""

from pyspark.sql import DataFrame

from tickloom.operators.rows import filter_accepted, filter_rejected
from tickloom.operators.visa_feed import decode_visa_records
from tickloom.schemas import VISA_RECORD_SCHEMA
from tickloom.sinks.generations import VersionedDirectory
from tickloom.sinks.quarantine import RejectedRecords
from tickloom.streaming.runner import QueryGroup, Run

OUTPUT_MODES = ("complete", "append")


class ContinuousSqlQuery:
    """Runs `statement` on `records`, exposed as the temp view `view` with the declared columns and `arrived_at`.

    In `complete` mode, which aggregations require, each batch writes the full result as a new version,
    so it suits results of modest size. In `append` mode, only new rows are written.
    """

    def __init__(
        self,
        records: DataFrame,
        statement: str,
        path: str,
        mode: str = "complete",
        view: str = "live_visas",
    ):
        if mode not in OUTPUT_MODES:
            raise ValueError(f"the mode must be one of {OUTPUT_MODES}, not {mode!r}")
        self._spark = records.sparkSession
        self._path = path
        self._mode = mode
        self._decoded = decode_visa_records(records)
        filter_accepted(self._decoded).select(
            *VISA_RECORD_SCHEMA, "arrived_at"
        ).createOrReplaceTempView(view)
        self._result = self._spark.sql(statement)
        self._versions = VersionedDirectory(
            self._spark, path, dict(self._result.dtypes)
        )

    def start(self, rejects: RejectedRecords, run: Run) -> QueryGroup:
        result_run = run.stage("result")
        if self._mode == "append":
            query = result_run.start(
                self._result.writeStream.format("parquet").option("path", self._path)
            )
        else:
            query = result_run.each_batch(
                self._result,
                lambda batch_df, _: self._versions.write(batch_df),
                self._mode,
            )
        return QueryGroup(
            query,
            run.stage("rejects").each_batch(
                filter_rejected(self._decoded), rejects.keep
            ),
        )

    def read(self) -> DataFrame:
        """Return the current result, which is empty until the first record arrives."""
        if self._mode == "append":
            return self._spark.read.schema(self._result.schema).parquet(self._path)
        if self._versions.latest():
            return self._versions.read()
        return self._spark.createDataFrame([], self._result.schema)
