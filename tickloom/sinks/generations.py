"""A versioned Parquet dataset that is fully rewritten on each write while readers see a consistent snapshot."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickloom.files import HadoopFileSystem
from tickloom.schemas import Schema, to_ddl

_COMPLETE_MARKER = "_COMPLETE"


class VersionedDirectory:
    """Numbered version directories under `path`. Each write adds one, and readers get the latest complete version.

    Older versions are retained for readers that still use them; expire them with the storage's retention policy.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        partition_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._partition_by = partition_by
        self._files = HadoopFileSystem(spark, path)

    def latest(self) -> str | None:
        """Return the directory of the latest complete version, or None if there isn't one."""
        version_dirs = (
            f"{self._path}/{version}"
            for version in sorted(self._numbers(), reverse=True)
        )
        return next(
            (
                path
                for path in version_dirs
                if self._files.exists(f"{path}/{_COMPLETE_MARKER}")
            ),
            None,
        )

    def read(self) -> DataFrame:
        version_dir = self.latest()
        if version_dir is None:
            raise FileNotFoundError(f"no finished generation in {self._path}")
        return self._spark.read.schema(to_ddl(self._schema)).parquet(version_dir)

    def write(self, df: DataFrame) -> None:
        version_dir = f"{self._path}/{max(self._numbers(), default=0) + 1}"
        df.select(*self._schema).write.partitionBy(*self._partition_by).parquet(
            version_dir
        )
        self._files.touch(f"{version_dir}/{_COMPLETE_MARKER}")

    def _numbers(self) -> list[int]:
        return [int(name) for name in self._files.names(self._path) if name.isdigit()]
