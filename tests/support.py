"""Test helpers for building small inputs, locating sample data and comparing results."""

import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.schemas import Schema, to_ddl


def data_dir(name: str) -> str:
    """Return the path of a sample dataset under `TEST_DATA_DIR`."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def utc_timestamp(time_of_day: str, day: int = 28) -> datetime:
    """Build a UTC timestamp in February 2024 from a time of day such as "03:04" or "03:04:05.5"."""
    return datetime.fromisoformat(f"2024-02-{day:02} {time_of_day}+00:00")


def make_df(
    spark: SparkSession, schema: Schema, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    spark_schema = StructType.fromDDL(to_ddl(schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def list_data_files(base_dir: Path | str) -> list[Path]:
    """Recursively list the Spark part files under `base_dir`."""
    return sorted(Path(base_dir).rglob("part-*"))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override Spark session configuration for the duration of a `with` block."""
    original_values = {name: spark.conf.get(name) for name in values}
    conf = spark._jsparkSession.sessionState().conf()
    try:
        for name, value in values.items():
            conf.setConfString(name, value)
        yield
    finally:
        for name, value in original_values.items():
            conf.setConfString(name, value)


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def connect_duckdb(base_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each landed table in `base_dir`."""
    connection = duckdb.connect()
    for path in Path(base_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(
        zip(
            *(
                column.cast(_normalize_type(column.type)).to_pylist()
                for column in table.columns
            ),
            strict=True,
        )
    )


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs have the same rows in any order, within floating-point tolerance."""
    actual_rows, expected_rows = (
        _sort_rows(collect_rows(rows) if isinstance(rows, DataFrame) else rows)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, query: str, base_dir: str) -> int:
    """Assert that `df` matches the DuckDB query's columns, types and rows, and return the row count."""
    actual = df.toArrow()
    expected = connect_duckdb(base_dir).sql(query).to_arrow_table()
    actual_schema, expected_schema = (
        [(field.name, _normalize_type(field.type)) for field in table.schema]
        for table in (actual, expected)
    )
    assert (
        actual_schema == expected_schema
    ), f"got columns {actual_schema}, expected {expected_schema}"
    assert_rows_equal(collect_rows(actual), collect_rows(expected))
    return actual.num_rows


def _normalize_type(data_type: pa.DataType) -> pa.DataType:
    return pa.timestamp("us") if pa.types.is_timestamp(data_type) else data_type


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def to_naive_utc(value: object) -> object:
        is_tz_aware = isinstance(value, datetime) and value.tzinfo
        return value.astimezone(UTC).replace(tzinfo=None) if is_tz_aware else value

    def floats_last_sort_key(row: tuple) -> tuple:
        return ["" if isinstance(v, float) else repr(v) for v in row], [
            v for v in row if isinstance(v, float)
        ]

    return sorted(
        (tuple(map(to_naive_utc, row)) for row in rows), key=floats_last_sort_key
    )


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
