"""Tests that scratch tables in the shared folder are cleaned up only once they are no longer needed."""

import pytest

from tests.support import assert_rows_equal, settings
from tickloom.workspace import SHARED_FOLDER_SETTING, materialize, materialize_result


@pytest.fixture
def count_tables(spark, tmp_path):
    with settings(spark, {SHARED_FOLDER_SETTING: str(tmp_path)}):
        yield lambda: len(list(tmp_path.glob("rows-*")))


def test_removes_nested_intermediate_tables_and_keeps_inputs_and_results(
    spark, count_tables
):
    input_df = materialize(spark.range(6))

    def build_result():
        even_df = materialize_result(
            spark, lambda: materialize(input_df.filter("id % 2 = 0"))
        )
        assert count_tables() == 2
        return even_df.filter("id > 0")

    result_df = materialize_result(spark, build_result)
    assert count_tables() == 2
    assert_rows_equal(result_df, [(2,), (4,)])
    assert input_df.count() == 6


def test_failed_job_removes_intermediate_tables_without_affecting_later_tables(
    spark, count_tables
):
    def build_and_fail():
        materialize(spark.range(1))
        raise InterruptedError

    with pytest.raises(InterruptedError):
        materialize_result(spark, build_and_fail)
    assert count_tables() == 0
    post_failure_df = materialize(spark.range(1))
    materialize_result(spark, lambda: post_failure_df)
    assert_rows_equal(post_failure_df, [(0,)])
