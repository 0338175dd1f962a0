"""Test load modes against hand-computed results, using Parquet and an in-process JDBC database."""

import pytest

from tests.support import assert_rows_equal, utc_timestamp, list_data_files, make_df
from tickloom.jobs import loading
from tickloom.operators.file_lines import parse_bar_lines
from tickloom.operators.wages import WAGE_KEY
from tickloom.schemas import BAR_SCHEMA, FILE_LINE_SCHEMA, WAGE_WINDOW_SCHEMA
from tickloom.sinks.quarantine import RejectedLines
from tickloom.sinks.served import JdbcServedBars, ServedBars
from tickloom.sinks.wages import jdbc_wage_table


def make_bar(symbol: str, time_str: str, volume: float = 1.0, day: int = 28) -> tuple:
    return utc_timestamp(time_str, day), symbol, volume, 2.0, 3.0, 1.0, 2.5


INCOMING_BARS = [
    make_bar("A", "03:04"),
    make_bar("A", "03:05"),
    make_bar("A", "03:06"),
    make_bar("B", "03:04"),
]


@pytest.fixture
def checked(spark):
    lines = [
        (
            f"{symbol}_20240228",
            "part.csv",
            line_no,
            "\t".join(map(str, [f"{ts:%Y-%m-%d %H:%M}", symbol, *values])),
        )
        for line_no, (ts, symbol, *values) in enumerate(INCOMING_BARS, start=1)
    ]
    # Append a synthetic truncated line to the first file.
    return parse_bar_lines(
        make_df(
            spark,
            FILE_LINE_SCHEMA,
            [*lines, ("A_20240228", "part.csv", 9, "2024-02-28 03:07\tA")],
        )
    )


@pytest.fixture
def rejects(spark, tmp_path):
    return RejectedLines(spark, str(tmp_path / "rejects"))


@pytest.fixture(params=["parquet", "jdbc"])
def served(request, spark, tmp_path):
    if request.param == "jdbc":
        return JdbcServedBars(
            spark, request.getfixturevalue("database_url"), "stock_px"
        )
    return ServedBars(spark, str(tmp_path / "served"))


@pytest.mark.parametrize(
    ("load", "stored", "added"),
    [
        (loading.load_initial, [], INCOMING_BARS),
        (loading.load_initial, INCOMING_BARS[:1], []),
        (loading.load_last_only, [], INCOMING_BARS),
        (loading.load_last_only, INCOMING_BARS[:1], INCOMING_BARS[2:3]),
        (loading.load_last_only, [make_bar("C", "23:59", day=27)], INCOMING_BARS[2:]),
        (loading.load_catch_up, [], INCOMING_BARS),
        (loading.load_catch_up, INCOMING_BARS[:1], INCOMING_BARS[1:]),
        (loading.load_catch_up, [make_bar("A", "00:00", day=29)], INCOMING_BARS[3:]),
    ],
)
def test_load_appends_expected_rows_and_is_idempotent(
    spark, checked, served, rejects, load, stored, added
):
    if stored:
        served.append(make_df(spark, BAR_SCHEMA, stored))
    for _ in range(2):
        load(checked, served, rejects)
        assert_rows_equal(served.read().select(*BAR_SCHEMA), stored + added)
    assert_rows_equal(rejects.read().select("line_no", "reason"), [(9, "field_count")])


def test_upsert_updates_and_deduplicates_without_rewriting_unaffected_partitions(
    spark, tmp_path, checked, rejects
):
    served = ServedBars(spark, str(tmp_path / "served"))
    earlier_bars = [make_bar("A", "10:00", day=26), make_bar("A", "10:00", day=27)]
    served.append(
        make_df(
            spark,
            BAR_SCHEMA,
            [
                *earlier_bars,
                earlier_bars[1],
                make_bar("A", "03:04"),
                make_bar("A", "03:05", volume=9.0),
            ],
        )
    )
    unaffected_files = list_data_files(f"{served.path}/trade_date=2024-02-26")

    outcomes = loading.load_upsert(checked, served, rejects)
    assert_rows_equal(
        outcomes.groupBy("outcome").count(),
        [("inserted", 2), ("updated", 1), ("unchanged", 1), ("kept", 1)],
    )
    assert_rows_equal(served.rows(), earlier_bars + INCOMING_BARS)
    assert list_data_files(f"{served.path}/trade_date=2024-02-26") == unaffected_files

    files_before_rerun = list_data_files(served.path)
    loading.load_upsert(checked, served, rejects)
    assert list_data_files(served.path) == files_before_rerun


def test_served_table_rejects_nulls(spark, served):
    served.prepare()
    with pytest.raises(Exception, match="(?i)null"):
        served.append(make_df(spark, BAR_SCHEMA, [make_bar("A", "03:04", volume=None)]))
    assert served.is_empty()


def test_jdbc_wage_table_appends_closed_windows_without_duplicates(spark, database_url):
    table = jdbc_wage_table(spark, database_url, "wages")
    windows = [
        ("Engineer", utc_timestamp("00:01"), 150.0, 3, 2),
        (None, utc_timestamp("00:01"), None, 1, 0),
        (None, utc_timestamp("00:02"), 5.0, 1, 1),
    ]
    for batch in ([], windows[:2], windows):
        table.append_missing(make_df(spark, WAGE_WINDOW_SCHEMA, batch), WAGE_KEY)
    assert_rows_equal(table.read(), [window[:3] for window in windows])
