"""Test named queries on small inputs with hand-computed results, independently of the SQL statements."""

import math
from datetime import date

import pytest

from tests.odd_data import write_tables
from tests.support import assert_rows_equal, utc_timestamp
from tickloom.plans.catalog import named_queries
from tickloom.schemas import VISA_APPLICATION_SCHEMA


@pytest.fixture
def query(spark, tmp_path, many_blocks):
    return lambda name, **tables: named_queries()[name](
        spark, write_tables(tmp_path, tables)
    )


def make_tick(
    symbol: str,
    time_str: str,
    price: float,
    volume: float = 1.0,
    offset: int = 0,
    day: int = 28,
) -> tuple:
    return (
        symbol,
        price,
        utc_timestamp(time_str, day),
        volume,
        None,
        None,
        utc_timestamp(time_str, day),
        offset,
    )


def make_bar(
    symbol: str, time_str: str, close: float = 1.0, volume: float = 1.0, day: int = 28
) -> tuple:
    return utc_timestamp(time_str, day), symbol, volume, close, close, close, close


def make_bar_file_lines(symbol: str, *times: str) -> list[tuple]:
    folder = f"{symbol.replace(':', '')}_20240228"
    lines = (f"2024-02-28 {time_str}\t{symbol}\t1\t1\t1\t1\t1" for time_str in times)
    return [
        (folder, "part-0.csv", line_no, line)
        for line_no, line in enumerate(lines, start=1)
    ]


def test_order_flow_forward_fills_trade_side_across_hours(query):
    trades = [
        ("10:00", 5, 1),
        ("10:01", 5, 2),
        ("10:02", 6, 4),
        ("10:03", 1, 0),
        ("11:00", 6, 8),
        ("11:01", 4, 16),
    ]
    result = query(
        "order_flow", ticks=[make_tick("A", *trade) for trade in [*trades, trades[-1]]]
    )
    assert_rows_equal(
        result,
        [
            ("A", utc_timestamp("10:00"), 1, 0, 4.0, 0.0, 3.0),
            ("A", utc_timestamp("11:00"), 1, 2, 8.0, 32.0, 0.0),
        ],
    )


def test_hourly_twap_forward_fills_price_across_hours_without_trades(query):
    ticks = [
        make_tick("A", "10:30", 99),
        make_tick("A", "10:30", 10, 0, offset=1),
        make_tick("A", "10:50", 40),
    ]
    result = query(
        "hourly_twap",
        ticks=[*ticks, make_tick("A", "12:00", -1), make_tick("A", "13:15", 80)],
    )
    assert_rows_equal(
        result,
        [
            ("A", utc_timestamp("10:00"), 1800, 20.0),
            ("A", utc_timestamp("13:00"), 3600, 70.0),
        ],
    )


def test_venue_price_expires_after_five_minutes(query):
    ticks = [
        make_tick("X:I", "10:00:59", 4),
        make_tick("Y:I", "10:04", 5),
        make_tick("Z:I", "10:05", 5),
        make_tick("I", "10:04", 9),
    ]
    assert_rows_equal(
        query("cross_venue_prices", ticks=ticks),
        [
            ("I", utc_timestamp("10:04"), 2, "X", 4.0, "Y", 5.0, 1.25),
            ("I", utc_timestamp("10:05"), 2, "Y", 5.0, "Y", 5.0, 1.0),
        ],
    )


def test_block_trade_impact_windows_span_midnight(query):
    nearby_ticks = [
        make_tick("A", "23:58:29", 99),
        make_tick("A", "23:58:30", 10),
        make_tick("A", "23:59:29", 20, 3),
    ]
    nearby_ticks += [
        make_tick("A", "23:59:30", 77, 500),
        make_tick("A", "00:00:30", 30, day=29),
        make_tick("A", "00:00:31", 99, day=29),
    ]
    result = query(
        "block_trade_impact", ticks=[make_tick("A", "09:00", 1)] * 96 + nearby_ticks
    )
    assert_rows_equal(result, [("A", utc_timestamp("23:59:30"), 1, 500.0, 17.5, 30.0)])


def test_max_drawdown_is_relative_and_breaks_ties_by_earliest_time(query):
    closes = [10, 10, 5, 9, 10, 100, 50]
    bars = [
        make_bar("A", f"10:0{minute}", close) for minute, close in enumerate(closes)
    ]
    result = query(
        "max_drawdown",
        stock_px=[
            *bars,
            make_bar("A", "10:02", 1, volume=0.5),
            make_bar("B", "10:00", 3),
        ],
    )
    zero_drawdown_row = (
        "B",
        utc_timestamp("10:00"),
        3.0,
        utc_timestamp("10:00"),
        3.0,
        0.0,
        None,
    )
    assert_rows_equal(
        result,
        [
            (
                "A",
                utc_timestamp("10:00"),
                10.0,
                utc_timestamp("10:02"),
                5.0,
                0.5,
                utc_timestamp("10:04"),
            ),
            zero_drawdown_row,
        ],
    )


def test_wage_premium_benchmark_excludes_own_company(query):
    def make_application(
        record_id: int, company: str, wage: float, unit: str = "Year", year: int = 2020
    ) -> tuple:
        values = {
            "record_id": record_id,
            "arrived_at": utc_timestamp("10:00"),
            "case_number": str(record_id),
            "company": company,
        }
        values |= {
            "soc_code": "71-2011" + ".00" * (record_id % 2),
            "wage_level": "I",
            "received_date": date(year, 1, 1),
        }
        return tuple(
            map(
                {**values, "wage_range_from": wage, "wage_unit_of_pay": unit}.get,
                VISA_APPLICATION_SCHEMA,
            )
        )

    cases = [
        make_application(1, "A", 120),
        make_application(2, "A", 40, " month"),
        make_application(3, "B", 960),
        make_application(4, "C", 5, year=2021),
    ]
    result = query("company_wage_premium", visa_applications=cases)
    assert_rows_equal(
        result,
        [("A", 2, 2, math.sqrt(1 / 8 * 1 / 2)), ("B", 1, 1, 4.0), ("C", 1, 0, None)],
    )


def test_equal_volume_bars_handle_extreme_volumes(query):
    ticks = [
        make_tick("A", f"10:0{minute}", 1, volume)
        for minute, volume in enumerate([1e-6, 1e21, 1e21, 1.0])
    ]
    assert_rows_equal(
        query("equal_volume_bars", ticks=ticks).select("bar_no", "tick_count"),
        [(0, 2), (24, 1), (49, 1)],
    )


def test_ticker_coverage_counts_distinct_minutes_of_the_run_date(query):
    result = query(
        "ticker_coverage",
        tickers=[("XA",), ("XA",), ("NONE",)],
        ticks=[
            make_tick("X:A", "10:00", 1),
            make_tick("X:A", "10:00:30", 1),
            make_tick("XA", "10:00", 1),
            make_tick("B", "10:00", 1),
        ],
        bar_tsv_lines=make_bar_file_lines("X:A", "10:00", "10:01", "10:01", "10:02"),
        stock_px=[
            make_bar("X:A", "10:00"),
            make_bar("X:A", "10:00"),
            make_bar("X:A", "10:00", day=27),
        ],
    )
    assert_rows_equal(result, [("XA", 2, 3, 1), ("NONE", 0, 0, 0)])


def test_last_only_skips_all_but_last_bar_newer_than_table_high_watermark(query):
    result = query(
        "last_only_losses",
        bar_tsv_lines=make_bar_file_lines("A", "10:04", "10:05", "10:06", "10:07")
        + make_bar_file_lines("B", "10:01", "10:04"),
        stock_px=[make_bar("A", "10:04"), make_bar("B", "10:00")],
    )
    assert_rows_equal(
        result,
        [("A", 3, 2, utc_timestamp("10:05")), ("B", 2, 2, utc_timestamp("10:01"))],
    )


def test_topic_throughput_counts_a_redelivered_record_once(query):
    record = (0, 1, utc_timestamp("10:00"), b"abc")
    ticks = [
        record,
        record,
        record,
        (0, 2, utc_timestamp("10:59:59"), None),
        (0, 3, utc_timestamp("11:00"), b"z"),
    ]
    assert_rows_equal(
        query("topic_throughput", tick_topic=ticks, visa_topic=[record]),
        [
            ("tick_topic", 0, utc_timestamp("10:00"), 2, 2, 3),
            ("tick_topic", 0, utc_timestamp("11:00"), 1, 0, 1),
            ("visa_topic", 0, utc_timestamp("10:00"), 1, 0, 3),
        ],
    )


def test_wage_stream_prints_source_and_window_schemas(query, capsys):
    result = query(
        "wage_window_stream",
        visa_topic=[
            (0, 1, utc_timestamp("10:00"), b'{"jobTitle":"T","wageRangeFrom":5}')
        ],
    )
    assert_rows_equal(result, [("T", utc_timestamp("10:01"), 5.0)])
    _, source_schema, window_schema = capsys.readouterr().out.split("root\n")
    assert source_schema.count("|--") == 24 and "received_date: date" in source_schema
    assert "window_end: timestamp" in window_schema
