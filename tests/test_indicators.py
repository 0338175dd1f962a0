"""Test recursive indicators, alerts and the market factor against brute-force reference implementations."""

import random
from datetime import timedelta

import numpy as np
import pytest

from tests import brute_force
from tests.support import (
    assert_rows_equal,
    utc_timestamp,
    data_dir,
    make_df,
    collect_rows,
)
from tickloom.operators import indicators
from tickloom.plans.indicators import ema_macd, market_factor_loadings, rsi_and_atr
from tickloom.plans.live import price_move_alerts_stream
from tickloom.schemas import BAR_SCHEMA


@pytest.fixture(params=["sample", "odd"])
def folder(request, odd_dir) -> str:
    return odd_dir if request.param == "odd" else data_dir("sf0.01")


def make_bars_from_closes(closes_by_symbol: dict[str, list[float]]) -> list[tuple]:
    return [
        (
            utc_timestamp("23:00", 1) + timedelta(minutes=minute),
            symbol,
            1.0,
            close,
            close,
            close,
            close,
        )
        for symbol, series in closes_by_symbol.items()
        for minute, close in enumerate(series)
    ]


def random_walk(seed: int, length: int) -> list[float]:
    rng = random.Random(seed)
    return (
        100 * np.exp(np.cumsum([rng.gauss(0, 0.001) for _ in range(length)]))
    ).tolist()


def assert_macd(result, expected):
    """Compare MACD values with a price-relative tolerance, since the differences inherit the prices' rounding error."""
    actual_values, expected_values = (
        np.array([row[2:] for row in sorted(rows)])
        for rows in (collect_rows(result), expected)
    )
    assert actual_values.shape == expected_values.shape
    assert (
        np.abs(actual_values - expected_values) <= 1e-13 * expected_values[:, :1]
    ).all()


def assert_factor(result, expected):
    actual = sorted(collect_rows(result))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert (
        np.linalg.norm(
            [
                actual_row[2] - expected_row[2]
                for actual_row, expected_row in zip(actual, expected, strict=True)
            ]
        )
        < 1e-3
    )
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=1e-9
    )


def test_macd(spark, folder):
    assert_macd(
        ema_macd(spark, folder),
        brute_force.compute_macd(brute_force.read_served_bars(folder)),
    )


def test_rsi_and_atr(spark, folder):
    assert_rows_equal(
        rsi_and_atr(spark, folder),
        brute_force.compute_rsi_and_atr(brute_force.read_served_bars(folder)),
    )


def test_alerts(spark, folder):
    assert_rows_equal(
        price_move_alerts_stream(spark, folder),
        brute_force.compute_alerts(brute_force.read_served_bars(folder)),
    )


def test_market_factor(spark, folder):
    assert_factor(
        market_factor_loadings(spark, folder),
        brute_force.compute_market_factor(brute_force.read_served_bars(folder)),
    )


@pytest.mark.parametrize("spans", [(12, 26, 9), (2, 500, 3)])
def test_macd_over_full_days(spark, spans):
    bars = make_bars_from_closes({"A": random_walk(1, 5000)})
    assert_macd(
        indicators.macd(make_df(spark, BAR_SCHEMA, bars), *spans),
        brute_force.compute_macd(bars, spans),
    )


def test_rsi_retains_state_across_days_of_flat_prices(spark):
    closes = random_walk(2, 30)
    bars = make_bars_from_closes({"A": closes + [closes[-1]] * 6000})
    assert_rows_equal(
        indicators.rsi_and_atr(make_df(spark, BAR_SCHEMA, bars)),
        brute_force.compute_rsi_and_atr(bars),
    )


def test_market_factor_converges_on_pure_noise(spark):
    bars = make_bars_from_closes(
        {f"S{seed:02}": random_walk(seed, 200) for seed in range(60)}
    )
    assert_factor(
        indicators.market_factor(make_df(spark, BAR_SCHEMA, bars)),
        brute_force.compute_market_factor(bars),
    )


def test_market_factor_when_only_one_symbol_has_nonzero_returns(spark):
    bars = make_df(
        spark,
        BAR_SCHEMA,
        make_bars_from_closes({"A": [1.0, 2.0], "B": [3.0, 3.0], "C": [1.0]}),
    )
    assert_rows_equal(
        indicators.market_factor(bars), [("A", 1, 1.0, 1.0), ("B", 1, 0.0, 1.0)]
    )


def test_market_factor_with_tied_leading_eigenvalues(spark):
    bars = make_bars_from_closes(
        {
            "A": [1.0, 2.0, 2.0, 2.0],
            "B": [1.0, 1.0, 2.0, 2.0],
            "C": [1.0, 1.0, 1.0, 1.1],
        }
    )
    a, b, c = (
        row[2]
        for row in sorted(
            collect_rows(indicators.market_factor(make_df(spark, BAR_SCHEMA, bars)))
        )
    )
    assert (a * a + b * b, c) == pytest.approx((1, 0), abs=1e-6) and a + b >= 0


def test_market_factor_is_null_for_constant_prices(spark):
    assert_rows_equal(
        indicators.market_factor(
            make_df(spark, BAR_SCHEMA, make_bars_from_closes({"A": [3.0] * 3}))
        ),
        [("A", 2, None, None)],
    )
