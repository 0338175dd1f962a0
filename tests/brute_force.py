"""Row-by-row reference implementations of the recursive calculations that can't be expressed in SQL."""

import math
from collections import defaultdict
from datetime import timedelta

import numpy as np

from tests.support import connect_duckdb, collect_rows


def read_served_bars(sf_dir: str) -> list[tuple]:
    return collect_rows(
        connect_duckdb(sf_dir).sql("SELECT * FROM stock_px").to_arrow_table()
    )


def _group_bars_by_symbol(bars: list[tuple]) -> dict[str, list[tuple]]:
    """Return time-ordered (ts, close, high, low) tuples per symbol, deduplicated to one bar per minute."""
    deduped_bars = {}
    for ts, symbol, volume, open_price, high, low, close in bars:
        deduped_bars[symbol, ts] = max(
            deduped_bars.get((symbol, ts), ()), (volume, close, open_price, high, low)
        )
    series = defaultdict(list)
    for (symbol, ts), (_, close, _, high, low) in sorted(deduped_bars.items()):
        series[symbol].append((ts, close, high, low))
    return series


def get_valid_close_series(bars: list[tuple]) -> dict[str, list[tuple]]:
    return _group_bars_by_symbol([bar for bar in bars if bar[6] > 0])


def get_valid_range_series(bars: list[tuple]) -> dict[str, list[tuple]]:
    return _group_bars_by_symbol([bar for bar in bars if 0 < bar[5] <= bar[4]])


def compute_macd(
    bars: list[tuple], spans: tuple[int, int, int] = (12, 26, 9)
) -> list[tuple]:
    rows = []
    for symbol, series in get_valid_close_series(bars).items():
        fast = series[0][1]
        slow = series[0][1]
        signal = 0.0
        for ts, close, _, _ in series:
            fast += 2 / (spans[0] + 1) * (close - fast)
            slow += 2 / (spans[1] + 1) * (close - slow)
            signal += 2 / (spans[2] + 1) * (fast - slow - signal)
            rows.append((symbol, ts, fast, slow, fast - slow, signal))
    return rows


def compute_rsi_and_atr(bars: list[tuple]) -> list[tuple]:
    rows = []
    for symbol, series in get_valid_range_series(bars).items():
        smoothed = np.zeros(3)
        for i, (ts, close, high, low) in enumerate(series):
            if i:
                prev_close = series[i - 1][1]
                true_range = max(high, prev_close) - min(low, prev_close)
                values = np.array(
                    [max(close - prev_close, 0), max(prev_close - close, 0), true_range]
                )
                smoothed = (
                    smoothed + values / 14 if i <= 14 else (13 * smoothed + values) / 14
                )
            gain, loss, atr = smoothed.tolist()
            rsi = 100 * gain / (gain + loss) if gain + loss else 50.0
            rows.append((symbol, ts, rsi, atr) if i >= 14 else (symbol, ts, None, None))
    return rows


def compute_alerts(bars: list[tuple]) -> list[tuple]:
    rows = []
    for symbol, series in get_valid_close_series(bars).items():
        anchor, count = series[0][1], 0
        for ts, close, _, _ in series[1:]:
            direction = (
                "up"
                if close >= anchor * 1.005
                else "down" if close <= anchor * 0.995 else None
            )
            if direction:
                count += 1
                rows.append((symbol, ts, count, direction, anchor, close))
                anchor = close
    return rows


def compute_market_factor(bars: list[tuple]) -> list[tuple]:
    """Return (symbol, return count, loading, explained variance ratio) sorted by symbol, using a dense SVD."""
    returns = defaultdict(dict)
    for symbol, series in get_valid_close_series(bars).items():
        for prev_bar, bar in zip(series, series[1:], strict=False):
            if bar[0] - prev_bar[0] == timedelta(minutes=1):
                returns[symbol][bar[0]] = math.log(bar[1] / prev_bar[1])
    minutes = sorted(
        {ts for symbol_returns in returns.values() for ts in symbol_returns}
    )
    matrix = np.array(
        [
            [symbol_returns.get(ts, 0.0) for ts in minutes]
            for symbol_returns in returns.values()
        ]
    )
    vectors, singular_values, _ = np.linalg.svd(matrix, full_matrices=False)
    loadings = vectors[:, 0] * (1 if vectors[:, 0].sum() >= 0 else -1)
    variance_ratio = singular_values[0] ** 2 / (matrix**2).sum()
    return [
        (symbol, len(returns[symbol]), loading, variance_ratio)
        for symbol, loading in zip(returns, loadings, strict=True)
    ]
