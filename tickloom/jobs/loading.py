"""Strategies for loading bars into the serving table.

Each takes bars validated by `parse_bar_lines` or `BarFiles.read` and quarantines the rejected lines.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import utc_date
from tickloom.operators.bars import BAR_PRECEDENCE, deduplicate_bars
from tickloom.operators.rows import filter_accepted, max_row_per_key
from tickloom.operators.serving import (
    compare_for_upsert,
    get_last_bars_after_table_watermark,
    filter_after_symbol_watermark,
    filter_after_table_watermark,
)
from tickloom.schemas import BAR_SCHEMA, LINE_KEY
from tickloom.sinks.quarantine import RejectedLines
from tickloom.sinks.served import BAR_KEY, JdbcServedBars, ServedBars
from tickloom.workspace import cached, materialize

ServedTable = ServedBars | JdbcServedBars


def load_initial(
    checked: DataFrame, served: ServedTable, rejects: RejectedLines
) -> None:
    """Bulk-load all valid lines, including duplicates, only if the table is empty."""
    with _valid_lines(checked, served, rejects) as lines:
        if served.is_empty():
            served.append(lines)


def load_last_only(
    checked: DataFrame, served: ServedTable, rejects: RejectedLines
) -> DataFrame:
    """Append each file's last bar if it is newer than the table-wide watermark, and return the appended lines.

    If the table is empty, all valid lines are loaded. This strategy drops bars between runs; prefer `load_catch_up`.
    """
    with _valid_lines(checked, served, rejects) as lines:
        return _append_new_bars(
            served,
            lines,
            lambda watermarks: get_last_bars_after_table_watermark(lines, watermarks),
        )


def load_latest(
    checked: DataFrame, served: ServedTable, rejects: RejectedLines
) -> DataFrame:
    """Load as in `load_last_only`, but use each symbol's latest bar instead of each file's last line."""
    with _valid_lines(checked, served, rejects) as lines:
        latest_bars = max_row_per_key(lines, ["symbol"], ["ts", *BAR_PRECEDENCE])
        return _append_new_bars(
            served,
            lines,
            lambda watermarks: filter_after_table_watermark(latest_bars, watermarks),
        ).select(*BAR_SCHEMA)


def load_catch_up(
    checked: DataFrame, served: ServedTable, rejects: RejectedLines
) -> DataFrame:
    """Append and return all bars newer than their symbol's watermark (its latest stored minute)."""
    with _valid_lines(checked, served, rejects) as lines:
        bars = deduplicate_bars(lines)
        return _append_new_bars(
            served,
            bars,
            lambda watermarks: filter_after_symbol_watermark(bars, watermarks),
        )


def load_upsert(
    checked: DataFrame,
    served: ServedBars,
    rejects: RejectedLines,
    since: date | None = None,
) -> DataFrame:
    """Insert new bars, update changed ones and remove duplicates, rewriting only the affected dates.

    If `since` is set, earlier dates are ignored in both source and target. Return the result of `compare_for_upsert`.
    """
    with _valid_lines(checked, served, rejects) as lines:
        incoming_bars = lines.filter(utc_date("ts") >= since) if since else lines
        comparison = materialize(
            compare_for_upsert(
                incoming_bars, served.read_since(since) if since else served.read()
            )
        )
    served.upsert(comparison.filter("needs_write"), BAR_KEY)
    return comparison


def upsert_rebuilt_bars(
    checked: DataFrame, served: ServedBars, rejects: RejectedLines
) -> None:
    """Upsert already deduplicated bars by symbol and minute. Only the affected dates are read or written."""
    with _valid_lines(checked, served, rejects) as lines:
        served.upsert(lines, BAR_KEY)


@contextmanager
def _valid_lines(
    checked: DataFrame, served: ServedTable, rejects: RejectedLines
) -> Iterator[DataFrame]:
    served.prepare()
    with cached(checked):
        rejects.keep(checked)
        yield filter_accepted(checked).select(*LINE_KEY, *BAR_SCHEMA)


def _append_new_bars(
    served: ServedTable,
    incoming_bars: DataFrame,
    select_new_bars: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Append the result of `select_new_bars` on the per-symbol watermarks, or all incoming bars if the table is empty."""
    # Stored bars before the earliest incoming date can't filter out any incoming bar, so skip reading them.
    min_date = (
        None
        if served.is_empty()
        else incoming_bars.agg(utc_date(F.min("ts"))).first()[0]
    )
    new_bars = materialize(
        select_new_bars(served.latest_minutes(min_date)) if min_date else incoming_bars
    )
    served.append(new_bars)
    return new_bars
