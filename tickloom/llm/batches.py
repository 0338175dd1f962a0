"""Helpers for returning Python rows to Spark in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa

_MAX_BATCH_ROWS = 10_000
_MAX_BATCH_BYTES = 4 << 20


def batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples, materializing only a few hundred as Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, 256).columns),
                strict=True,
            )


def rows_to_batches(
    rows: Iterable[Sequence], schema: pa.Schema, get_row_size: Callable[[Sequence], int]
) -> Iterator[pa.RecordBatch]:
    """Buffer rows into Arrow batches, flushing whenever the row count or byte size limit is reached."""
    buffer, n_bytes = [], 0
    for row in rows:
        buffer.append(row)
        n_bytes += get_row_size(row)
        if len(buffer) >= _MAX_BATCH_ROWS or n_bytes >= _MAX_BATCH_BYTES:
            yield _build_record_batch(buffer, schema)
            buffer, n_bytes = [], 0
    if buffer:
        yield _build_record_batch(buffer, schema)


def _build_record_batch(rows: list[Sequence], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.record_batch(
        [
            pa.array(column, field.type)
            for column, field in zip(columns, schema, strict=True)
        ],
        schema=schema,
    )
