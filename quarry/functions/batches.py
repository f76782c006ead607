"""Arrow batches in smaller parts, for functions whose results take far more space than their input."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa


def few_at_once(batches: Iterator[pa.Array | tuple[pa.Array, ...]], rows: int = 64) -> Iterator[tuple[pa.Array, ...]]:
    """The same columns, at most ``rows`` rows at a time."""
    for columns in batches:
        columns = columns if isinstance(columns, tuple) else (columns,)
        for first in range(0, len(columns[0]), rows):
            yield tuple(column.slice(first, rows) for column in columns)
