"""Terms of whole texts as Arrow columns: lower-cased, split and numbered by Arrow's own kernels."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """First row and rows of blocks of up to ``limit`` bytes of text (1 MB), or of a single longer text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False))
    row = 0
    while row < len(column):
        before = int(ends[row - 1]) if row else 0
        stop = max(row + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield row, column.slice(row, stop - row)
        row = stop


def split_terms(texts: pa.Array, breaks: str) -> tuple[pa.Array, np.ndarray]:
    """All terms of the texts in order, and the row of each.

    Only A-Z are lower-cased.  ``breaks`` is a pattern of what lies between terms.
    A null text has no terms.
    """
    parts = pc.split_pattern_regex(pc.ascii_lower(texts), breaks)
    terms, row = pc.list_flatten(parts), pc.list_parent_indices(parts)
    some = pc.greater(pc.binary_length(terms), 0)  # a break at either end leaves an empty part
    return terms.filter(some), row.filter(some).to_numpy().astype(np.int64)
