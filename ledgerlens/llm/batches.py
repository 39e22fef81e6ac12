"""Arrow batches of whole texts, in parts that keep a worker's memory small."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def in_parts(batches: Iterable[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in order, at most ``rows`` at a time; an empty batch gives nothing."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def in_parts_by_size(batches: Iterable[pa.RecordBatch], column: str = "text", rows: int = 1000,
                     size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """As ``in_parts``, and a part's texts also stay within ``size`` bytes unless it has one row."""
    for part in in_parts(batches, rows):
        lengths = pc.fill_null(pc.binary_length(part.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, at = np.cumsum(lengths, dtype=np.int64), 0
        while at < part.num_rows:
            before = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, before + size, "right")))
            yield part.slice(at, stop - at)
            at = stop
