"""Processes Arrow batches in bounded slices, so task memory does not depend on the batch size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col

# Target bytes of text per slice. Texts are never split, so a long one can exceed this.
SLICE_BYTES = 1 << 20

# Per-row overhead, so that a slice of empty texts is also bounded.
_ROW_BYTES = 64

TextWorker = Callable[[list[bytes]], pa.Array]


def slice_bounds(row_bytes: pa.Array) -> Iterable[tuple[int, int]]:
    """Return the ``[start, end)`` row range of each slice of a batch, given its row sizes in bytes."""
    sizes = row_bytes.fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    _, starts = np.unique((sizes.cumsum() - sizes) // SLICE_BYTES, return_index=True)
    return pairwise([*starts.tolist(), len(sizes)])


def text_slices(batches: Iterable[pa.Array]) -> Iterator[list[bytes]]:
    """Yield whole texts from binary arrays, one slice at a time. Nulls become empty bytes."""
    for batch in batches:
        for start, end in slice_bounds(pc.binary_length(batch)):
            yield [text or b"" for text in batch[start:end].to_pylist()]


def map_texts(
    text: Column | str, worker_factory: Callable[[], TextWorker], result_type: str
) -> Column:
    """Apply a worker to each text's UTF-8 bytes in an Arrow UDF. ``worker_factory`` is called once per task."""

    @arrow_udf(result_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(worker_factory(), text_slices(batches))

    return apply((col(text) if isinstance(text, str) else text).cast("binary"))
