"""Running NumPy code over Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchframe.llm.ragged import lengths_to_offsets, run_start_mask

# Working arrays are up to fifty times the size of the text, so these bound a worker's memory.
PORTION_BYTES = 4 << 20
MAX_CHUNK_ROWS = 4096


def whole_text(text: Column | str) -> Column:
    """A text as the operators read it: null is empty, and a broken UTF-8 sequence is U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def iter_chunk_slices(column: pa.Array) -> Iterator[slice]:
    """Cut a string or list column into runs of rows of bounded size. A row is never cut."""
    if pa.types.is_list(column.type):
        sizes = 4 * column.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    else:
        sizes = pc.binary_length(column).fill_null(0).to_numpy()
    numbers = (
        lengths_to_offsets(sizes)[:-1] // PORTION_BYTES
        + np.arange(len(column)) // MAX_CHUNK_ROWS
    )
    cuts = [*np.flatnonzero(run_start_mask(numbers)).tolist(), len(column)]
    return (slice(start, end) for start, end in pairwise(cuts))


def rechunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Recut batches into portions by their ``text`` column."""
    return (
        batch[rows] for batch in batches for rows in iter_chunk_slices(batch["text"])
    )


def make_batch_udf(
    work: Callable[..., pa.Array], return_type: str, filtered_on: bool = False
) -> Callable[..., Column]:
    """Make a column function of ``work``, which gets portions sized by its first argument.

    Spark computes a result twice if it is both filtered on and kept. ``filtered_on`` prevents that.
    """

    def apply(*columns: pa.Array) -> pa.Array:
        parts = [
            work(*(column[rows] for column in columns))
            for rows in iter_chunk_slices(columns[0])
        ]
        return pa.concat_arrays(parts)

    apply.__name__ = work.__name__
    function = F.arrow_udf(apply, return_type)
    return function.asNondeterministic() if filtered_on else function


def make_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """An Arrow struct column with the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, list[slice]]]:
    """Recut batches that are sorted by ``key`` so that no group is split, and name the groups.

    This is much cheaper than a call per group when groups are tiny. They must be of bounded size.
    """
    unfinished = None
    for batch in batches:
        if unfinished is not None:
            batch = pa.concat_batches([unfinished, batch])
        starts = np.flatnonzero(run_start_mask(batch[key].to_numpy())).tolist()
        unfinished = batch[starts[-1] :]
        if len(starts) > 1:
            yield batch[: starts[-1]], [
                slice(start, end) for start, end in pairwise(starts)
            ]
    if unfinished is not None:
        yield unfinished, [slice(0, len(unfinished))]
