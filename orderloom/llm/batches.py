"""Apply Python functions to a text column in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

MEGABYTE = 1 << 20


def map_batches(
    column: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_bytes: int = 4 * MEGABYTE,
) -> Column:
    """Apply ``func`` to a string or binary column in batches of about ``max_bytes``. Values are never split."""

    @F.arrow_udf(return_type)
    def apply_in_batches(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(batch) for batch in _iter_batches(values, max_bytes)]
        )

    # The UDF is deterministic, but marking it nondeterministic stops the optimizer from re-evaluating it in filters.
    return apply_in_batches.asNondeterministic()(column)


def _iter_batches(values: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    end_offsets = np.cumsum(
        pc.binary_length(values).fill_null(0).to_numpy(), dtype=np.int64
    )
    bounds = [
        0,
        *(np.flatnonzero(np.diff(end_offsets // max_bytes)) + 1).tolist(),
        len(values),
    ]
    for start, end in zip(bounds, bounds[1:]):
        yield values[start:end]
        # Release Arrow's pooled memory so that NumPy and the executor's other workers can use it.
        pa.default_memory_pool().release_unused()


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values, and their start offsets followed by the final end offset."""
    binary = values.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array over ``data``. This is the inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def concat_ranges(values: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Concatenate the values between consecutive ``bounds``, which are element indices rather than byte offsets."""
    data, offsets = flatten_bytes(values)
    return unflatten_bytes(data, offsets[bounds])
