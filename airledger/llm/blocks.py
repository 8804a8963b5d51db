"""Running numpy code over a DataFrame in Arrow blocks of a bounded size."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airledger.llm.arrays import lengths_to_offsets, run_start_mask

BLOCK_BYTES = 256 * 1024
_MIN_ROW_BYTES = 512
# Spark's default batch of 64 MB is held several times over, and all outside the executor's heap.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"

# What a task returns for a block: columns by name, or rows as tuples.
Output = Mapping[str, object] | Sequence[tuple]


def map_partitions(
    rows: DataFrame,
    task: Callable[[Iterator[pa.RecordBatch]], Iterable[Output]],
    schema: str,
) -> DataFrame:
    """``mapInArrow`` for a task that yields plain columns or rows of the given DDL schema.

    Unless the session has chosen a size for Arrow batches, this sets a small one.
    """
    settings = rows.sparkSession.conf
    if settings.get(_BATCH_SETTING, None) is None:
        settings.set(_BATCH_SETTING, _BATCH_BYTES)
    layout = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for output in task(batch for batch in batches if batch.num_rows):
            if output:
                by_name = isinstance(output, Mapping)
                columns = (
                    [output[name] for name in layout.names] if by_name else zip(*output)
                )
                arrays = [
                    pa.array(values, kind)
                    for values, kind in zip(columns, layout.types)
                ]
                yield pa.record_batch(arrays, schema=layout)
        # Workers are reused, and would each keep the peak memory of their largest task.
        pa.default_memory_pool().release_unused()

    run.__name__ = _get_function_name(task)
    return rows.mapInArrow(run, schema)


def map_blocks(
    rows: DataFrame,
    compute: Callable[[pa.RecordBatch], Output],
    schema: str,
    sized_by: str = "text",
) -> DataFrame:
    """Apply ``compute`` to blocks of rows that hold about ``BLOCK_BYTES`` of one column."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[Output]:
        return map(compute, iter_blocks(batches, sized_by))

    task.__name__ = _get_function_name(compute)
    return map_partitions(rows, task, schema)


def iter_blocks(
    batches: Iterable[pa.RecordBatch],
    sized_by: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Slices of at most ``block_bytes``, except where one row alone is larger."""
    for batch in batches:
        sizes = pc.binary_length(batch[sized_by]).fill_null(0).to_numpy()
        bounds = lengths_to_offsets(np.maximum(sizes, _MIN_ROW_BYTES))
        start = 0
        while start < batch.num_rows:
            end = max(
                np.searchsorted(bounds, bounds[start] + block_bytes, "right") - 1,
                start + 1,
            )
            yield batch.slice(start, end - start)
            start = end


def align_blocks_to_groups(
    blocks: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Blocks of rows that are sorted by ``key``, cut anew so that no key's rows are parted."""
    pending = []
    for block in blocks:
        rows = pa.concat_batches([*pending, block])
        last_head = np.flatnonzero(run_start_mask(rows[key].to_numpy()))[-1]
        if last_head:
            yield rows.slice(0, last_head)
        pending = [rows.slice(last_head)]
    yield from pending


def iter_rows(batch: pa.RecordBatch | pa.Table, *names: str) -> Iterator[tuple]:
    return zip(*(batch[name].to_pylist() for name in names))


def to_list_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Each sequence as the raw bytes of its values, which Spark moves faster than an array."""
    offsets = pa.array(bounds * values.itemsize, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def flatten_binary_column(
    column: pa.Array, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column without nulls as one array, and their bounds."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(memoryview(data or b"")[bounds[0] : bounds[-1]], dtype)
    return values, (bounds - bounds[0]) // values.itemsize


def _get_function_name(function: Callable) -> str:
    """The name under which a function, or a partial application of it, shows in query plans."""
    return getattr(function, "func", function).__name__.lstrip("_")
