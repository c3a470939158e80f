"""Apply Python functions to Arrow batches in slices of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

SLICE_SIZE = 2**20


def iter_slices(values: pa.Array, size: int = SLICE_SIZE) -> Iterator[slice]:
    """Return slices covering about ``size`` text bytes or list elements, or one oversized value."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    slice_ids = np.cumsum(length_func(values).fill_null(0).to_numpy()) // size
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def map_slices(
    func: Callable[[pa.Array], pa.Array],
    values: Column,
    return_type: str,
    size: int = SLICE_SIZE,
) -> Column:
    """Apply the vectorized ``func`` to slices of ``values`` as an Arrow UDF."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_slices(batch, size):
                yield func(batch[row_slice])

    return F.arrow_udf(process_batches, return_type)(values)


def map_texts(
    func: Callable[[bytes], object], texts: Column, return_type: str
) -> Column:
    """Apply ``func`` to each text's bytes, producing a column of ``return_type``."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_slice(values: pa.Array) -> pa.Array:
        return pa.array([func(text) for text in values.to_pylist()], arrow_type)

    return map_slices(process_slice, texts, return_type)


def flat_map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], tuple[np.ndarray, Sequence]],
    keep_cols: Sequence[str],
    added_ddl: str,
) -> DataFrame:
    """Flat-map rows with a ``text`` column to ``keep_cols`` plus the columns in ``added_ddl``.

    ``func`` takes a record batch and returns the source row index of each output row, along with
    the values of the added columns.
    """
    schema = StructType(
        [*(df.schema[name] for name in keep_cols), *StructType.fromDDL(added_ddl)]
    )
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                source_indices, values = func(batch[row_slice])
                passthrough = [
                    batch[name][row_slice].take(source_indices) for name in keep_cols
                ]
                yield pa.record_batch([*passthrough, *values], schema=arrow_schema)

    return df.mapInArrow(process_batches, schema)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, size: int
) -> Iterator[pa.Table]:
    """Rebatch rows sorted by ``key`` into tables of about ``size`` bytes, never splitting a key."""
    buffer = None
    for batch in batches:
        batch_table = pa.Table.from_batches([batch])
        buffer = (
            batch_table if buffer is None else pa.concat_tables([buffer, batch_table])
        )
        while buffer.nbytes > size:
            keys = buffer[key].to_numpy()
            end = np.searchsorted(
                keys, keys[len(keys) * size // buffer.nbytes], "right"
            )
            if end == len(keys):
                break
            yield buffer[:end]
            buffer = buffer[end:]
    if buffer is not None and len(buffer):
        yield buffer


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start.nonzero()[0]


def run_ends(starts: np.ndarray, num_rows: int) -> np.ndarray:
    """Return the exclusive end index of each run, given the start indices."""
    ends = np.empty_like(starts)
    ends[:-1] = starts[1:]
    ends[-1:] = num_rows
    return ends


def cache_per_worker(spark: SparkSession, func: Callable) -> Callable:
    """Wrap ``func`` so it is unpickled once per Python worker and keeps its state across tasks."""
    broadcast = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(func)})

    def wrapper(*args):
        cache = broadcast.value
        if "function" not in cache:
            cache["function"] = cloudpickle.loads(cache["pickled"])
        return cache["function"](*args)

    return wrapper


class MemoCache(dict):
    """Memoization cache for ``compute``, cleared when its estimated size exceeds ``max_bytes``."""

    def __init__(self, compute: Callable, max_bytes: int = 96 * 2**20) -> None:
        super().__init__()
        self._compute = compute
        self._max_bytes = self._room = max_bytes

    def __missing__(self, key):
        if self._room < 0:
            self.clear()
            self._room = self._max_bytes
        self._room -= 120 + 4 * len(key)
        value = self[key] = self._compute(key)
        return value
