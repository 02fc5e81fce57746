"""Utilities for applying a model to Arrow batches of text inside Spark tasks."""

import ctypes
import gc
import pickle
import sys
from collections.abc import Callable, Iterator, Mapping
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

SLICE_BYTES = 8 << 20


def release_unused_memory() -> None:
    """Return freed memory to the OS, since the Arrow and libc allocators would both retain it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.pythonapi, "malloc_trim", None)
    ):
        trim(ctypes.c_size_t(0))


class WorkerSingleton:
    """An object built once per Python worker from broadcast arguments and reused across tasks.

    Any state kept between batches must only affect performance, so that a retried task produces
    the same rows.
    """

    def __init__(self, spark: SparkSession, factory: Callable, *args):
        payload = cloudpickle.dumps((factory, args))
        self._broadcast = spark.sparkContext.broadcast({"recipe": payload})

    def get(self):
        cache = self._broadcast.value
        if "built" not in cache:
            # Reference cycles could keep an earlier job's instance in memory alongside this one.
            gc.collect()
            release_unused_memory()
            factory, args = pickle.loads(cache["recipe"])
            cache["built"] = factory(*args)
            release_unused_memory()
        return cache["built"]

    def destroy(self) -> None:
        """Destroy the broadcast variable. Call only when no task will need the object again."""
        self._broadcast.destroy()


def to_flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the n + 1 offsets that delimit them."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_flat_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from a byte buffer and its value offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_python_list(values: pa.Array) -> list:
    """Convert an array to a list. Several times faster than `to_pylist` for strings."""
    return values.to_numpy(zero_copy_only=False).tolist()


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(DataType.fromDDL(ddl))


def build_record_batch(
    schema: pa.Schema, columns: Mapping[str, pa.Array | np.ndarray]
) -> pa.RecordBatch:
    """Build a record batch with the schema's column order and types. Missing columns are null."""
    nulls = pa.nulls(len(next(iter(columns.values()))))
    arrays = [
        pa.array(columns.get(field.name, nulls)).cast(field.type) for field in schema
    ]
    return pa.record_batch(arrays, schema)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def iter_key_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Yield groups of consecutive rows with the same integer key, even across batch boundaries."""

    def iter_key_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key].to_numpy()
            boundaries = [*run_starts(keys).tolist(), len(batch)]
            yield from (
                (keys[start], batch[start:end]) for start, end in pairwise(boundaries)
            )

    for _, group in groupby(iter_key_slices(), itemgetter(0)):
        yield pa.Table.from_batches([rows for _, rows in group])


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield row slices of about `slice_bytes`, so working memory is independent of batch size.

    Texts are never split. Unused Arrow memory is released after each slice, because workers
    outlive their tasks.
    """
    starts = to_flat_bytes(texts)[1][:-1]
    boundaries = [
        *np.unique(starts // slice_bytes, return_index=True)[1].tolist(),
        len(texts),
    ]
    for row_slice in map(slice, boundaries, boundaries[1:]):
        yield row_slice
        pa.default_memory_pool().release_unused()


def make_text_udf(
    model: WorkerSingleton, output_ddl: str, slice_bytes: int = SLICE_BYTES // 2
) -> Callable[[Column], Column]:
    """Create a UDF that applies the model to a text column and returns an `output_ddl` struct.

    The model receives an Arrow array of texts, with nulls replaced by empty strings, and returns
    one array per field. Results are streamed slice by slice to avoid buffering a whole batch, and
    each slice's working memory is released so that later tasks do not inherit it.
    """
    schema = DataType.fromDDL(output_ddl)
    struct_type = to_arrow_type(schema)

    def process_slice(texts: pa.Array) -> pa.Array:
        columns = model.get()(texts.fill_null(""))
        arrays = [
            pa.array(column).cast(field.type)
            for column, field in zip(columns, struct_type)
        ]
        return pa.StructArray.from_arrays(arrays, fields=list(struct_type))

    def apply_model(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_text_slices(texts, slice_bytes):
                yield process_slice(texts[row_slice])
                release_unused_memory()

    # Mark as nondeterministic so the optimizer does not re-evaluate it for a filter on its result.
    model_udf = F.arrow_udf(apply_model, schema).asNondeterministic()
    return lambda text: model_udf(text.cast("string"))
