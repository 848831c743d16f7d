"""Helpers for running vectorized Python on executors in chunks of bounded size."""

import gc
import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spinmart import filesystem, scratch

CHUNK_BYTES = 1 << 20

_LIBRARY_DIR = Path(__file__).parents[1]
_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on all executors, including those that start later."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in _LIBRARY_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_LIBRARY_DIR.parent).as_posix(), module.read_bytes()
            )
    path = f"{scratch.create_folder(spark, 'code')}/spinmart-{uuid.uuid4().hex}.zip"
    filesystem.write_bytes(spark, path, zip_buffer.getvalue())
    sc.addPyFile(path)
    _shipped_app_ids.add(sc.applicationId)


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap a function of Arrow arrays as a Spark UDF.

    ``func`` receives about ``CHUNK_BYTES`` of its first argument per call. Rows are never split.
    """
    ship_library(spark)

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for chunk in chunk_by_size(_get_byte_lengths(columns[0]), CHUNK_BYTES):
                yield func(*(column[chunk] for column in columns))
                pa.default_memory_pool().release_unused()
        _release_memory()

    return arrow_udf(apply_in_chunks, return_type)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[Sequence]], schema_ddl: str
) -> DataFrame:
    """Stream each partition through ``func``, which takes dicts and yields tuples."""
    ship_library(df.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered_rows, buffered_bytes = [], 0
        for output_row in func(row for batch in batches for row in batch.to_pylist()):
            buffered_rows.append(output_row)
            buffered_bytes += sum(
                len(value) if isinstance(value, bytes | str) else 8
                for value in output_row
            )
            if buffered_bytes >= CHUNK_BYTES:
                yield pa.record_batch(list(zip(*buffered_rows)), schema=schema)
                buffered_rows, buffered_bytes = [], 0
        if buffered_rows:
            yield pa.record_batch(list(zip(*buffered_rows)), schema=schema)
        _release_memory()

    return df.mapInArrow(process_partition, schema_ddl)


def chunk_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into consecutive chunks of size at most ``limit``, excluding their last item."""
    chunk_ids = (np.cumsum(sizes) - sizes) // limit
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(sizes)]
    return [slice(start, end) for start, end in zip(boundaries, boundaries[1:])]


def _release_memory() -> None:
    """Return unused memory to the OS, since a reused worker would otherwise hold it while idle."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _get_byte_lengths(values: pa.Array) -> np.ndarray:
    if pa.types.is_primitive(values.type):
        return np.full(len(values), 8)
    if pa.types.is_list(values.type):
        return pc.list_value_length(values).fill_null(0).to_numpy().astype(np.int64) * 8
    return pc.binary_length(values).fill_null(0).to_numpy()
