"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded blocks."""

import ctypes
import io
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import marketyard
from marketyard.operators.rows import get_shuffle_partitions
from marketyard.scratch import new_scratch_path
from marketyard.sources.files import HadoopFolder

BLOCK_BYTES = 1 << 20
_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterable[pa.RecordBatch]
Columns = Sequence[pa.Array | np.ndarray | Sequence]


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply `func` to the record batches of each partition. It must yield lists of columns in `schema` order."""
    _configure_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        release_memory()

    return df.mapInArrow(process_partition, schema)


def map_blocks(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply `func` to blocks of rows, sized so that the last column (string or binary) totals about 1 MB."""

    def process_blocks(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            yield from (
                func(batch[block]) for block in get_block_slices(batch.columns[-1])
            )

    return map_partitions(df, process_blocks, schema)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    min_rows: int = 1,
) -> DataFrame:
    """Apply `func` to complete groups of the integer column `key`, batching groups until they reach `min_rows`.

    The caller is responsible for bounding the group size.
    """

    def process_groups(batches: Batches) -> Iterator[Columns]:
        buffered, last_key = [], None
        for batch in batches:
            keys = batch[key].to_numpy()
            group_starts = np.flatnonzero(
                np.r_[keys[0] != last_key, keys[1:] != keys[:-1]]
            )
            offset, last_key = 0, keys[-1]
            while (
                split_idx := group_starts.searchsorted(
                    offset + min_rows - sum(map(len, buffered))
                )
            ) < len(group_starts):
                yield func(
                    pa.concat_batches(
                        [*buffered, batch[offset : group_starts[split_idx]]]
                    )
                )
                buffered, offset = [], group_starts[split_idx]
            buffered.append(batch[offset:])
        if buffered:
            yield func(pa.concat_batches(buffered))

    return map_partitions(
        df.repartition(get_shuffle_partitions(df), key).sortWithinPartitions(key),
        process_groups,
        schema,
    )


def make_block_udf(
    func: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `func` on blocks of its input arrays, sized by the first argument."""
    _configure_session(SparkSession.active())

    def apply_in_blocks(*columns: pa.Array) -> pa.Array:
        result = pa.concat_arrays(
            [
                func(*(column[block] for column in columns))
                for block in get_block_slices(columns[0])
            ]
        )
        release_memory()
        return result

    return F.arrow_udf(apply_in_blocks, result_type)


def get_block_slices(values: pa.Array) -> list[slice]:
    """Return consecutive slices of a string, binary or list array, each of about a million bytes or list elements.

    A value is never split across slices.
    """
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    sizes = length_func(values).fill_null(0).to_numpy()
    block_ids = (np.cumsum(sizes) - sizes) // BLOCK_BYTES
    boundaries = [0, *(np.flatnonzero(np.diff(block_ids)) + 1).tolist(), len(values)]
    return [slice(start, end) for start, end in pairwise(boundaries)]


def compress_text(text: Column) -> Column:
    """Compress a text column with Zstandard, which makes shuffle data a third smaller than Spark's default codec does."""

    def compress(texts: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor(level=1)
        return pa.array(map(compressor.compress, to_bytes_array(texts)), pa.binary())

    return make_block_udf(compress, "binary")(text)


def decompress(values: pa.Array) -> pa.Array:
    """Decompress values produced by `compress_text` into a string array."""
    decompressor = zstandard.ZstdDecompressor()
    return pa.array(
        map(decompressor.decompress, to_bytes_array(values)), pa.binary()
    ).view(pa.string())


def to_bytes_array(values: pa.Array) -> np.ndarray:
    """Convert an Arrow string or binary array to a NumPy array of Python `bytes` objects."""
    return values.cast(pa.binary()).to_numpy(zero_copy_only=False)


def release_memory() -> None:
    """Release freed memory to the OS. Python workers are reused and would otherwise stay at peak memory usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def _configure_session(spark: SparkSession) -> None:
    """Configure the session for Python text-processing tasks.

    Spark's default 64 MB Arrow batch is held in off-heap memory several times over. Unless the user has set a batch
    size, it is lowered to a few blocks. This does not affect results.
    """
    _ship_package(spark)
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, 4 * BLOCK_BYTES)


@lru_cache(maxsize=1)
def _ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors so they can import it even if it is only installed on the driver."""
    package_dir = Path(marketyard.__file__).parent
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for source_path in package_dir.rglob("*.py"):
            zip_file.writestr(
                source_path.relative_to(package_dir.parent).as_posix(),
                source_path.read_bytes(),
            )
    scratch_dir = HadoopFolder(spark, new_scratch_path(spark))
    archive_name = f"{scratch_dir.path.rpartition('/')[2]}.zip"
    scratch_dir.write_bytes(archive_name, archive.getvalue())
    scratch_dir.remove_at_exit()
    spark.sparkContext.addPyFile(scratch_dir / archive_name)
