"""Run NumPy transforms on executors: distribute code and files, and limit batch sizes."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

import forecourt
from forecourt.llm.arrays import run_offsets
from forecourt.runtime import make_scratch_path
from forecourt.sources.files import resolve_hadoop_path

BatchTransform = Callable[[pa.RecordBatch], pa.RecordBatch]

# Transforms allocate tens of bytes of arrays per byte of text, so keep chunks small.
CHUNK_BYTES = 2**19

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 8 * 2**20

_prepared_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to executors and set a small Arrow batch size unless one is configured."""
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, _ARROW_BATCH_BYTES)
    if spark.sparkContext in _prepared_contexts:
        return
    package_dir = Path(forecourt.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    spark.sparkContext.addPyFile(
        write_shared_file(spark, "package", ".zip", buffer.getvalue())
    )
    _prepared_contexts.add(spark.sparkContext)


def write_shared_file(
    spark: SparkSession, purpose: str, suffix: str, content: bytes
) -> str:
    """Write a new file to the shared scratch directory and return its fully qualified URI."""
    file_system, path = resolve_hadoop_path(
        spark, make_scratch_path(spark, purpose) + suffix
    )
    stream = file_system.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    return file_system.makeQualified(path).toString()


def map_batches(df: DataFrame, transform: BatchTransform, schema: str) -> DataFrame:
    """Apply ``transform`` to each Arrow batch of ``df``."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(lambda batches: map(transform, batches), schema)


def map_chunks(
    df: DataFrame, transform: BatchTransform, schema: str, by: str = "text"
) -> DataFrame:
    """Apply ``transform`` to chunks of whole rows with about ``CHUNK_BYTES`` in column ``by``."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(transform, iter_chunks(batch, by))

    prepare_workers(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def iter_chunks(batch: pa.RecordBatch, by: str = "text") -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``CHUNK_BYTES`` each in the string or binary column ``by``."""
    cumulative_bytes = np.cumsum(pc.binary_length(batch[by]).fill_null(0).to_numpy())
    for start, stop in pairwise(run_offsets(cumulative_bytes // CHUNK_BYTES)):
        yield batch.slice(start, stop - start)


def map_groups(
    df: DataFrame, keys: Sequence[str], transform: BatchTransform, schema: str
) -> DataFrame:
    """Apply ``transform`` to batches of complete groups, sorted by the integer columns ``keys``.

    Unlike ``applyInArrow``, this avoids a call per group. The caller must bound the group sizes.
    """

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            last_group_start = run_offsets(*(batch[key].to_numpy() for key in keys))[-2]
            if last_group_start:
                yield transform(
                    pa.concat_batches([*pending, batch.slice(0, last_group_start)])
                )
                pending = []
            pending.append(batch.slice(last_group_start))
        if pending:
            yield transform(pa.concat_batches(pending))

    prepare_workers(df.sparkSession)
    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, schema)
    )
