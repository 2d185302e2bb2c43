"""Read-only arrays, fetched as a file once per executor and memory-mapped by its workers."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from forecourt.llm.workers import write_shared_file


@dataclass(frozen=True)
class MappedArrays:
    """A handle to an array file, which stays in the shared directory for executors added later."""

    file_name: str

    @classmethod
    def publish(
        cls, spark: SparkSession, purpose: str, arrays: dict[str, np.ndarray]
    ) -> "MappedArrays":
        """Distribute ``arrays`` as a single-row Arrow file. The caller must limit their size."""
        batch = pa.record_batch(
            {
                name: pa.LargeListArray.from_arrays([0, len(a)], a)
                for name, a in arrays.items()
            }
        )
        sink = pa.BufferOutputStream()
        with pa.ipc.new_file(sink, batch.schema) as writer:
            writer.write_batch(batch)
        path = write_shared_file(spark, purpose, ".arrow", sink.getvalue().to_pybytes())
        spark.sparkContext.addFile(path)
        return cls(path.rpartition("/")[2])

    def open(self) -> dict[str, np.ndarray]:
        """Return zero-copy views of the memory-mapped file, so all workers share its pages."""
        batch = pa.ipc.open_file(
            pa.memory_map(SparkFiles.get(self.file_name))
        ).get_batch(0)
        return {name: batch[name].values.to_numpy() for name in batch.schema.names}
