"""Micro-batch history for streaming jobs, stored as a table instead of in the state store."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from forecourt.schemas import Schema, to_ddl

# Number of runs of equal length that are compacted into one.
FAN_IN = 8

KEY_BUCKETS = 256


def key_bucket(*keys: str) -> Column:
    return pmod(F.hash(*keys), KEY_BUCKETS)


class BatchLog:
    """An append-only log of batches numbered from 0, partitioned by the integer column ``part``.

    Compaction is tiered: each batch starts as its own run, and every ``FAN_IN`` runs of equal
    length are merged into one run with a directory per partition. A read therefore opens
    O(log n) runs for n batches and can prune partitions in the merged ones. The set of runs is
    derived from the batch ID, so no listing is needed to find them, and a retried batch overwrites
    only its own run. Runs superseded by compaction are not deleted.
    """

    def __init__(self, spark: SparkSession, path: str, schema: Schema, part: Column):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._part = part.cast("int").alias("part")

    def append(self, df: DataFrame, batch_id: int) -> None:
        run = _runs(batch_id + 1)[-1]
        df = df.select(*self._schema, self._part)
        if len(run) == 1:
            writer = df.sortWithinPartitions("part").write
        else:
            df = df.union(
                self._read([prev for prev in _runs(batch_id) if prev.start in run])
            )
            writer = df.repartitionByRange("part", *self._schema).write.partitionBy(
                "part"
            )
        writer.parquet(self._folder(run), mode="overwrite")

    def before(self, batch_id: int, like: DataFrame) -> DataFrame:
        """Read the batches before ``batch_id``, pruned to the partitions present in ``like``."""
        df = self._read(_runs(batch_id))
        if batch_id:
            partitions = [
                row.part for row in like.select(self._part).distinct().collect()
            ]
            df = df.filter(f"part IN ({', '.join(map(str, partitions)) or 'NULL'})")
        return df.drop("part")

    def _read(self, runs: list[range]) -> DataFrame:
        reader = self._spark.read.schema(to_ddl({**self._schema, "part": "int"}))
        df = reader.parquet(*(self._folder(run) for run in runs if len(run) == 1))
        for run in runs:
            if len(run) > 1:
                df = df.union(reader.parquet(self._folder(run)))
        return df

    def _folder(self, run: range) -> str:
        return f"{self._path}/{run[0]}-{run[-1]}"


def _runs(n_batches: int) -> list[range]:
    """Return the batch ID ranges of the runs covering the first ``n_batches``, oldest first.

    With ``n_batches`` in base ``FAN_IN``, digit d at position k gives d runs of ``FAN_IN**k``
    batches each.
    """
    runs, stop, run_length = [], n_batches, 1
    while stop:
        if stop % (run_length * FAN_IN):
            runs.insert(0, range(stop - run_length, stop))
            stop -= run_length
        else:
            run_length *= FAN_IN
    return runs
