"""Read-only directory helpers for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession

# Spark writes this marker last, so a directory without it holds an incomplete write.
_SUCCESS_MARKER = "_SUCCESS"

# Write option that enables the marker, even if it is disabled in the cluster config.
SUCCESS_MARKER_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def is_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether ``directory`` contains the ``_SUCCESS`` marker of a completed write."""
    fs, marker_path = resolve_hadoop_path(spark, f"{directory}/{_SUCCESS_MARKER}")
    return fs.exists(marker_path)


def list_partition_values(spark: SparkSession, directory: str, key: str) -> list[str]:
    """Return the sorted partition values of the ``key=value`` subdirectories."""
    fs, path = resolve_hadoop_path(spark, directory)
    if not fs.exists(path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(path))
    return sorted(
        name.removeprefix(f"{key}=") for name in names if name.startswith(f"{key}=")
    )


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
