"""Detect hot keys that cause data skew and determine how much to salt them."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

_BUCKETS_PER_TASK = 64
_MAX_BUCKETS = 2**16

# Keys with fewer rows than this are never worth salting.
_MIN_HOT_ROWS = 100


def compute_salt_buckets(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return an expression for each key's number of salt buckets, or None if no key is hot.

    A key is hot if it alone would fill more than half of an average shuffle partition. Rows are
    counted per hash bucket rather than per key, which takes one scan and bounded memory. The few
    keys that collide with a hot key are salted too, which is harmless.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = min(n_partitions * _BUCKETS_PER_TASK, _MAX_BUCKETS)
    # Hash keys as strings so the result also applies to tables with wider numeric key types.
    bucket_sql = (
        f"pmod(xxhash64({', '.join(f'string(`{key}`)' for key in keys)}), {n_buckets})"
    )
    bucket_counts = dict(df.groupBy(expr(bucket_sql)).count().collect())
    n_rows = sum(bucket_counts.values())
    hot_threshold = max(
        n_rows / n_partitions / 2, 4 * n_rows / n_buckets, _MIN_HOT_ROWS
    )
    # Keep salt buckets well below the threshold, since several may hash to the same partition.
    salt_counts = {
        bucket: math.ceil(4 * n / hot_threshold)
        for bucket, n in bucket_counts.items()
        if n > hot_threshold
    }
    if not salt_counts:
        return None
    hot_buckets_sql = ", ".join(map(str, salt_counts))
    map_entries_sql = ", ".join(
        f"{bucket}L, {n_salts}" for bucket, n_salts in salt_counts.items()
    )
    return expr(
        f"if({bucket_sql} IN ({hot_buckets_sql}), map({map_entries_sql})[{bucket_sql}], 1)"
    )
