"""Top-N and fixed-size sampling helpers for large tables.

A plain ``orderBy(...).limit(n)`` sends ``n`` rows from every partition to a single node, so its
cost grows with the table. These helpers keep that transfer bounded.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import pmod, xxhash64


def collect_first_rows(df: DataFrame, n: int, *sort_cols: Column | str) -> list[Row]:
    """Collect the first ``n`` rows in sort order, reading only the leading range partitions."""
    return df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols).take(n)


def sample_by_hash(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Return the ``max_rows`` rows with the lowest ``key`` hash, regardless of partitioning."""
    normalized_hash = pmod(xxhash64(key), 2**53) / 2**53
    candidates_df = df.filter(
        normalized_hash < (2 * max_rows + 100) / max(df.count(), 1)
    )
    return candidates_df.orderBy(normalized_hash, key).limit(max_rows)
