"""Deterministic pseudo-random numbers generated by hashing column values.

Unlike ``rand``, the results do not depend on row order or partitioning and are stable across
task retries.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from forecourt.functions.numeric import ColumnOrName

DEFAULT_SEED = 1
_MANTISSA_BITS = 53


def uniform(salt: str, seed: int, *cols: ColumnOrName) -> Column:
    """Return a uniform value in [0, 1). Different salts or seeds give independent values."""
    row_hash = xxhash64(lit(f"{salt}:{seed}"), *cols)
    return shiftrightunsigned(row_hash, 64 - _MANTISSA_BITS) / float(2**_MANTISSA_BITS)


def random_int(max_value: int, salt: str, seed: int, *cols: ColumnOrName) -> Column:
    """Return a uniformly distributed integer from 1 to ``max_value``, inclusive."""
    return (uniform(salt, seed, *cols) * max_value).cast("int") + 1
