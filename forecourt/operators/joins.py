"""Skew-resistant joins for data in which one station or member accounts for many of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    isnotnull,
    isnull,
    last,
    lit,
    max_by,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from forecourt.functions.dates import quarter_hour_number
from forecourt.operators.skew import compute_salt_buckets
from forecourt.runtime import fits_broadcast

# The Bloom filter is a table of at most 2**20 64-bit words; each key sets three bits in one word.
_FILTER_ROW_BITS = 20


def lookup(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to the lookup ``table``, which has one or a few rows per join key.

    A table within the session's broadcast threshold is left for Spark to broadcast. Otherwise hot
    keys are salted: their rows are distributed by a hash of the ``spread_by`` column and the
    source partition ID, and only their lookup rows are replicated. Adaptive query execution alone
    is not enough, since it cannot split a skewed join whose input comes directly from an aggregate.

    ``how`` is ``left`` or ``inner``. Null keys never match. If ``df`` is expensive to compute,
    pass a cheaper DataFrame with the same keys as ``like`` to detect hot keys from it instead.
    """
    if fits_broadcast(table):
        return df.join(table, list(keys), how)
    salt_buckets = compute_salt_buckets(like or df, keys)
    if salt_buckets is None:
        return df.join(table, list(keys), how)
    salted = df.withColumn(
        "_salt", pmod(F.hash(spread_by, spark_partition_id()), salt_buckets)
    )
    replicated = table.withColumn("_salt", explode(sequence(lit(0), salt_buckets - 1)))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def bloom_semi_join(df: DataFrame, other: DataFrame, key_hash: Column) -> DataFrame:
    """Return the rows whose 64-bit ``key_hash`` occurs in ``other``, plus a few false positives.

    This drops most rows ahead of a later shuffle without shuffling ``df`` itself: the hashes are
    broadcast as a Bloom filter, whose size is bounded regardless of the number of keys.
    """
    return _bloom_join(df, other, key_hash, "left_semi")


def bloom_anti_join(df: DataFrame, other: DataFrame, key_hash: Column) -> DataFrame:
    """Return exactly the rows that ``bloom_semi_join`` filters out."""
    return _bloom_join(df, other, key_hash, "left_anti")


def _bloom_join(
    df: DataFrame, other: DataFrame, key_hash: Column, how: str
) -> DataFrame:
    word_index = shiftrightunsigned(key_hash, 64 - _FILTER_ROW_BITS)
    bit_a, bit_b, bit_c = (
        call_function(
            "shiftleft", lit(1).cast("long"), pmod(shiftright(key_hash, shift), 64)
        )
        for shift in (0, 6, 12)
    )
    mask = bit_a.bitwiseOR(bit_b).bitwiseOR(bit_c)
    bloom_filter = other.groupBy(word_index.alias("_place")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_place")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(broadcast(bloom_filter), might_contain, how)


def filter_to_matching_keys(
    history: DataFrame, updates: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Return the rows of ``history`` whose key occurs in ``updates``.

    A Bloom prefilter keeps most non-matching rows out of the shuffle, whatever the input size.
    """
    candidates = bloom_semi_join(history, updates, xxhash64(*keys))
    updated_keys = updates.select(*keys).distinct()
    return lookup(candidates, updated_keys, keys, spread_by, how="inner").select(
        history.columns
    )


def as_of_join(
    df: DataFrame,
    updates: DataFrame,
    key: str,
    at: str,
    order: str,
    value: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add to each row the ``value`` of its key's latest update at or before the row's timestamp.

    Both sides must have the columns ``key`` and ``at``. Updates with the same timestamp resolve to
    the highest ``order``. Update values must not be null; a row with no preceding update gets null.
    See ``lookup`` for ``like``.

    Instead of a range join, both sides are unioned into one timeline per key and forward-filled.
    A hot key's timeline is split into 15-minute buckets, each seeded with the value in effect at
    the start of the bucket.
    """
    changes = updates.select(key, at, col(order).alias("_order"), value)
    timeline = df.unionByName(changes, allowMissingColumns=True)
    salt_buckets = compute_salt_buckets(
        (like or df).select(key).union(changes.select(key)), [key]
    )
    if salt_buckets is None:
        timeline = timeline.withColumn("_slice", lit(0))
    else:
        timeline = timeline.withColumn(
            "_slice", when(salt_buckets > 1, quarter_hour_number(at))
        )
        bucket_window = Window.partitionBy(key).orderBy("_slice")
        prior_buckets = bucket_window.rowsBetween(Window.unboundedPreceding, -1)
        seed_rows = (
            timeline.filter(salt_buckets > 1)
            .groupBy(key, "_slice")
            .agg(
                max_by(value, when(isnotnull(value), struct(at, "_order"))).alias(
                    "last"
                )
            )
            .select(
                key,
                "_slice",
                last("last", ignorenulls=True).over(prior_buckets).alias(value),
            )
            .filter(isnotnull(value))
        )
        timeline = timeline.unionByName(seed_rows, allowMissingColumns=True)

    # Null timestamps put seed rows first; a null order puts input rows after simultaneous updates.
    fill_window = (
        Window.partitionBy(key, "_slice")
        .orderBy(asc_nulls_first(at), asc_nulls_last("_order"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.withColumn(
            "_in_force", last(value, ignorenulls=True).over(fill_window)
        )
        .filter(isnull(value))
        .select(*df.columns, col("_in_force").alias(value))
    )
