"""Exact Jaccard verification of candidate sets, without materializing pairs as rows.

Sets that share a key are grouped into a cell, identified by the minimum set id for that key.
Similar sets share many keys, but most have the same minimum, so each set is replicated to few
cells. A large cell is split into blocks, and a task compares a pair of blocks, called a tile. It
returns one row per set: a link to the minimum set id in its connected component within the tile,
which preserves connectivity, and its link count in that tile.

A ``members`` DataFrame has the columns ``set_id``, ``size``, ``copies``, ``cells`` and
``shingles``. The ``shingles`` column may omit shingles that are unique to one set.
"""

from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from forecourt.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    lengths_to_row_indices,
    run_offsets,
)
from forecourt.llm.components import connected_components, find_local_roots
from forecourt.llm.workers import map_groups
from forecourt.llm.workspace import Workspace
from forecourt.operators.joins import lookup

SETS_PER_BLOCK = 768

_SHINGLES_PER_SET = 512
_SHINGLES_PER_BATCH = 2**12
_MAX_MATRIX_ENTRIES = 2**22
_TILE_KEYS = ["cell", "low", "high"]


def assign_candidate_cells(
    keys: DataFrame, work: Workspace, name: str = "set_id"
) -> DataFrame:
    """Return the ``cells`` of each ``set_id``: the minimum ``name`` for each ``key`` it shares."""
    key_cells = work.table(
        keys.groupBy("key")
        .agg(F.min(name).alias("cell"), F.count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    matched = lookup(
        keys.select("set_id", "key"),
        key_cells,
        ["key"],
        spread_by="set_id",
        how="inner",
    )
    return matched.groupBy("set_id").agg(collect_set("cell").alias("cells"))


def count_links(
    members: DataFrame, threshold: Fraction, block_sets: int, work: Workspace
) -> DataFrame:
    """Return each linked set's component ``root`` and its ``n_links``, including copies.

    ``root`` is null for the minimum set of a component. Unlike ``find_roots``, counting has to
    compare every pair of blocks in a cell.
    """
    cell_members = _explode_cells(members).withColumn("settled", lit(False))
    verified = work.table(
        _verify(_build_tiles(cell_members, block_sets, work), threshold, count=True)
    )
    roots = connected_components(verified.select("set_id", "leader"), work).toDF(
        "set_id", "root"
    )
    counts = verified.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
    return counts.join(roots, "set_id", "left")


def find_roots(
    members: DataFrame, threshold: Fraction, block_sets: int, work: Workspace
) -> DataFrame:
    """Map each non-root ``set_id`` to ``root``, the minimum id in its connected component.

    The first pass compares sets only within blocks, under two different hash partitionings, which
    is enough to connect a cluster of near-duplicates. The second pass compares each cell's largest
    component with the rest of the cell but not with itself. The result is exact, and the cost is
    linear in the size of such a cluster.
    """
    cell_members = _explode_cells(members)
    large_cells = work.table(
        cell_members.groupBy("cell")
        .agg(_count_blocks(block_sets).alias("n_blocks"))
        .filter("n_blocks > 1")
    )
    with_block_counts = lookup(cell_members, large_cells, ["cell"], spread_by="set_id")
    partitionings = [
        2 * pmod(xxhash64(lit(salt), "set_id"), "n_blocks") + salt for salt in (0, 1)
    ]
    blocks = when(isnull("n_blocks"), array(lit(0))).otherwise(array(*partitionings))
    tiles = with_block_counts.withColumn("block", explode(blocks))
    tiles = tiles.withColumns({"low": col("block"), "high": col("block")})
    verified = work.table(
        _verify(tiles, threshold, count=False).select("set_id", "leader")
    )
    roots = connected_components(verified, work).toDF("set_id", "root")
    if large_cells.isEmpty():
        return roots

    with_roots = with_block_counts.filter(isnotnull("n_blocks")).join(
        roots, "set_id", "left"
    )
    with_roots = with_roots.withColumn("root", coalesce("root", "set_id"))
    disconnected_cells = work.table(
        with_roots.groupBy("cell", "root")
        .count()
        .groupBy("cell")
        .agg(max_by("root", "count").alias("main"), F.count("*").alias("n_components"))
        .filter("n_components > 1")
    )
    if disconnected_cells.isEmpty():
        return roots
    unresolved = lookup(
        with_roots,
        disconnected_cells,
        ["cell"],
        spread_by="set_id",
        how="inner",
        like=cell_members,
    )
    unresolved = work.table(
        unresolved.withColumn("settled", col("root") == col("main"))
    )
    verified = work.table(
        _verify(_build_tiles(unresolved, block_sets, work), threshold, count=False)
    )
    if verified.isEmpty():
        return roots
    links = roots.union(verified.select("set_id", "leader"))
    return connected_components(links, work).toDF("set_id", "root")


def count_pairwise_overlaps(
    n_sets: int, set_indices: np.ndarray, elements: np.ndarray
) -> np.ndarray:
    """Return the intersection size of every pair of sets, from one scan of an inverted index.

    Posting lists are read in batches as the columns of an incidence matrix, which is multiplied by
    its transpose. Lists with a single set are skipped, so the diagonal is not meaningful.
    """
    order = np.argsort(elements)
    lengths = np.diff(run_offsets(elements[order]))
    set_indices = set_indices[order][np.repeat(lengths > 1, lengths)]
    lengths = lengths[lengths > 1]
    offsets = lengths_to_offsets(lengths)
    counts = np.zeros((n_sets, n_sets), np.int64)
    batch_size = _MAX_MATRIX_ENTRIES // n_sets
    for start in range(0, len(lengths), batch_size):
        batch = lengths[start : start + batch_size]
        incidence = np.zeros((n_sets, len(batch)), np.float32)
        incidence[
            set_indices[offsets[start] : offsets[start + len(batch)]],
            lengths_to_row_indices(batch),
        ] = 1
        counts += (incidence @ incidence.T).astype(np.int32)
    return counts


def _explode_cells(members: DataFrame) -> DataFrame:
    return members.withColumn("cell", explode("cells"))


def _count_blocks(block_sets: int, condition: Column | None = None) -> Column:
    """Return an aggregate that counts a cell's blocks. A large set is weighted as several sets."""
    weight = least(greatest(lit(1), col("size") / _SHINGLES_PER_SET), lit(block_sets))
    return ceil(
        F.sum(weight if condition is None else weight * condition.cast("int"))
        / block_sets
    )


def _build_tiles(
    cell_members: DataFrame, block_sets: int, work: Workspace
) -> DataFrame:
    """Build all tiles of each cell, except those where both blocks hold ``settled`` sets."""
    settled = col("settled")
    large_cells = work.table(
        cell_members.groupBy("cell")
        .agg(
            _count_blocks(block_sets, ~settled).alias("n_open"),
            _count_blocks(block_sets, settled).alias("n_settled"),
        )
        .filter("n_open + n_settled > 1")
    )
    n_open = coalesce("n_open", lit(1))
    n_settled = coalesce("n_settled", lit(0))
    id_hash = xxhash64("set_id")
    block = when(settled, n_open + pmod(id_hash, n_settled)).otherwise(
        pmod(id_hash, n_open)
    )
    n_partners = when(settled, n_open).otherwise(n_open + n_settled)
    return (
        lookup(cell_members, large_cells, ["cell"], spread_by="set_id")
        .withColumn("block", block)
        .withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
    )


def _verify(tiles: DataFrame, threshold: Fraction, count: bool) -> DataFrame:
    tiles = tiles.select(
        *_TILE_KEYS, "block", "set_id", "size", "copies", "cells", "shingles"
    )
    verify_fn = partial(_verify_tiles, threshold=threshold, count=count)
    return map_groups(
        tiles, _TILE_KEYS, verify_fn, "set_id long, leader long, n_links long"
    )


def _verify_tiles(
    rows: pa.RecordBatch, threshold: Fraction, count: bool
) -> pa.RecordBatch:
    """Verify complete tiles, batching small ones together."""
    tile_offsets = run_offsets(*(rows[key].to_numpy() for key in _TILE_KEYS))
    tile_ids = lengths_to_row_indices(np.diff(tile_offsets))
    cumulative_sizes = lengths_to_offsets(
        np.maximum(rows["size"].to_numpy(), _SHINGLES_PER_BATCH // 64)
    )
    batch_offsets = tile_offsets[
        run_offsets(cumulative_sizes[tile_offsets[:-1]] // _SHINGLES_PER_BATCH)
    ]
    return pa.concat_batches(
        _verify_tile_batch(
            rows.slice(start, stop - start), tile_ids[start:stop], threshold, count
        )
        for start, stop in pairwise(batch_offsets)
    )


def _verify_tile_batch(
    rows: pa.RecordBatch, tile_ids: np.ndarray, threshold: Fraction, count: bool
) -> pa.RecordBatch:
    n = len(rows)
    cell, low, high, block, ids, sizes, copies = (
        rows[name].to_numpy()
        for name in (*_TILE_KEYS, "block", "set_id", "size", "copies")
    )
    values, offsets = from_list_array(rows["shingles"])
    overlaps = count_pairwise_overlaps(
        n, lengths_to_row_indices(np.diff(offsets)), values
    )
    overlaps *= threshold.numerator + threshold.denominator
    linked = overlaps >= np.add.outer(
        threshold.numerator * sizes, threshold.numerator * sizes
    )
    sides = np.where(low == high, np.arange(n), block)
    linked &= np.equal.outer(tile_ids, tile_ids) & np.not_equal.outer(sides, sides)
    if count:
        # Two sets may share several cells; count their link only in the lowest one.
        values, offsets = from_list_array(rows["cells"])
        set_indices = lengths_to_row_indices(np.diff(offsets))
        is_lower_cell = values < cell[set_indices]
        linked &= (
            count_pairwise_overlaps(
                n, set_indices[is_lower_cell], values[is_lower_cell]
            )
            == 0
        )

    left, right = np.nonzero(linked)
    roots = find_local_roots(n, left, right)
    min_ids = ids.copy()
    np.minimum.at(min_ids, roots, ids)
    n_links = np.bincount(left, copies[right], n).astype(np.int64)
    result = pa.record_batch(
        {"set_id": ids, "leader": min_ids[roots], "n_links": n_links}
    )
    return result.filter(n_links > 0)
