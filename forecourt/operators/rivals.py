"""Find the rival stations where a station's repeat customers also refuel.

A self-join on member is quadratic in the member's station count, so a single fleet account that
visits every station would dominate the job. Members are therefore split into two classes:

* Light members use a bounded number of stations and are counted with a self-join.
* Heavy members are never self-joined. Stations with the same set of heavy members among their
  repeat customers form a group (the ``circle`` column), and those members' visits to other
  stations are counted once per group.

The result is exact. A rival that shares no light member with a station has only the group's
counts, so it can be a top rival of the station only if it is also a top rival of the group.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    col,
    concat_ws,
    count,
    desc,
    lit,
    row_number,
    xxhash64,
    zeroifnull,
)

from forecourt.functions.numeric import total
from forecourt.operators.eligibility import DEFAULT_ELIGIBILITY_RULE, EligibilityRule
from forecourt.operators.joins import lookup
from forecourt.runtime import materialize
from forecourt.schemas import PAIR

MAX_LIGHT_MEMBER_STATIONS = 300

_METRIC_COLUMNS = ("n_shared", "rival_visits")


def find_top_rivals(
    usage: DataFrame,
    top_n: int = 3,
    rule: EligibilityRule = DEFAULT_ELIGIBILITY_RULE,
    max_ordinary_stations: int = MAX_LIGHT_MEMBER_STATIONS,
) -> DataFrame:
    """Return each station's ``top_n`` rivals, ranked by how many of its repeat customers use them.

    ``max_ordinary_stations`` is the threshold between light and heavy members. It only selects the
    counting strategy and never changes the result.
    """
    pairs = (
        usage.dropna(subset=list(PAIR))
        .groupBy(*PAIR)
        .agg(total("app_cnt").alias("visits"), bool_or(rule.holds()).alias("is_repeat"))
    )
    pairs = materialize(pairs)
    heavy_members = materialize(
        pairs.groupBy("member_no")
        .agg((count("*") > max_ordinary_stations).alias("roams"))
        .filter("roams")
    )
    if heavy_members.isEmpty():
        shared_counts = _count_shared_light_members(pairs)
    else:
        flagged = materialize(
            lookup(pairs, heavy_members, ["member_no"], spread_by="reg_no")
        )
        light_counts = _count_shared_light_members(flagged.filter("roams IS NULL"))
        shared_counts = _add_heavy_member_counts(
            light_counts, flagged.filter("roams"), top_n
        )

    repeat_counts = (
        pairs.filter("is_repeat").groupBy("reg_no").agg(count("*").alias("n_repeat"))
    )
    return (
        _keep_top_rivals(shared_counts, "reg_no", top_n)
        .join(repeat_counts, "reg_no")
        .withColumn("shared_rto", col("n_shared") / col("n_repeat"))
        .select("reg_no", "rank_no", "rival_reg_no", *_METRIC_COLUMNS, "shared_rto")
    )


def _count_shared_light_members(pairs: DataFrame) -> DataFrame:
    repeat_pairs = pairs.filter("is_repeat").select(*PAIR)
    rival_visits = repeat_pairs.join(_select_as_rival(pairs), "member_no").filter(
        "reg_no <> rival_reg_no"
    )
    return _count_shared_members(rival_visits, "reg_no")


def _add_heavy_member_counts(
    light_counts: DataFrame, heavy_pairs: DataFrame, top_n: int
) -> DataFrame:
    """Add heavy-member counts to ``light_counts``, including top rivals only heavy members use."""
    repeat_pairs = heavy_pairs.filter("is_repeat").select(*PAIR)
    # Each station group is identified by a 128-bit hash of its member set.
    hash_parts = [bit_xor(xxhash64(lit(seed), "member_no")) for seed in range(2)]
    station_groups = materialize(
        repeat_pairs.groupBy("reg_no").agg(concat_ws(":", *hash_parts).alias("circle"))
    )
    group_members = (
        repeat_pairs.join(station_groups, "reg_no")
        .select("circle", "member_no")
        .distinct()
    )
    rival_visits = lookup(
        _select_as_rival(heavy_pairs),
        group_members,
        ["member_no"],
        "rival_reg_no",
        how="inner",
    )
    group_counts = materialize(_count_shared_members(rival_visits, "circle"))

    # Keep one extra rival, since a station is itself among its group's top rivals.
    top_group_rivals = _keep_top_rivals(group_counts, "circle", top_n + 1).select(
        "circle", "rival_reg_no"
    )
    heavy_candidates = lookup(
        station_groups, top_group_rivals, ["circle"], spread_by="reg_no", how="inner"
    )
    candidates = materialize(
        light_counts.unionByName(
            heavy_candidates.drop("circle"), allowMissingColumns=True
        )
        .filter("reg_no <> rival_reg_no")
        .groupBy("reg_no", "rival_reg_no")
        .agg(*(total(name).alias(f"ordinary_{name}") for name in _METRIC_COLUMNS))
    )
    with_group = lookup(
        candidates, station_groups, ["reg_no"], spread_by="rival_reg_no"
    )
    return lookup(
        with_group, group_counts, ["circle", "rival_reg_no"], spread_by="reg_no"
    ).select(
        "reg_no",
        "rival_reg_no",
        *(
            (col(f"ordinary_{name}") + zeroifnull(name)).alias(name)
            for name in _METRIC_COLUMNS
        ),
    )


def _select_as_rival(pairs: DataFrame) -> DataFrame:
    return pairs.select("member_no", col("reg_no").alias("rival_reg_no"), "visits")


def _count_shared_members(rival_visits: DataFrame, group_key: str) -> DataFrame:
    return rival_visits.groupBy(group_key, "rival_reg_no").agg(
        count("*").alias("n_shared"), F.sum("visits").alias("rival_visits")
    )


def _keep_top_rivals(
    shared_counts: DataFrame, partition_key: str, top_n: int
) -> DataFrame:
    rank_window = Window.partitionBy(partition_key).orderBy(
        *map(desc, _METRIC_COLUMNS), "rival_reg_no"
    )
    ranked = shared_counts.withColumn("rank_no", row_number().over(rank_window))
    return ranked.filter(col("rank_no") <= top_n)
