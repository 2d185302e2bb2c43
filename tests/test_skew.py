"""Test that skew-handling operators return complete, exact results and balance the load."""

import random
import statistics
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id, xxhash64

from forecourt.operators.joins import (
    as_of_join,
    lookup,
    bloom_semi_join,
    bloom_anti_join,
)
from forecourt.operators.rivals import find_top_rivals
from forecourt.operators.shares import top_stations_by_district
from forecourt.queries.reports_sql import STATION_SHARED_CUSTOMERS
from forecourt.runtime import create_small_df
from forecourt.sources.inputs import Inputs
from tests.builders import get_physical_plan
from tests.compare import assert_rows_equal, assert_tables_equal, run_sql


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
@pytest.mark.parametrize("other", ["id", "0"], ids=["varied rows", "copies"])
def test_lookup_distributes_hot_key_across_partitions(
    spark, configure, no_broadcast, hot_key, other
):
    configure("spark.sql.adaptive.enabled", False)
    skewed_df = spark.range(0, 20_000, 1, 32).selectExpr(
        f"if(id % 2 = 0, {hot_key}, id) AS key", f"{other} AS other"
    )
    lookup_df = spark.range(15_000).selectExpr("id AS key", "id * 2 AS value")
    joined_df = lookup(skewed_df, lookup_df, ["key"], spread_by="other")
    assert_tables_equal(joined_df, skewed_df.join(lookup_df, "key", "left"))
    (max_partition_rows,) = (
        joined_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()
    )
    assert max_partition_rows < 20_000 / 4


def test_lookup_handles_empty_input(spark, no_broadcast):
    empty_df = spark.range(5).filter("id < 0").withColumn("other", lit(1))
    assert lookup(empty_df, spark.range(5), ["id"], spread_by="other").count() == 0


def test_as_of_join_matches_brute_force_search(spark):
    rng = random.Random(2)

    def random_timestamp():
        return datetime(1969, 12, 31, 20) + timedelta(minutes=5 * rng.randrange(100))

    events = [
        (rng.choice("aaabc"), random_timestamp(), event_id) for event_id in range(400)
    ]
    updates = [
        (rng.choice("aaabd"), random_timestamp(), update_id, f"v{update_id}")
        for update_id in range(60)
    ]
    expected = []
    for key, event_time, event_id in events:
        prior_updates = [
            update for update in updates if update[0] == key and update[1] <= event_time
        ]
        expected.append(
            (
                key,
                event_time,
                event_id,
                max(prior_updates)[3] if prior_updates else None,
            )
        )
    actual_df = as_of_join(
        create_small_df(spark, events, "key string, at timestamp_ntz, no int"),
        create_small_df(
            spark, updates, "key string, at timestamp_ntz, id int, value string"
        ),
        key="key",
        at="at",
        order="id",
        value="value",
    )
    assert_rows_equal(actual_df, expected)


@pytest.mark.parametrize("limit", [0, 3, 15])
def test_top_rivals_do_not_depend_on_hot_member_threshold(
    spark, awkward_dir, no_broadcast, limit
):
    rivals_df = find_top_rivals(
        Inputs(spark, awkward_dir).usage, max_ordinary_stations=limit
    )
    assert_tables_equal(rivals_df, run_sql(STATION_SHARED_CUSTOMERS, awkward_dir))


def test_top_rivals_avoid_self_join_explosion_for_hot_member(spark):
    usage_df = spark.range(50_000).selectExpr(
        "lpad(id, 5, '0') AS reg_no",
        "'fleet' AS member_no",
        "6 + id AS app_cnt",
        "40D AS avg_oil_amt",
    )
    top_rival_counts_df = (
        find_top_rivals(usage_df).filter("rank_no = 1").groupBy("rival_reg_no").count()
    )
    assert_rows_equal(top_rival_counts_df, [("49999", 49_999), ("49998", 1)])


def test_top_stations_apply_window_group_limit_before_shuffle(small):
    plan = get_physical_plan(top_stations_by_district(small.labels, small.stations))
    assert "row_number(), 3, Partial" in plan


def test_bloom_semi_and_anti_joins_split_rows_without_loss(spark):
    left_df = spark.range(1000)
    right_df = spark.range(0, 2000, 100)
    key_hash = xxhash64("id")
    candidate_ids = [
        row.id for row in bloom_semi_join(left_df, right_df, key_hash).collect()
    ]
    unmatched_ids = [
        row.id for row in bloom_anti_join(left_df, right_df, key_hash).collect()
    ]
    assert sorted(candidate_ids + unmatched_ids) == list(range(1000))
    assert set(range(0, 1000, 100)) <= set(candidate_ids) and len(candidate_ids) < 20
