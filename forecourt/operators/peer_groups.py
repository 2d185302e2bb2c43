"""Cluster stations into peer groups with a similar customer mix."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit

from forecourt.axes import AXES
from forecourt.functions.draws import DEFAULT_SEED
from forecourt.operators import kmeans
from forecourt.operators.features import FEATURE_SLOTS
from forecourt.operators.seeding import sample_candidates
from forecourt.operators.shares import compute_label_means
from forecourt.runtime import cached, materialize


def assign_peer_groups(
    labelled: DataFrame, k: int = 4, min_labels: int = 10, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Cluster stations with at least ``min_labels`` labels on every axis by their four label shares.

    ``peer_group`` is numbered from 1 by descending size, with ties broken by smallest station code.
    """
    share_columns = [f"{axis.name}_share" for axis in AXES]
    has_enough_labels = least(*(f"{axis.name}_labels" for axis in AXES)) >= min_labels
    station_shares = materialize(
        compute_label_means(labelled)
        .filter(has_enough_labels)
        .select("reg_no", *share_columns)
    )
    if station_shares.isEmpty():
        return station_shares.withColumn("peer_group", lit(None).cast("int"))

    features = [
        col(name).alias(slot) for name, slot in zip(share_columns, FEATURE_SLOTS)
    ]
    weighted_points = station_shares.groupBy(*features).agg(
        count("*").alias("weight"), lit(0).alias("group_no")
    )
    with cached(materialize(weighted_points)) as points:
        (candidates,) = sample_candidates(
            points, kmeans.summarize_groups(points, 1), seed
        )
        init = candidates.good_start(k, np.random.default_rng(seed))
        (clustering,) = kmeans.run_lloyd(points, [init])

    cluster = kmeans.nearest_centre_index(
        [col(name) for name in share_columns], clustering.centres
    )
    clustered = station_shares.withColumn("peer_group", cluster)
    groups = clustered.groupBy("peer_group").agg(-count("*"), F.min("reg_no")).collect()
    sorted_groups = sorted(groups, key=lambda group: group[1:])
    rank_by_cluster = {
        group.peer_group: rank for rank, group in enumerate(sorted_groups, 1)
    }
    return clustered.replace(rank_by_cluster, subset="peer_group")
