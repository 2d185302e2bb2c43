"""Model evaluation: confusion matrices, cutoff sweeps, version comparison and feature drift."""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    floor,
    greatest,
    least,
    lit,
    ln,
    when,
)

from forecourt.axes import AXES, CLASSES, FULL, Axis
from forecourt.functions.labels import reaches_cutoff
from forecourt.functions.numeric import total
from forecourt.operators.eligibility import DEFAULT_ELIGIBILITY_RULE
from forecourt.operators.features import build_axis_features, select_axis
from forecourt.operators.forest import Forest
from forecourt.operators.medians import share_median
from forecourt.operators.reshape import explode_records, explode_by_axis
from forecourt.operators.scoring import build_scoring_features, score_by_axis
from forecourt.operators.segments import fit_segments
from forecourt.runtime import materialize, create_small_df

DRIFT_BINS = 10


def confusion_counts(predictions_df: DataFrame, axes: Sequence[Axis]) -> DataFrame:
    """Sum ``weight`` as ``n_rows`` per ``axis``, ``actual`` and ``predicted``, keeping zeros."""
    all_cells_df = create_small_df(
        predictions_df.sparkSession,
        product([axis.name for axis in axes], CLASSES, CLASSES, [0]),
        "axis string, actual int, predicted int, weight bigint",
    )
    return (
        predictions_df.select(*all_cells_df.columns)
        .union(all_cells_df)
        .groupBy("axis", "actual", "predicted")
        .agg(F.sum("weight").alias("n_rows"))
    )


def format_confusion_table(counts_df: DataFrame) -> DataFrame:
    """Pivot counts into ``actual_1`` and ``actual_0``, with one row per axis and ``predicted``."""
    return counts_df.groupBy("axis", "predicted").agg(
        *(
            total(when(col("actual") == label, col("n_rows"))).alias(f"actual_{label}")
            for label in reversed(CLASSES)
        )
    )


def sweep_cutoffs(
    usage_df: DataFrame,
    forests: Sequence[Forest],
    cutoff_pcts: Sequence[int] = (50, 60, 70, 80, 90, 95, 100),
) -> DataFrame:
    """Compute the class 1 count and the median station's class 1 share per axis and cutoff.

    Rows are scored and aggregated once; only the per-station counts are exploded per cutoff.
    """
    probability = col("probability")
    count_aggs = [count("*").alias("n_rows")]
    for pct in cutoff_pcts:
        count_aggs.append(count_if(probability >= pct / 100).alias(f"from_{pct}"))
        count_aggs.append(count_if(probability == pct / 100).alias(f"at_{pct}"))
    scores_df = score_by_axis(usage_df, forests, keep=["reg_no"])
    station_counts_df = materialize(
        scores_df.groupBy("reg_no", "axis").agg(*count_aggs)
    ).select(
        "reg_no",
        "axis",
        "n_rows",
        explode_records(
            {
                "cutoff_pct": p,
                "n_class_1": col(f"from_{p}"),
                "n_on_cutoff": col(f"at_{p}"),
            }
            for p in cutoff_pcts
        ),
    )
    group_cols = ["axis", "cutoff_pct"]
    share = when(col("reg_no").isNotNull(), col("n_class_1") / col("n_rows"))
    medians_df = share_median(
        station_counts_df.withColumn("share", share), group_cols, "share"
    )
    all_groups_df = create_small_df(
        usage_df.sparkSession,
        product([forest.axis.name for forest in forests], cutoff_pcts),
        "axis string, cutoff_pct int",
    )
    return (
        all_groups_df.unionByName(station_counts_df, allowMissingColumns=True)
        .unionByName(medians_df, allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(
            *(
                total(name).alias(name)
                for name in ("n_rows", "n_class_1", "n_on_cutoff")
            ),
            F.max("median").alias("median_share"),
        )
    )


def compare_versions(
    usage_df: DataFrame, old_forests: Sequence[Forest], new_forests: Sequence[Forest]
) -> DataFrame:
    """Count customers whose label differs between two model versions, per station and axis."""
    old_by_axis, new_by_axis = (
        {forest.axis: forest for forest in forests}
        for forests in (old_forests, new_forests)
    )
    scores_df = explode_by_axis(
        build_scoring_features(usage_df, [*old_forests, *new_forests]).filter(
            col("reg_no").isNotNull()
        ),
        new_by_axis,
        lambda axis: {
            "p_old": old_by_axis[axis].probability(),
            "p_new": new_by_axis[axis].probability(),
        },
        keep=["reg_no"],
    )
    old_label = reaches_cutoff("p_old")
    new_label = reaches_cutoff("p_new")
    return (
        scores_df.filter(col("p_new").isNotNull())
        .groupBy("reg_no", "axis")
        .agg(
            count("*").alias("n_rows"),
            F.sum(old_label).alias("n_old"),
            F.sum(new_label).alias("n_new"),
            count_if(new_label > old_label).alias("n_gained"),
            count_if(new_label < old_label).alias("n_lost"),
            avg(F.abs(col("p_new") - col("p_old"))).alias("mean_abs_shift"),
        )
    )


def compute_cluster_agreement(
    usage_df: DataFrame, versions: Mapping[str, Sequence[Forest]]
) -> DataFrame:
    """Compute each version's per-axis agreement with clusters newly fitted on ``usage_df``."""
    forests = [forest for version in versions.values() for forest in version]
    axes = [axis for axis in AXES if any(forest.axis == axis for forest in forests)]
    segments = fit_segments(build_scoring_features(usage_df, forests), axes)

    def predict_axis(axis: Axis) -> DataFrame:
        version_predictions = explode_records(
            {"model_ym": ym, "predicted": reaches_cutoff(forest.probability())}
            for ym, version in versions.items()
            for forest in version
            if forest.axis == axis
        )
        actual = segments.class_of_row(axis).alias("actual")
        return select_axis(segments.points, axis).select(
            "axis", "weight", actual, version_predictions
        )

    def weighted_count_if(condition: str) -> Column:
        return total(when(expr(condition), col("weight")))

    return (
        reduce(DataFrame.union, map(predict_axis, axes))
        .groupBy("model_ym", "axis")
        .agg(
            F.sum("weight").alias("n_rows"),
            weighted_count_if("predicted < actual").alias("n_missed"),
            weighted_count_if("predicted > actual").alias("n_extra"),
            (weighted_count_if("predicted = actual") / F.sum("weight")).alias(
                "agreement"
            ),
        )
    )


def compute_feature_drift(
    old_usage_df: DataFrame, new_usage_df: DataFrame
) -> DataFrame:
    """Compute anchor feature histograms for two periods, with each bin's PSI term.

    The terms sum to the population stability index (PSI). Bins span 0 to 1 for ratios and 0 to
    the maximum eligible fill for litres; out-of-range values are clamped to the outer bins.
    Add-one smoothing keeps the logarithm defined for empty bins.
    """

    def compute_bin_position(axis: Axis) -> dict[str, Column]:
        anchor = col(axis.anchor)
        bin_width_litres = DEFAULT_ELIGIBILITY_RULE.max_fill / DRIFT_BINS
        return {
            "position": (
                anchor / bin_width_litres if axis == FULL else anchor * DRIFT_BINS
            )
        }

    def assign_bins(usage_df: DataFrame, period: str) -> DataFrame:
        bin_index = least(greatest(floor("position"), lit(0)), lit(DRIFT_BINS - 1))
        positions_df = explode_by_axis(
            build_axis_features(usage_df), AXES, compute_bin_position
        ).dropna()
        return positions_df.select("axis", bin_index.cast("int"), lit(period))

    def smoothed_share(count_col: str) -> Column:
        return (col(count_col) + 1) / (
            F.sum(count_col).over(Window.partitionBy("axis")) + DRIFT_BINS
        )

    all_bins_df = create_small_df(
        old_usage_df.sparkSession,
        product([axis.name for axis in AXES], range(DRIFT_BINS), [None]),
        "axis string, bin_no int, period string",
    )
    p = smoothed_share("n_old")
    q = smoothed_share("n_new")
    return (
        all_bins_df.union(assign_bins(old_usage_df, "old"))
        .union(assign_bins(new_usage_df, "new"))
        .groupBy("axis", "bin_no")
        .agg(
            *(
                count_if(col("period") == period).alias(f"n_{period}")
                for period in ("old", "new")
            )
        )
        .withColumn("psi_term", (q - p) * ln(q / p))
    )
