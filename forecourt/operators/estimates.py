"""Approximate metrics from sketches and samples, for when exact counts or sorts cost too much."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from forecourt.axes import LoyaltyForm
from forecourt.functions.dates import month_number, format_year_month
from forecourt.functions.draws import DEFAULT_SEED, uniform
from forecourt.functions.numeric import finite_or_null, safe_divide
from forecourt.months import WINDOW_MONTHS
from forecourt.operators.eligibility import DEFAULT_ELIGIBILITY_RULE, EligibilityRule
from forecourt.operators.features import derive_features, has_all_features
from forecourt.operators.forest import Forest
from forecourt.operators.reshape import aggregate_as_rows, explode_records
from forecourt.operators.scoring import score
from forecourt.operators.shares import compute_label_means, unpivot_label_means
from forecourt.operators.stations import with_district
from forecourt.operators.visits import visits

# A HyperLogLog sketch with 2**13 registers takes at most 8 KB; its standard error is about 1.1%.
SKETCH_LOG_SIZE = 13

# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def estimate_station_member_counts(
    usage_df: DataFrame, rule: EligibilityRule = DEFAULT_ELIGIBILITY_RULE
) -> DataFrame:
    """Count rows and estimate distinct customers and repeat customers for each station."""
    return (
        usage_df.filter(col("reg_no").isNotNull())
        .groupBy("reg_no")
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_estimate(_member_sketch(lit(True))).alias("n_members"),
            hll_sketch_estimate(_member_sketch(rule.holds())).alias("n_repeat_members"),
        )
    )


def estimate_share_quantiles(
    labelled_df: DataFrame, percentiles: Sequence[int] = (25, 50, 75)
) -> DataFrame:
    """Estimate quantiles of the station shares for each axis."""
    return (
        unpivot_label_means(compute_label_means(labelled_df), keep=[])
        .groupBy("axis")
        .agg(
            count("*").alias("n_stations"),
            _approx_quantiles(col("share"), percentiles).alias("found"),
        )
        .select("axis", "n_stations", _explode_quantiles("found", percentiles))
        .select("axis", "pct", "n_stations", "estimate")
    )


def estimate_district_quantiles(
    usage_df: DataFrame,
    stations_df: DataFrame,
    measures: Sequence[str] = ("app_cnt", "avg_app_amt", "avg_oil_amt", "avg_oil_prc"),
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
) -> DataFrame:
    """Estimate quantiles per district and measure, using the finite values of all usage rows."""
    district_df = (
        with_district(usage_df, stations_df, spread_by="app_cnt")
        .withColumns({name: finite_or_null(name) for name in measures})
        .groupBy("gungu_cd")
        .agg(
            *(count(name).alias(f"n_{name}") for name in measures),
            *(
                _approx_quantiles(col(name), percentiles).alias(name)
                for name in measures
            ),
        )
    )
    exploded_measures = explode_records(
        {"measure": name, "n_values": col(f"n_{name}"), "found": col(name)}
        for name in measures
    )
    return (
        district_df.select("gungu_cd", exploded_measures)
        .filter(col("n_values") > 0)
        .select("*", _explode_quantiles("found", percentiles))
        .select("gungu_cd", "measure", "pct", "n_values", "estimate")
    )


def summarize_district_months(
    approvals_df: DataFrame, stations_df: DataFrame
) -> DataFrame:
    """Compute the visit count and a mergeable HLL member sketch per district and month."""
    return (
        with_district(
            visits(approvals_df),
            stations_df,
            spread_by="approval_id",
            like=approvals_df,
        )
        .groupBy("gungu_cd", month_number("approved_at").alias("month_no"))
        .agg(
            format_year_month(F.min("approved_at")).alias("ym"),
            count("*").alias("app_cnt"),
            _member_sketch(lit(True)).alias("members"),
        )
    )


def estimate_rolling_members(summaries_df: DataFrame) -> DataFrame:
    """Roll up ``summarize_district_months`` into visits and distinct members per usage window."""
    window = (
        Window.partitionBy("gungu_cd")
        .orderBy("month_no")
        .rangeBetween(1 - WINDOW_MONTHS, 0)
    )
    return summaries_df.select(
        "gungu_cd",
        "ym",
        F.sum("app_cnt").over(window).alias("app_cnt"),
        hll_sketch_estimate(hll_union_agg("members").over(window)).alias("n_members"),
    )


def estimate_shares_from_sample(
    usage_df: DataFrame,
    forests: Sequence[Forest],
    fraction: float = 0.1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate each axis's overall share of class 1 rows by scoring a random sample of members.

    Sampling keeps all of a member's rows, so their loyalty ratio matches that of a full run.
    """
    axes = [forest.axis for forest in forests]
    non_null_df = usage_df.filter(col("member_no").isNotNull())
    sample_counts_df = (
        score(
            non_null_df.filter(uniform("sample", seed, "member_no") < fraction), forests
        )
        .groupBy("member_no")
        .agg(
            *(count(axis.label_column).alias(f"rows_{axis.name}") for axis in axes),
            *(F.sum(axis.label_column).alias(f"ones_{axis.name}") for axis in axes),
        )
    )
    return aggregate_as_rows(
        _flag_scorable_members(non_null_df, forests).unionByName(
            sample_counts_df, allowMissingColumns=True
        ),
        (
            {
                "axis": name,
                "n_members": count_if(f"in_{name}"),
                "n_sampled": count_if(col(f"rows_{name}") > 0),
                "estimate": safe_divide(F.sum(f"ones_{name}"), F.sum(f"rows_{name}")),
            }
            for name in (axis.name for axis in axes)
        ),
    )


def _flag_scorable_members(usage_df: DataFrame, forests: Sequence[Forest]) -> DataFrame:
    """Flag each member with ``in_<axis>`` if a full run would score any of their rows on that axis.

    No join with member totals is needed, because it only matters that the total is non-zero.
    """

    def is_scorable(forest: Forest) -> Column:
        has_valid_row = bool_or(
            DEFAULT_ELIGIBILITY_RULE.holds() & has_all_features(forest.axis)
        )
        return (
            has_valid_row & (F.sum("app_cnt") != 0)
            if forest.needs_member_totals
            else has_valid_row
        )

    features_df = derive_features(
        usage_df, [forest.axis for forest in forests], LoyaltyForm.PAIR
    )
    return features_df.groupBy("member_no").agg(
        *(is_scorable(f).alias(f"in_{f.axis.name}") for f in forests)
    )


def _member_sketch(condition: Column) -> Column:
    """Build an HLL sketch of matching member IDs, hashed first because HLL skips empty strings."""
    member_hash = when(condition & col("member_no").isNotNull(), xxhash64("member_no"))
    return hll_sketch_agg(member_hash, SKETCH_LOG_SIZE)


def _approx_quantiles(value: Column, percentiles: Sequence[int]) -> Column:
    return percentile_approx(
        value, [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )


def _explode_quantiles(quantiles_col: str, percentiles: Sequence[int]) -> Column:
    return explode_records(
        {"pct": p, "estimate": col(quantiles_col)[i]} for i, p in enumerate(percentiles)
    )
