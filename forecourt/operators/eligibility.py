"""Customer eligibility filtering and statistics on the rows it excludes."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from forecourt import schemas
from forecourt.functions.numeric import nan_to_null, safe_divide, total
from forecourt.operators.reshape import aggregate_as_rows


@dataclass(frozen=True)
class EligibilityRule:
    """Inclusive thresholds for a station's repeat customers with a plausible mean fill (litres)."""

    min_visits: int = 6
    min_fill: float = 8
    max_fill: float = 80

    def holds(self) -> Column:
        """Return the eligibility predicate for usage rows. Null and NaN values do not pass."""
        return self.admits(col("app_cnt"), col("avg_oil_amt"))

    def admits(self, visit_count: Column, mean_fill: Column) -> Column:
        return (visit_count >= self.min_visits) & mean_fill.between(
            self.min_fill, self.max_fill
        )


DEFAULT_ELIGIBILITY_RULE = EligibilityRule()


def filter_eligible_rows(
    usage_df: DataFrame, rule: EligibilityRule = DEFAULT_ELIGIBILITY_RULE
) -> DataFrame:
    """Filter to eligible rows and replace NaN with null."""
    double_cols = [name for name, dtype in usage_df.dtypes if dtype == "double"]
    return usage_df.filter(rule.holds()).withColumns(
        {name: nan_to_null(name) for name in double_cols}
    )


def select_training_columns(usage_df: DataFrame) -> DataFrame:
    """Enforce the 16-column usage schema and select the 13 columns used by the models."""
    return schemas.conform(usage_df, schemas.USAGE, "usage").drop(
        *schemas.UNUSED_IN_TRAINING
    )


def compute_eligibility_funnel(
    usage_df: DataFrame, rule: EligibilityRule = DEFAULT_ELIGIBILITY_RULE
) -> DataFrame:
    """Count each station's rows by first failed check and compute its eligible share of sales."""
    visit_count = col("app_cnt")
    mean_fill = nan_to_null("avg_oil_amt")
    stages = {
        "n_unknown": visit_count.isNull() | mean_fill.isNull(),
        "n_few_visits": visit_count < rule.min_visits,
        "n_small_fill": mean_fill < rule.min_fill,
        "n_large_fill": mean_fill > rule.max_fill,
        "n_eligible": lit(True),
    }
    stage = coalesce(
        *(when(condition, i) for i, condition in enumerate(stages.values()))
    )
    eligible_amount = total(when(rule.holds(), col("app_amt")))
    return (
        usage_df.filter(col("reg_no").isNotNull())
        .withColumn("stage", stage)
        .groupBy("reg_no")
        .agg(
            count("*").alias("n_rows"),
            *(count_if(col("stage") == i).alias(name) for i, name in enumerate(stages)),
            safe_divide(eligible_amount, total("app_amt")).alias("eligible_amt_share"),
        )
    )


def sweep_thresholds(
    usage_df: DataFrame,
    min_visits: Sequence[int] = (2, 4, 6, 8, 12),
    max_fills: Sequence[int] = (60, 80, 100),
) -> DataFrame:
    """Compute row, distinct member, distinct station and sales totals per threshold combination.

    Rows are not exploded per combination. A member or station qualifies if and only if its row
    with the most visits within the fill limit does, so one maximum per fill limit is enough.
    """
    predicates = {
        (visits, fill): replace(
            DEFAULT_ELIGIBILITY_RULE, min_visits=visits, max_fill=fill
        ).holds()
        for visits, fill in product(min_visits, max_fills)
    }

    def aggregate_by_threshold(
        df: DataFrame, build_aggs: Callable[[int, int], dict[str, Column]]
    ) -> DataFrame:
        return aggregate_as_rows(
            df,
            (
                {"min_visits": v, "max_fill": f, **build_aggs(v, f)}
                for v, f in predicates
            ),
        )

    candidates_df = usage_df.filter(predicates[min(min_visits), max(max_fills)])
    max_visit_aggs = [
        F.max(when(col("avg_oil_amt") <= fill, col("app_cnt"))).alias(f"up_to_{fill}")
        for fill in max_fills
    ]

    def count_distinct(key_col: str, output_col: str) -> DataFrame:
        max_visits_df = (
            candidates_df.filter(col(key_col).isNotNull())
            .groupBy(key_col)
            .agg(*max_visit_aggs)
        )
        return aggregate_by_threshold(
            max_visits_df, lambda v, f: {output_col: count_if(col(f"up_to_{f}") >= v)}
        )

    volume_df = aggregate_by_threshold(
        candidates_df,
        lambda v, f: {
            "n_rows": count_if(predicates[v, f]),
            "app_amt": F.sum(when(predicates[v, f], col("app_amt"))),
        },
    )
    metric_cols = ("n_rows", "n_members", "n_stations", "app_amt")
    return (
        volume_df.unionByName(
            count_distinct("member_no", "n_members"), allowMissingColumns=True
        )
        .unionByName(count_distinct("reg_no", "n_stations"), allowMissingColumns=True)
        .groupBy("min_visits", "max_fill")
        .agg(*(total(name).alias(name) for name in metric_cols))
    )
