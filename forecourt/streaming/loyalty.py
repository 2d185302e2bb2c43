"""Loyalty features for streaming usage, where a new row changes its member's earlier ratios."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when

from forecourt.axes import REGULAR
from forecourt.functions.numeric import safe_divide
from forecourt.operators.eligibility import DEFAULT_ELIGIBILITY_RULE
from forecourt.operators.features import has_all_features
from forecourt.operators.joins import lookup, filter_to_matching_keys
from forecourt.operators.reshape import explode_records
from forecourt.runtime import cached
from forecourt.schemas import PAIR, USAGE
from forecourt.streaming.batch_log import BatchLog, key_bucket

_LOG_SCHEMA = {
    **{
        name: USAGE[name]
        for name in (*PAIR, "app_cnt", "use_reg_cnt", "max_reg_use_cnt")
    },
    "is_eligible": "boolean",
    "batch_no": "bigint",
}


class LoyaltyLog:
    """Stores each member's usage history, so a batch recomputes only the members it affects."""

    def __init__(self, spark: SparkSession, path: str):
        self._log = BatchLog(spark, path, _LOG_SCHEMA, key_bucket("member_no"))

    @contextmanager
    def restated(self, batch_df: DataFrame, batch_no: int) -> Iterator[DataFrame]:
        """Log the batch and yield before and after images of its members' valid, eligible rows.

        ``is_now`` is true for the after image, and ``batch_no`` is the batch the row arrived in.
        """
        metadata_columns = {
            "is_eligible": DEFAULT_ELIGIBILITY_RULE.holds(),
            "batch_no": lit(batch_no).cast("bigint"),
        }
        incoming_df = (
            batch_df.filter(isnotnull("member_no"))
            .withColumns(metadata_columns)
            .select(*_LOG_SCHEMA)
        )
        self._log.append(incoming_df, batch_no)
        history_df = filter_to_matching_keys(
            self._log.before(batch_no, incoming_df),
            incoming_df,
            ["member_no"],
            "reg_no",
        )
        is_historical = col("batch_no") < batch_no
        before_and_after = explode_records(
            [
                {"is_now": False, "total": when(is_historical, col("old_total"))},
                {"is_now": True, "total": col("new_total")},
            ]
        )
        with cached(incoming_df.union(history_df)) as usage_df:
            totals_df = usage_df.groupBy("member_no").agg(
                F.sum(when(is_historical, col("app_cnt"))).alias("old_total"),
                F.sum("app_cnt").alias("new_total"),
            )
            yield (
                lookup(
                    usage_df.filter("is_eligible"),
                    totals_df,
                    ["member_no"],
                    "reg_no",
                    how="inner",
                )
                .select("*", before_and_after)
                .withColumn(REGULAR.anchor, safe_divide("max_reg_use_cnt", "total"))
                .filter(has_all_features(REGULAR))
            )
