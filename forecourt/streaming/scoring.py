"""Customer classification on streaming usage rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnotnull

from forecourt.axes import CLASSES, REGULAR
from forecourt.errors import ModelError
from forecourt.functions.labels import positive_class_share, reaches_cutoff
from forecourt.operators.forest import Forest
from forecourt.operators.scoring import score_by_axis
from forecourt.schemas import PAIR
from forecourt.sources.keyed_table import KeyedTable
from forecourt.sources.tables import PartitionedTable
from forecourt.streaming.job import StreamJob
from forecourt.streaming.loyalty import LoyaltyLog

_KEY_SCHEMA = dict.fromkeys(PAIR, "string")
_SCORES_SCHEMA = {
    **_KEY_SCHEMA,
    "axis": "string",
    "probability": "double",
    "predicted": "int",
    "batch_no": "bigint",
}
_LOYAL_COUNTS_SCHEMA = {
    "reg_no": "string",
    **dict.fromkeys(REGULAR.count_columns, "bigint"),
}


class UsageScoring(StreamJob):
    """Appends each eligible row's predicted class on the axes that use only row-level features."""

    def __init__(self, spark: SparkSession, folder: str, forests: Sequence[Forest]):
        super().__init__(spark, folder)
        if any(forest.needs_member_totals for forest in forests):
            raise ModelError(
                "loyalty depends on a member's other rows; use LoyalShare for it"
            )
        self.forests = forests
        self.table = PartitionedTable(
            spark, f"{folder}/table", _SCORES_SCHEMA, "batch_no"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return score_by_axis(stream_df, self.forests, keep=PAIR)

    def write_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        self.table.partition(batch_no).replace(batch_df)

    def read(self) -> DataFrame:
        return self.table.read().drop("batch_no")


class LoyalShare(StreamJob):
    """Incrementally maintains each station's counts of loyal and ordinary members.

    A new row changes its member's total, which may change their class at every station they use.
    Each batch classifies its members' rows under both their old and their new total, and adds
    the delta to the station counts. Other members are not rescored.
    """

    def __init__(self, spark: SparkSession, folder: str, forest: Forest):
        super().__init__(spark, folder)
        if not forest.needs_member_totals:
            raise ModelError(
                "LoyalShare needs a loyalty forest trained on member totals"
            )
        self.forest = forest
        self._loyalty = LoyaltyLog(spark, f"{folder}/rows")
        self.table = KeyedTable(
            spark, f"{folder}/table", _LOYAL_COUNTS_SCHEMA, ["reg_no"]
        )

    def write_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        with self._loyalty.restated(batch_df, batch_no) as restated_df:
            self.table.add(
                self._count_changes(restated_df.filter(isnotnull("reg_no"))), batch_no
            )

    def read(self) -> DataFrame:
        share = positive_class_share(*REGULAR.count_columns)
        return self.table.read().withColumn(REGULAR.share_column, share)

    def _count_changes(self, restated_df: DataFrame) -> DataFrame:
        """Return count deltas per station and member: 1 for entering a class, -1 for leaving it."""
        classified_df = restated_df.withColumn(
            "label", reaches_cutoff(self.forest.probability())
        )

        def has_label(label: int, is_now: bool) -> Column:
            n_rows = count_if((col("label") == label) & (col("is_now") == is_now))
            return (n_rows > 0).cast("bigint")

        return classified_df.groupBy(*PAIR).agg(
            *(
                (has_label(label, is_now=True) - has_label(label, is_now=False)).alias(
                    name
                )
                for label, name in zip(CLASSES, REGULAR.count_columns)
            )
        )
