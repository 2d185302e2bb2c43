"""Detection of new repeat customers in the payment stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from forecourt.operators.first_eligible import first_eligible_visit, with_running_totals
from forecourt.operators.joins import filter_to_matching_keys
from forecourt.operators.visits import visits
from forecourt.runtime import cached
from forecourt.schemas import PAIR
from forecourt.sources.keyed_table import KeyedTable
from forecourt.streaming.batch_log import BatchLog, key_bucket
from forecourt.streaming.job import PaymentJob

_VISIT_SCHEMA = {
    **dict.fromkeys(PAIR, "string"),
    "approval_id": "bigint",
    "approved_at": "timestamp_ntz",
}
_LOG_SCHEMA = {**_VISIT_SCHEMA, "oil_ml": "bigint"}
_QUALIFYING_VISIT_SCHEMA = {**_VISIT_SCHEMA, "app_cnt": "bigint"}


class EligibilityTracker(PaymentJob):
    """Maintains each pair's first qualifying visit, updating or deleting it as late visits arrive.

    Any past visit can become relevant again, and a hot key's visits would not fit in one state
    value. Visits are therefore stored in a log, and each batch recomputes only the station-member
    pairs it contains.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._visits = BatchLog(
            spark, f"{folder}/visits", _LOG_SCHEMA, key_bucket(*PAIR)
        )
        self.table = KeyedTable(
            spark, f"{folder}/table", _QUALIFYING_VISIT_SCHEMA, PAIR
        )

    def write_payments(self, payments_df: DataFrame, batch_no: int) -> None:
        incoming_df = visits(payments_df).select(*_LOG_SCHEMA)
        self._visits.append(incoming_df, batch_no)
        history_df = filter_to_matching_keys(
            self._visits.before(batch_no, incoming_df), incoming_df, PAIR, "approval_id"
        )
        with cached(incoming_df.union(history_df)) as affected_df:
            updates_df = (
                with_running_totals(affected_df)
                .groupBy(*PAIR)
                .agg(first_eligible_visit().alias("visit"))
                .select(*PAIR, "visit.*")
            )
            self.table.merge(
                updates_df, batch_no, delete_when=col("approval_id").isNull()
            )

    def read(self) -> DataFrame:
        return self.table.read()
