"""Data quality checks that run before training or scoring."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from forecourt import schemas
from forecourt.operators.quality import with_validation_errors
from forecourt.runtime import run_in_parallel
from forecourt.sources.tables import Table

log = logging.getLogger(__name__)


def validate_usage(
    usage: DataFrame, clean_table: Table, quarantine_table: Table
) -> DataFrame:
    """Split usage into clean and quarantine tables, and return the quarantined rows with ``reasons``."""
    validated = with_validation_errors(schemas.conform(usage, schemas.USAGE, "usage"))
    is_valid = col("reasons") == ""
    outputs = [
        (quarantine_table, validated.filter(~is_valid)),
        (clean_table, validated.filter(is_valid).drop("reasons")),
    ]
    quarantined, _ = run_in_parallel(
        usage.sparkSession, lambda output: output[0].replace(output[1]), outputs
    )
    return quarantined


def log_shape(df: DataFrame, name: str, n_dropped: int = 0) -> dict[str, int]:
    """Log and return the row and column counts, including ``n_dropped`` columns already dropped."""
    shape = {"n_rows": df.count(), "n_columns": len(df.columns) + n_dropped}
    log.info("%s has %d rows and %d columns", name, *shape.values())
    return shape
