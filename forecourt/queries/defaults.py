"""Default periods, model versions and output locations for the predefined queries."""

from pyspark.sql import SparkSession

from forecourt.runtime import make_scratch_path
from forecourt.sources.models import ModelStore
from forecourt.sources.tables import CatalogTable, ParquetTable

# The last month in the input usage table.
USAGE_MONTH = "202011"

# The current and previous versions of the published forests.
CURRENT_VERSION = "202011"
PREVIOUS_VERSION = "202005"

# The month range of the payment-level data, and the first month with a complete usage window.
FIRST_PAYMENT_MONTH = "202012"
FIRST_FULL_WINDOW_MONTH = "202105"
LAST_PAYMENT_MONTH = "202107"


def create_scratch_table(spark: SparkSession, name: str) -> ParquetTable:
    return ParquetTable(spark, make_scratch_path(spark, name))


def create_catalog_table(spark: SparkSession, name: str) -> CatalogTable:
    return CatalogTable(spark, name, make_scratch_path(spark, name))


def create_model_store(spark: SparkSession) -> ModelStore:
    return ModelStore(spark, make_scratch_path(spark, "models"))
