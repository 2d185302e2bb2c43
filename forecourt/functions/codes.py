"""Station and area code expressions.

Codes are strings. An area code shorter than the requested prefix is returned unchanged.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, ltrim, nullif, substring, trim

from forecourt.functions.numeric import ColumnOrName

PROVINCE_WIDTH = 2
DISTRICT_WIDTH = 5


def province_code(area_code: ColumnOrName) -> Column:
    return substring(area_code, 1, PROVINCE_WIDTH)


def district_code(area_code: ColumnOrName) -> Column:
    return substring(area_code, 1, DISTRICT_WIDTH)


def normalize_code(code: ColumnOrName) -> Column:
    """Strip surrounding spaces and leading zeros, as spreadsheets do. Empty results become null."""
    return nullif(ltrim(trim(code), lit("0")), lit(""))
