"""Station master data: districts, changes over time and coverage of the usage table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from forecourt.functions.codes import normalize_code, district_code
from forecourt.functions.numeric import total
from forecourt.operators.eligibility import DEFAULT_ELIGIBILITY_RULE, EligibilityRule
from forecourt.operators.joins import lookup


def get_station_listings(stations: DataFrame) -> DataFrame:
    """Return every station master row with its district, preserving duplicates."""
    return stations.select(
        "reg_no", "h_code", district_code("h_code").alias("gungu_cd")
    )


def get_station_areas(stations: DataFrame) -> DataFrame:
    """Deduplicate to one row per station, keeping the smallest area code on conflict."""
    valid_stations = stations.filter(col("reg_no").isNotNull())
    return valid_stations.groupBy("reg_no").agg(F.min("h_code").alias("h_code"))


def get_station_districts(stations: DataFrame) -> DataFrame:
    """Return one row per station that has a district."""
    with_area_code = stations.filter(col("h_code").isNotNull())
    return get_station_listings(get_station_areas(with_area_code)).drop("h_code")


def with_district(
    df: DataFrame,
    stations: DataFrame,
    spread_by: str,
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Add ``gungu_cd`` without join fan-out. By default, rows with no district are dropped."""
    return lookup(df, get_station_districts(stations), ["reg_no"], spread_by, how, like)


def coverage(
    usage: DataFrame,
    stations: DataFrame,
    rule: EligibilityRule = DEFAULT_ELIGIBILITY_RULE,
) -> DataFrame:
    """Return the report coverage status and sales of each station in either table."""
    usage_rows = usage.select("reg_no", "app_amt", rule.holds().alias("is_eligible"))
    listing_rows = stations.select("reg_no", lit(True).alias("is_listing"))
    status = (
        when(col("n_listings") == 0, "unlisted")
        .when(col("n_rows") == 0, "no_usage")
        .when(col("n_eligible") == 0, "none_eligible")
        .when(col("n_listings") > 1, "repeated")
        .otherwise("ok")
    )
    return (
        usage_rows.unionByName(listing_rows, allowMissingColumns=True)
        .filter(col("reg_no").isNotNull())
        .groupBy("reg_no")
        .agg(
            count("is_listing").alias("n_listings"),
            count_if(col("is_listing").isNull()).alias("n_rows"),
            count_if("is_eligible").alias("n_eligible"),
            total("app_amt").alias("app_amt"),
        )
        .withColumn("status", status)
    )


def suggest_station_code_repairs(usage: DataFrame, stations: DataFrame) -> DataFrame:
    """Find unlisted codes that match exactly one station, ignoring whitespace and leading zeros.

    Sales under these codes are missing from the report. This only suggests corrections for the
    data owner; it does not apply them.
    """
    normalized_code = normalize_code("reg_no").alias("bare")
    unambiguous = (
        stations.groupBy(normalized_code)
        .agg(F.min("reg_no").alias("listed_reg_no"), F.max("reg_no").alias("other"))
        .filter("listed_reg_no = other")
    )
    unlisted = (
        coverage(usage, stations)
        .filter("status = 'unlisted'")
        .select("*", normalized_code)
    )
    repairs = unlisted.join(unambiguous, "bare")
    return repairs.select("reg_no", "listed_reg_no", "n_rows", "n_eligible", "app_amt")
