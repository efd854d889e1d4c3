"""Queries over the item property history."""

from pyspark.sql import DataFrame, SparkSession

from aislewise.jobs.reports import report_property_statistics
from aislewise.operators import properties, sketches
from aislewise.plans.shared_sql import (
    PROPERTY_FIELDS,
    UTC_DATETIME_STRING,
    valid_records_sql,
)
from aislewise.plans.shop import ShopDataset
from aislewise.schemas import PROPERTIES
from aislewise.sources.feeds import read_feed


def combined_property_history(spark: SparkSession, folder: str) -> DataFrame:
    """Union stored and exported snapshots, keeping duplicates, and add a formatted timestamp."""
    dataset = ShopDataset(spark, folder)
    exported_df = read_feed(
        spark, PROPERTIES, dataset.location("property_csv_lines"), "lines"
    )
    return properties.with_readable_time(dataset.properties().unionByName(exported_df))


COMBINED_PROPERTY_HISTORY_SQL = f"""
SELECT *, {UTC_DATETIME_STRING} AS ts
FROM (FROM item_properties UNION ALL FROM {valid_records_sql("property_csv_lines", PROPERTY_FIELDS)})"""


def distinct_property_values(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate weekly snapshots by item, property and value, with a snapshot count for each."""
    return properties.distinct_values(ShopDataset(spark, folder).properties())


DISTINCT_PROPERTY_VALUES_SQL = """
SELECT itemid, property, value, count(*) AS snapshots FROM item_properties GROUP BY ALL"""


def property_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count snapshots, distinct values, items and property names."""
    return properties.property_profile(distinct_property_values(spark, folder))


PROPERTY_PROFILE_SQL = """
SELECT count(*) AS snapshots, count(DISTINCT (itemid, property, value)) AS distinct_values,
    count(DISTINCT itemid) AS items, count(DISTINCT property) AS properties
FROM item_properties"""


def property_statistics_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return summary statistics for the property CSV export."""
    dataset = ShopDataset(spark, folder)
    return report_property_statistics(
        spark,
        dataset.location("property_csv_lines"),
        dataset.scratch("report"),
        "lines",
    )


PROPERTY_STATISTICS_REPORT_SQL = f"""
WITH item_properties AS {valid_records_sql("property_csv_lines", PROPERTY_FIELDS)} {PROPERTY_PROFILE_SQL}"""


def properties_per_item(spark: SparkSession, folder: str) -> DataFrame:
    """Count the distinct properties of each item."""
    return properties.properties_per_item(ShopDataset(spark, folder).properties())


PROPERTIES_PER_ITEM_SQL = """
SELECT itemid, count(DISTINCT property) AS properties
FROM item_properties GROUP BY 1 ORDER BY 1 NULLS FIRST"""


def item_category_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the category ID of each category snapshot as an unvalidated string."""
    return properties.category_values(ShopDataset(spark, folder).properties())


ITEM_CATEGORY_VALUES_SQL = (
    "SELECT itemid, value FROM item_properties WHERE property = 'categoryid'"
)


def property_value_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validity intervals of each property value, for point-in-time lookups."""
    return properties.value_periods(ShopDataset(spark, folder).properties())


PROPERTY_VALUE_HISTORY_SQL = """
WITH instants AS (
    SELECT itemid, property, ts_ms, max(value) AS value FROM item_properties
    WHERE itemid IS NOT NULL AND property IS NOT NULL AND ts_ms IS NOT NULL GROUP BY ALL),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY itemid, property ORDER BY ts_ms)
        - row_number() OVER (PARTITION BY itemid, property, value ORDER BY ts_ms) AS run
    FROM instants)
SELECT itemid, property, min(ts_ms) AS from_ms,
    lead(min(ts_ms)) OVER (PARTITION BY itemid, property ORDER BY min(ts_ms)) AS to_ms,
    value, count(*) AS instants
FROM runs GROUP BY itemid, property, value, run"""


def approx_property_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct items and values per property to tell usable features from free text."""
    return sketches.estimate_property_cardinality(
        ShopDataset(spark, folder).properties()
    )
