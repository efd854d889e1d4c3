"""Queries for event volume, activity over time and event log data quality."""

from pyspark.sql import DataFrame, SparkSession

from aislewise.jobs.reports import report_event_statistics
from aislewise.operators import activity, quality, sketches
from aislewise.plans.shared_sql import (
    EVENT_FIELDS,
    IN_TIMESTAMP_RANGE,
    UTC_DATETIME_STRING,
    VISITOR_COUNTS,
    valid_records_sql,
    topic_records_sql,
)
from aislewise.plans.shop import ShopDataset


def _load_visitor_counts(spark: SparkSession, folder: str) -> DataFrame:
    return activity.events_per_visitor(ShopDataset(spark, folder).events())


def _load_count_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    return activity.count_frequencies(_load_visitor_counts(spark, folder))


def event_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count events, distinct visitors and distinct items."""
    return activity.event_profile(ShopDataset(spark, folder).events())


EVENT_PROFILE_SQL = """
SELECT count(*) AS events, count(DISTINCT visitorid) AS visitors, count(DISTINCT itemid) AS items
FROM shop_events"""


def events_per_visitor(spark: SparkSession, folder: str) -> DataFrame:
    """Count events per visitor; events with a null visitor ID are grouped into one row."""
    return _load_visitor_counts(spark, folder)


EVENTS_PER_VISITOR_SQL = f"SELECT * FROM {VISITOR_COUNTS}"


def activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean, max, stddev and median of events per visitor, and repeat visitor counts."""
    return activity.activity_summary(_load_count_frequencies(spark, folder))


ACTIVITY_SUMMARY_SQL = f"""
SELECT avg(counted_events) AS mean_events, max(counted_events) AS max_events,
    stddev_samp(counted_events) AS sd_events, median(counted_events) AS median_events,
    count(*) FILTER (counted_events > 1) AS over_1, count(*) FILTER (counted_events > 10) AS over_10
FROM {VISITOR_COUNTS}"""


def event_statistics_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the activity report for the event CSV export."""
    shop = ShopDataset(spark, folder)
    return report_event_statistics(
        spark, shop.location("event_csv_lines"), shop.scratch("report"), "lines"
    )


EVENT_STATISTICS_REPORT_SQL = f"""
WITH shop_events AS {valid_records_sql("event_csv_lines", EVENT_FIELDS)}
SELECT * FROM ({EVENT_PROFILE_SQL}) POSITIONAL JOIN ({ACTIVITY_SUMMARY_SQL})"""


def visitor_activity_zscores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the z-score of each visitor's event count to identify crawlers and heavy users."""
    return activity.with_z_scores(_load_visitor_counts(spark, folder))


VISITOR_ACTIVITY_ZSCORES_SQL = f"""
SELECT *, (counted_events - avg(counted_events) OVER ())
    / nullif(stddev_samp(counted_events) OVER (), 0) AS standard_units
FROM {VISITOR_COUNTS}"""


def activity_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Build the activity chart histogram: visitors by event count z-score, in bins of width 0.5."""
    return activity.activity_histogram(_load_count_frequencies(spark, folder))


ACTIVITY_HISTOGRAM_SQL = f"""
SELECT bin_no, bin_no / 2 AS bin_centre, count(*) AS visitors
FROM (SELECT ceil(2 * standard_units - 0.5)::BIGINT AS bin_no FROM ({VISITOR_ACTIVITY_ZSCORES_SQL}))
WHERE bin_no IS NOT NULL GROUP BY 1"""


def events_per_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Count events per day of the week for the weekday chart."""
    return activity.events_per_weekday(ShopDataset(spark, folder).events())


EVENTS_PER_WEEKDAY_SQL = f"""
SELECT (isodow(epoch_ms(ts_ms)) - 1)::INT AS weekday, dayname(epoch_ms(ts_ms)) AS day_name,
    count(*) AS events
FROM shop_events WHERE ts_ms {IN_TIMESTAMP_RANGE} GROUP BY 1, 2 ORDER BY 1"""


def event_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return events with the epoch timestamp replaced by a formatted UTC datetime."""
    return activity.with_readable_date(ShopDataset(spark, folder).events())


EVENT_DATES_SQL = (
    f"SELECT * EXCLUDE (ts_ms), {UTC_DATETIME_STRING} AS date FROM shop_events"
)


def active_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct items that appear in at least one event."""
    return activity.active_items(ShopDataset(spark, folder).events())


ACTIVE_ITEMS_SQL = "SELECT DISTINCT itemid FROM shop_events WHERE itemid IS NOT NULL"


def event_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count events the statistics and recommender would drop, weight incorrectly or fail to join."""
    shop = ShopDataset(spark, folder)
    return quality.count_event_quality_issues(shop.events(), shop.properties())


EVENT_QUALITY_REPORT_SQL = f"""
SELECT fault, events, events / nullif(all_events, 0) AS share FROM (
    UNPIVOT (
        SELECT count(*) AS all_events,
            count(*) FILTER (ts_ms IS NULL OR ts_ms NOT {IN_TIMESTAMP_RANGE}) AS bad_time,
            count(*) FILTER (visitorid IS NULL) AS no_visitor,
            count(*) FILTER (itemid IS NULL) AS no_item,
            count(*) FILTER (greatest(visitorid, itemid) > 2147483647
                OR least(visitorid, itemid) < -2147483648) AS wide_id,
            count(*) FILTER (coalesce(event, '') NOT IN ('view', 'addtocart', 'transaction'))
                AS unknown_event,
            count(*) FILTER (event = 'transaction' AND transactionid IS NULL)
                AS purchase_without_id,
            count(itemid) FILTER (NOT EXISTS (FROM item_properties p WHERE p.itemid = e.itemid))
                AS item_without_properties,
            count(*) - count(DISTINCT (ts_ms, visitorid, event, itemid, transactionid))
                AS repeated_row
        FROM shop_events e)
    ON COLUMNS(* EXCLUDE (all_events)) INTO NAME fault VALUE events)"""


def topic_lateness_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report event arrival delays on the topic, to determine when daily statistics are complete."""
    return quality.topic_lateness(ShopDataset(spark, folder).messages())


TOPIC_LATENESS_REPORT_SQL = f"""
SELECT CASE WHEN ts_ms {IN_TIMESTAMP_RANGE} AND arrived_ms {IN_TIMESTAMP_RANGE}
    THEN floor((arrived_ms - ts_ms) / 86400000)::BIGINT END AS days_late,
    count(*) AS messages, sum(deliveries - 1)::BIGINT AS redeliveries
FROM {topic_records_sql("events", EVENT_FIELDS)} GROUP BY 1"""


def approx_daily_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct visitors and items per day and across the whole log."""
    return sketches.estimate_daily_reach(ShopDataset(spark, folder).events())


def approx_activity_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of events per visitor, including the median and upper tail."""
    return sketches.estimate_activity_quantiles(_load_visitor_counts(spark, folder))


def approx_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Find visitors and items with at least 0.1% of all events, such as crawlers and promotions."""
    return sketches.find_heavy_hitters(ShopDataset(spark, folder).events())


APPROX_HEAVY_HITTERS_SQL = """
SELECT kind, id, count(*) AS events
FROM (SELECT 'visitor' AS kind, visitorid AS id FROM shop_events
    UNION ALL SELECT 'item', itemid FROM shop_events)
WHERE id IS NOT NULL GROUP BY 1, 2 HAVING 1000 * count(*) >= (SELECT count(*) FROM shop_events)"""
