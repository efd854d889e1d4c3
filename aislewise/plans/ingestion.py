"""Queries that ingest CSV exports and topics into typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.jobs import loads, streams
from aislewise.plans.shared_sql import (
    CATEGORY_FIELDS,
    EVENT_FIELDS,
    HAS_VISITOR_AND_ITEM,
    PROPERTY_FIELDS,
    UTC_DATETIME_STRING,
    EVENT_WEIGHT,
    parsed_lines_sql,
    valid_records_sql,
    topic_records_sql,
)
from aislewise.plans.shop import ShopDataset
from aislewise.schemas import EVENTS
from aislewise.sources.streams import message_stream
from aislewise.streaming.landing import Landing
from aislewise.streaming.publishing import read_published_messages


def event_csv_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the event CSV export and return typed events and quarantined malformed lines."""
    dataset = ShopDataset(spark, folder)
    table_paths = dataset.scratch("events"), dataset.scratch("quarantine")
    return loads.load_events(
        spark, dataset.location("event_csv_lines"), *table_paths, "lines"
    )


EVENT_CSV_LOAD_SQL = f"""
SELECT ts_ms, visitorid, event, itemid, transactionid,
    CASE WHEN NOT accepted THEN line END AS rejected_line
FROM {parsed_lines_sql("event_csv_lines", EVENT_FIELDS)}"""


def property_csv_load(spark: SparkSession, folder: str) -> DataFrame:
    """Append the property CSV files to one typed history table with formatted timestamps."""
    dataset = ShopDataset(spark, folder)
    return loads.load_properties(
        spark,
        dataset.location("property_csv_lines"),
        dataset.scratch("properties"),
        "lines",
    )


PROPERTY_CSV_LOAD_SQL = f"""
SELECT *, {UTC_DATETIME_STRING} AS ts FROM {valid_records_sql("property_csv_lines", PROPERTY_FIELDS)}"""


def ratings_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the event CSV export into stored ratings and return each pair's rating and outcome."""
    dataset = ShopDataset(spark, folder)
    ratings_path = dataset.scratch("ratings")
    loads.store_ratings(spark, dataset.location("shop_events"), ratings_path, "parquet")
    return loads.merge_ratings(
        spark, dataset.location("event_csv_lines"), ratings_path, "lines"
    )


RATINGS_UPSERT_SQL = f"""
SELECT visitorid, itemid, sum({EVENT_WEIGHT})::DOUBLE AS rating,
    CASE WHEN bool_and(known) THEN 'kept' WHEN bool_or(known) THEN 'updated' ELSE 'inserted'
    END AS outcome
FROM (SELECT *, true AS known FROM shop_events
    UNION ALL SELECT *, false FROM {valid_records_sql("event_csv_lines", EVENT_FIELDS)})
WHERE {HAS_VISITOR_AND_ITEM} GROUP BY 1, 2"""


def csv_topic_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the three CSV exports and return the messages with source file and line numbers."""
    dataset = ShopDataset(spark, folder)
    export_paths = map(
        dataset.location,
        ("event_csv_lines", "property_csv_lines", "category_csv_lines"),
    )
    topics_path = dataset.scratch("topics")
    streams.publish_exports(
        spark, *export_paths, topics_path, dataset.scratch("progress"), "lines"
    )
    messages_df = read_published_messages(spark, topics_path).drop("arrived_ms")
    return messages_df.withColumnsRenamed({"shard": "file_no", "offset_no": "line_no"})


CSV_TOPIC_PUBLISH_SQL = """
SELECT topic, file_no, line_no, line AS payload FROM (
    SELECT 'events' AS topic, * FROM event_csv_lines
    UNION ALL SELECT 'items', * FROM property_csv_lines
    UNION ALL SELECT 'categories', * FROM category_csv_lines)
WHERE line_no <> 1 AND line <> ''"""


def topic_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Land deduplicated messages in per-topic Avro folders or quarantine and read them back."""
    dataset = ShopDataset(spark, folder)
    return streams.land_topics(
        spark,
        dataset.location("topic_messages"),
        dataset.scratch("landed"),
        dataset.scratch("progress"),
    )


TOPIC_LANDING_SQL = f"""
SELECT topic, shard, offset_no, accepted IS NOT NULL AS landed,
    ts_ms, visitorid, event, itemid, transactionid, property, value, categoryid, parentid
FROM (SELECT DISTINCT topic, shard, offset_no FROM topic_messages) LEFT JOIN (
    FROM {topic_records_sql("events", EVENT_FIELDS)}
    UNION ALL BY NAME FROM {topic_records_sql("items", PROPERTY_FIELDS)}
    UNION ALL BY NAME FROM {topic_records_sql("categories", CATEGORY_FIELDS)}
) USING (topic, shard, offset_no)"""


def landed_topic_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Land the events topic as Avro, then store and return the ratings computed from it."""
    dataset = ShopDataset(spark, folder)
    messages_df = message_stream(spark, dataset.location("topic_messages"))
    landing = Landing(spark, dataset.scratch("landed"))
    event_messages_df = messages_df.where(F.col("topic") == EVENTS.topic)
    landing.start(event_messages_df, dataset.scratch("progress")).awaitTermination()
    return loads.store_ratings(
        spark, landing.folder(EVENTS), dataset.scratch("ratings"), "avro"
    )


LANDED_TOPIC_RATINGS_SQL = f"""
SELECT visitorid, itemid, sum({EVENT_WEIGHT})::DOUBLE AS rating, count(*) AS events
FROM {topic_records_sql("events", EVENT_FIELDS)} WHERE {HAS_VISITOR_AND_ITEM} GROUP BY 1, 2"""
