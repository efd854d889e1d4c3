"""Data quality reports for the event log and its topic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.functions.actions import FUNNEL_STAGES, TRANSACTION
from aislewise.functions.csv_records import parse_valid_records
from aislewise.functions.times import is_valid_timestamp, whole_days_between
from aislewise.schemas import EVENTS


def _overflows_int32(col_name: str) -> Column:
    return ~F.col(col_name).between(-(2**31), 2**31 - 1)


def count_event_quality_issues(events: DataFrame, properties: DataFrame) -> DataFrame:
    """Return the count and fraction of events affected by each data quality issue."""
    event, row_count = F.col("event"), F.col("count")
    issue_conditions = {
        "bad_time": F.isnull("ts_ms") | ~is_valid_timestamp("ts_ms"),
        "no_visitor": F.isnull("visitorid"),
        "no_item": F.isnull("itemid"),
        "wide_id": _overflows_int32("visitorid") | _overflows_int32("itemid"),
        "unknown_event": event.isNull() | ~event.isin(*FUNNEL_STAGES.values()),
        "purchase_without_id": (event == TRANSACTION) & F.isnull("transactionid"),
    }
    distinct_rows = events.groupBy(*EVENTS.schema.names).count()
    item_counts = distinct_rows.groupBy("itemid").agg(
        F.sum(row_count).alias("all_events"),
        F.sum(row_count - 1).alias("repeated_row"),
        *(
            F.sum(F.when(condition, row_count)).alias(name)
            for name, condition in issue_conditions.items()
        ),
    )
    items_with_properties = properties.select(
        "itemid", F.lit(True).alias("described")
    ).distinct()
    unmatched_count = F.when(
        F.isnotnull("itemid") & F.isnull("described"), F.col("all_events")
    )
    issue_counts = item_counts.join(items_with_properties, "itemid", "left")
    issue_counts = issue_counts.withColumn("item_without_properties", unmatched_count)

    issue_cols = [*issue_conditions, "item_without_properties", "repeated_row"]
    sum_exprs = (
        F.zeroifnull(F.sum(name)).alias(name) for name in ["all_events", *issue_cols]
    )
    report = issue_counts.agg(*sum_exprs).unpivot(
        "all_events", issue_cols, "fault", "events"
    )
    return report.select(
        "fault", "events", F.try_divide("events", "all_events").alias("share")
    )


def topic_lateness(messages: DataFrame) -> DataFrame:
    """Count well-formed event messages and their redeliveries by arrival delay in whole days."""
    deliveries = messages.where(F.col("topic") == EVENTS.topic)
    events = parse_valid_records(
        deliveries, "payload", EVENTS.schema, "shard", "offset_no", "arrived_ms"
    )
    days_late = whole_days_between("ts_ms", "arrived_ms")
    deduplicated_messages = events.groupBy("shard", "offset_no").agg(
        F.min(days_late).alias("days_late"), F.count("*").alias("deliveries")
    )
    return deduplicated_messages.groupBy("days_late").agg(
        F.count("*").alias("messages"),
        F.sum(F.col("deliveries") - 1).alias("redeliveries"),
    )
