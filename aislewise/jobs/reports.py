"""Reporting jobs: feed profiling, the conversion funnel, sessions and products bought together."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aislewise.operators import activity, categories, funnel, properties
from aislewise.operators.baskets import LIST_LENGTH, find_bought_together
from aislewise.operators.sessions import SESSION_GAP_MS, sessionize
from aislewise.schemas import CATEGORIES, EVENTS, PROPERTIES
from aislewise.session import run_concurrently
from aislewise.sources.csv_files import Locations, infer_schema, read_csv
from aislewise.sources.feeds import read_feed
from aislewise.sources.scratch import materialize, persisted, releasing_scratch
from aislewise.sources.tables import StoredTable

# Tree IDs are numeric; schema inference treats up to this fraction of other values as malformed.
DAMAGED_IDS = 0.5

log = logging.getLogger(__name__)


def report_event_statistics(
    spark: SparkSession, source: Locations, report: str, format: str = "csv"
) -> DataFrame:
    """Count events, visitors and items, and describe the distribution of events per visitor.

    Writes the tables ``summary``, ``activity_histogram`` and ``events_per_weekday`` under
    ``report``, and registers the temp views ``report_events`` and ``report_visitor_counts``.
    """
    events = materialize(read_feed(spark, EVENTS, source, format), "events")
    visitor_counts = activity.events_per_visitor(events)
    events.createOrReplaceTempView("report_events")
    visitor_counts.createOrReplaceTempView("report_visitor_counts")

    totals = activity.event_profile(events).select(F.struct("*")).scalar()
    frequencies = activity.count_frequencies(visitor_counts)
    visitor_stats = activity.activity_summary(frequencies)
    summary = visitor_stats.withColumn("totals", totals).select(
        "totals.*", *visitor_stats.columns
    )
    tables = {
        "summary": summary,
        "activity_histogram": activity.activity_histogram(frequencies),
        "events_per_weekday": activity.events_per_weekday(events),
    }

    def write_table(name: str) -> DataFrame:
        return StoredTable(spark, f"{report}/{name}").replace(tables[name])

    with persisted(frequencies):
        return run_concurrently(spark, write_table, tables)[0]


def report_property_statistics(
    spark: SparkSession, source: Locations, report: str, format: str = "csv"
) -> DataFrame:
    """Count snapshots, distinct values, items and property names across the input files.

    Registers the temp views ``report_snapshots`` and ``report_distinct_values``.
    """
    snapshots = read_feed(spark, PROPERTIES, source, format)
    values = properties.distinct_values(snapshots)
    properties.with_readable_time(snapshots).createOrReplaceTempView("report_snapshots")
    values.createOrReplaceTempView("report_distinct_values")
    return StoredTable(spark, report).replace(properties.property_profile(values))


def report_category_statistics(
    spark: SparkSession,
    source: Locations,
    report: str,
    format: str = "csv",
    schema: StructType | str | None = None,
) -> DataFrame:
    """Count the tree's rows, categories, rows with no parent and distinct edges.

    CSV column types are inferred unless a ``schema`` is given. Registers the temp view
    ``report_tree``.
    """
    if format == "csv":
        tree = read_csv(
            spark, source, schema or infer_schema(spark, source, DAMAGED_IDS)
        )
    else:
        tree = read_feed(spark, CATEGORIES, source, format)
    tree.createOrReplaceTempView("report_tree")
    return StoredTable(spark, report).replace(categories.tree_profile(tree))


def report_visitor_funnel(
    spark: SparkSession, source: Locations, report: str, format: str = "csv"
) -> DataFrame:
    """Write each visitor's funnel counts and conversion ratios, sorted by purchases descending."""
    visitors = funnel.visitor_funnel(read_feed(spark, EVENTS, source, format))
    output_df = StoredTable(spark, report).replace(
        visitors.orderBy(*funnel.buyer_sort_order())
    )
    log.info("the funnel report has %d visitors", output_df.count())
    return output_df


@releasing_scratch
def store_sessions(
    spark: SparkSession,
    source: Locations,
    output: str,
    format: str = "csv",
    gap_ms: int = SESSION_GAP_MS,
) -> DataFrame:
    """Sessionize each visitor's events and write the session times and funnel counts."""
    events = read_feed(spark, EVENTS, source, format)
    return StoredTable(spark, output).replace(sessionize(events, gap_ms))


@releasing_scratch
def store_bought_together(
    spark: SparkSession,
    source: Locations,
    output: str,
    format: str = "csv",
    count: int = LIST_LENGTH,
) -> DataFrame:
    """Write the products most frequently bought with each product, for cart recommendations."""
    events = read_feed(spark, EVENTS, source, format)
    return StoredTable(spark, output).replace(find_bought_together(events, count))
