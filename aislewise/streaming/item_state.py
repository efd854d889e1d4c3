"""Maintain each item's current property values from the items topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aislewise.functions.csv_records import parse_valid_records
from aislewise.operators.properties import current_values
from aislewise.schemas import PROPERTIES
from aislewise.sources.tables import StoredTable
from aislewise.streaming.batches import start


def open_item_state_table(spark: SparkSession, location: str) -> StoredTable:
    """Open the table holding the latest snapshot per item and property."""
    return StoredTable(spark, location, current_values)


def start_item_state_stream(
    messages: DataFrame,
    location: str,
    checkpoint_location: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts valid property snapshots from ``messages``.

    The latest snapshot is kept regardless of arrival order, so redelivered and late messages are
    harmless and require no extra state.
    """
    table = open_item_state_table(messages.sparkSession, location)
    item_messages = messages.where(F.col("topic") == PROPERTIES.topic)
    snapshots = parse_valid_records(item_messages, "payload", PROPERTIES.schema)
    writer = snapshots.writeStream.foreachBatch(
        lambda batch_df, _: table.upsert(current_values(batch_df))
    )
    return start(writer, checkpoint_location, trigger_interval)
