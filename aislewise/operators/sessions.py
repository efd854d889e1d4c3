"""Clickstream sessionization."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislewise.functions.actions import funnel_counts, funnel_sums
from aislewise.functions.times import is_valid_timestamp
from aislewise.operators.skew import skew_join
from aislewise.sources.scratch import materialize

SESSION_GAP_MS = 1_800_000


def sessionize(events: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Build numbered sessions per visitor, with time bounds, funnel counts and distinct ``items``.

    A new session starts after more than ``gap_ms`` of inactivity. Events with a null visitor ID or
    an invalid timestamp are excluded.

    Events are bucketed into time slots too short to contain a session gap, and only the slots are
    sorted. At the default gap, even a crawler has just 48 slots a day, regardless of event volume.
    """
    if gap_ms < 0:
        raise ValueError("the gap between sessions cannot be negative")
    valid_events = events.where(F.isnotnull("visitorid") & is_valid_timestamp("ts_ms"))
    slot = F.expr(f"ts_ms div {gap_ms + 1}").alias("slot")
    counts = valid_events.groupBy("visitorid", slot, "itemid")
    counts = materialize(
        counts.agg(*_time_bounds("ts_ms", "ts_ms"), *funnel_counts()), "slot-items"
    )

    window = Window.partitionBy("visitorid").orderBy("slot")
    is_same_session = F.col("start_ms") - F.lag("end_ms").over(window) <= gap_ms
    slots = counts.groupBy("visitorid", "slot").agg(*_time_bounds())
    slots = slots.withColumn("starts", F.when(is_same_session, 0).otherwise(1))
    slot_sessions = slots.select(
        "visitorid", "slot", F.sum("starts").over(window).alias("session_no")
    )

    sessionized_counts = skew_join(
        counts, materialize(slot_sessions, "slots"), ["visitorid", "slot"]
    )
    item_count = F.count_distinct("itemid").alias("items")
    return sessionized_counts.groupBy("visitorid", "session_no").agg(
        *_time_bounds(), *funnel_sums(), item_count
    )


def _time_bounds(start_col: str = "start_ms", end_col: str = "end_ms") -> list[Column]:
    return [F.min(start_col).alias("start_ms"), F.max(end_col).alias("end_ms")]
