"""Conversion funnel metrics: view, add-to-cart and purchase counts overall, by visitor and by item.

Stages are counted independently: a purchase does not require a prior view or add-to-cart event.
Duplicate rows are counted, and events with a null visitor ID are grouped as a single visitor.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislewise.functions.actions import (
    ADD_TO_CART,
    TRANSACTION,
    VIEW,
    conversion_ratios,
    funnel_counts,
    funnel_sums,
)
from aislewise.functions.times import hour_start, is_valid_timestamp
from aislewise.operators.skew import skew_join
from aislewise.sources.scratch import materialize


def action_counts(events: DataFrame) -> DataFrame:
    """Return a single row with total, view, add-to-cart and purchase counts."""
    return events.agg(*funnel_counts())


def hourly_actions(events: DataFrame) -> DataFrame:
    """Compute funnel counts per UTC hour of event time. Supports streaming DataFrames."""
    valid_events = events.where(is_valid_timestamp("ts_ms"))
    return valid_events.groupBy(hour_start("ts_ms").alias("hour_ms")).agg(
        *funnel_counts()
    )


def funnel_by(events: DataFrame, *keys: str | Column) -> DataFrame:
    """Compute funnel counts and conversion ratios grouped by ``keys``."""
    return events.groupBy(*keys).agg(*funnel_counts()).withColumns(conversion_ratios())


def visitor_funnel(events: DataFrame) -> DataFrame:
    """Compute funnel counts and conversion ratios per visitor."""
    return funnel_by(events, "visitorid")


def buyer_sort_order() -> list[Column]:
    """Return the buyer sort order: purchases descending, then visitor ID with nulls last."""
    return [F.desc("transactions"), F.asc_nulls_last("visitorid")]


def top_buyers(funnel: DataFrame, count: int = 20) -> DataFrame:
    """Return the top ``count`` visitors by purchases, with a 1-based rank in ``place``."""
    top_visitors = funnel.orderBy(*buyer_sort_order()).limit(count)
    # The unpartitioned window is safe because it runs after the limit.
    return top_visitors.select(
        F.row_number().over(Window.orderBy(*buyer_sort_order())).alias("place"), "*"
    )


def high_converters(funnel: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return funnel rows whose ratio of purchases to total actions exceeds ``threshold``."""
    return funnel.where(F.col("transactions_to_total") > threshold)


def frequent_buyers(funnel: DataFrame, threshold: int = 10) -> DataFrame:
    """Return funnel rows with more than ``threshold`` purchase events."""
    return funnel.where(F.col("transactions") > threshold)


def audience_funnel(visitor_counts: DataFrame, key: str) -> DataFrame:
    """Roll up counts by ``key`` and visitor to ``key``, adding an exact visitor count."""
    return visitor_counts.groupBy(key).agg(
        F.count("visitorid").alias("visitors"), *funnel_sums()
    )


def item_funnel(events: DataFrame) -> DataFrame:
    """Compute distinct visitors, funnel counts and conversion ratios per item."""
    visitor_counts = events.groupBy("itemid", "visitorid").agg(*funnel_counts())
    return audience_funnel(visitor_counts, "itemid").withColumns(conversion_ratios())


def funnel_by_activity_band(funnel: DataFrame, few_threshold: int = 10) -> DataFrame:
    """Aggregate the funnel by event count: ``single``, ``few`` (<= ``few_threshold``), ``many``."""
    total = F.col("total")
    band = (
        F.when(total == 1, "single")
        .when(total <= few_threshold, "few")
        .otherwise("many")
    )
    band_counts = funnel.groupBy(band.alias("band")).agg(
        F.count("*").alias("visitors"), *funnel_sums()
    )
    return band_counts.withColumns(conversion_ratios())


def purchases_without_cart(events: DataFrame) -> DataFrame:
    """Return purchases with no prior add-to-cart event, flagging whether the item was ``viewed``.

    Only the first add-to-cart and first view of each visitor-item pair are needed, so they are
    computed by aggregation, which avoids sorting each visitor's history.
    """

    def first_event_time(event_type: str) -> Column:
        return F.min(F.when(F.col("event") == event_type, F.col("ts_ms")))

    def is_before_first_cart(time_col: str) -> Column:
        return F.isnull("cart_ms") | (F.col(time_col) < F.col("cart_ms"))

    join_keys = ["visitorid", "itemid"]
    valid_events = events.where(
        F.isnotnull("ts_ms") & F.isnotnull("visitorid") & F.isnotnull("itemid")
    )
    first_event_times = valid_events.groupBy(*join_keys).agg(
        first_event_time(VIEW).alias("view_ms"),
        first_event_time(ADD_TO_CART).alias("cart_ms"),
        first_event_time(TRANSACTION).alias("purchase_ms"),
    )
    candidate_pairs = first_event_times.where(
        F.isnotnull("purchase_ms") & is_before_first_cart("purchase_ms")
    )
    purchases = valid_events.where(F.col("event") == TRANSACTION)
    was_viewed = F.coalesce(F.col("view_ms") <= F.col("ts_ms"), F.lit(False))
    return (
        skew_join(purchases, materialize(candidate_pairs, "uncarted-pairs"), join_keys)
        .where(is_before_first_cart("ts_ms"))
        .select("ts_ms", *join_keys, "transactionid", was_viewed.alias("viewed"))
    )
