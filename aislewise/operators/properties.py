"""Transformations on the catalogue history: timestamped snapshots of item properties.

When snapshots of a property share a timestamp, the greatest value is used, with nulls lowest.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aislewise.functions.times import format_utc_timestamp
from aislewise.operators.skew import MAX_WINDOW_ROWS, paginate
from aislewise.sources.scratch import materialize
from aislewise.sources.tables import combine_rule

# These two properties have special semantics; all others are descriptive product attributes.
CATEGORY_PROPERTY = "categoryid"
STOCK_PROPERTY = "available"

_HISTORY_KEYS = ("itemid", "property")


def with_readable_time(properties: DataFrame) -> DataFrame:
    """Add a ``ts`` column containing ``ts_ms`` formatted as a UTC string."""
    return properties.withColumn("ts", format_utc_timestamp("ts_ms"))


def distinct_values(properties: DataFrame) -> DataFrame:
    """Count ``snapshots`` for each distinct item, property and value."""
    return properties.groupBy(*_HISTORY_KEYS, "value").agg(
        F.count("*").alias("snapshots")
    )


def property_profile(value_counts: DataFrame) -> DataFrame:
    """Aggregate ``distinct_values`` into one row of snapshot, value, item and property counts."""
    return value_counts.agg(
        F.zeroifnull(F.sum("snapshots")).alias("snapshots"),
        F.count("*").alias("distinct_values"),
        F.count_distinct("itemid").alias("items"),
        F.count_distinct("property").alias("properties"),
    )


def properties_per_item(properties: DataFrame) -> DataFrame:
    """Count distinct property names per item, ordered by item ID."""
    counts = properties.groupBy("itemid").agg(
        F.count_distinct("property").alias("properties")
    )
    return counts.orderBy("itemid")


def category_values(properties: DataFrame) -> DataFrame:
    """Return ``itemid`` and the unvalidated string ``value`` of every category snapshot."""
    return properties.where(F.col("property") == CATEGORY_PROPERTY).select(
        "itemid", "value"
    )


def category_snapshots(properties: DataFrame) -> DataFrame:
    """Return category snapshots with a valid ID as ``ts_ms``, ``itemid``, ``categoryid``."""
    is_valid_id = F.col("value").rlike(r"\A[0-9]{1,18}\z")
    snapshots = properties.where((F.col("property") == CATEGORY_PROPERTY) & is_valid_id)
    return snapshots.select(
        "ts_ms", "itemid", F.col("value").try_cast("long").alias("categoryid")
    )


def stock_snapshots(properties: DataFrame) -> DataFrame:
    """Return stock snapshots with a value of 0 or 1 as ``ts_ms``, ``itemid``, ``in_stock``."""
    value = F.col("value")
    snapshots = properties.where(
        (F.col("property") == STOCK_PROPERTY) & value.isin("0", "1")
    )
    return snapshots.select("ts_ms", "itemid", (value == "1").alias("in_stock"))


def descriptive_snapshots(properties: DataFrame) -> DataFrame:
    """Return snapshots with a non-null property name other than category or stock."""
    return properties.where(~F.col("property").isin(CATEGORY_PROPERTY, STOCK_PROPERTY))


@combine_rule
def current_values(properties: DataFrame) -> DataFrame:
    """Return the latest snapshot for each item and property."""
    return _get_latest_snapshots(properties, _HISTORY_KEYS, "value")


def current_categories(properties: DataFrame) -> DataFrame:
    """Return the latest valid ``categoryid`` for each item."""
    return _get_latest_snapshots(
        category_snapshots(properties), ["itemid"], "categoryid"
    ).drop("ts_ms")


def items_in_stock(properties: DataFrame) -> DataFrame:
    """Return the items marked as available in their latest stock snapshot."""
    latest = _get_latest_snapshots(stock_snapshots(properties), ["itemid"], "in_stock")
    return latest.where("in_stock").select("itemid")


def _drop_null_keys(snapshots: DataFrame, keys: Sequence[str]) -> DataFrame:
    return snapshots.where(
        " AND ".join(f"{name} IS NOT NULL" for name in ["ts_ms", *keys])
    )


def _get_latest_snapshots(
    snapshots: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    latest = F.max(F.struct("ts_ms", value_col)).alias("latest")
    return (
        _drop_null_keys(snapshots, keys)
        .groupBy(*keys)
        .agg(latest)
        .select(*keys, "latest.*")
    )


def value_periods(
    properties: DataFrame, max_window_rows: int = MAX_WINDOW_ROWS
) -> DataFrame:
    """Build each value's validity periods, with their distinct timestamp counts in ``instants``.

    A period runs from ``from_ms`` to ``to_ms``, the start of the next period (null for the last).
    Very long histories are merged within each page, then again across page boundaries.
    """
    snapshots = _drop_null_keys(properties, _HISTORY_KEYS).withColumnRenamed(
        "ts_ms", "from_ms"
    )
    pages = paginate(snapshots, _HISTORY_KEYS, "from_ms", max_window_rows)
    if not pages.levels:
        # With no skewed keys, both aggregations and the window can share a single shuffle.
        snapshots = snapshots.repartition(*_HISTORY_KEYS)
    open_periods = snapshots.groupBy(*_HISTORY_KEYS, "from_ms").agg(
        F.lit(None).cast("long").alias("to_ms"),
        F.max("value").alias("value"),
        F.lit(1).alias("instants"),
    )
    if not pages.levels:
        return _merge_periods(open_periods, _HISTORY_KEYS)

    page_periods = _merge_periods(
        pages.assign(open_periods, "from_ms"), [*_HISTORY_KEYS, "page"]
    )
    page_periods = materialize(page_periods, "periods")
    is_boundary = F.isnotnull("page") & (
        (F.col("from_ms") == F.col("page")) | F.isnull("to_ms")
    )
    boundary_periods = _merge_periods(page_periods.where(is_boundary), _HISTORY_KEYS)
    return page_periods.where(~is_boundary).drop("page").unionByName(boundary_periods)


def _merge_periods(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Close each open period at the start of the next, merging them if their values are equal."""
    window = Window.partitionBy(*keys).orderBy("from_ms")
    is_previous_open = F.lag("to_ms").over(window).isNull()
    is_same_value = F.lag("value").over(window).eqNullSafe(F.col("value"))
    flagged_periods = periods.withColumns(
        {
            "starts": (~(is_previous_open & is_same_value)).cast("long"),
            "end_ms": F.coalesce("to_ms", F.lead("from_ms").over(window)),
        }
    )
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged_periods = (
        flagged_periods.withColumn("period_no", F.sum("starts").over(cumulative_window))
        .groupBy(*keys, "period_no", "value")
        .agg(
            F.min("from_ms").alias("from_ms"),
            F.when(F.count("end_ms") == F.count("*"), F.max("end_ms")).alias("to_ms"),
            F.sum("instants").alias("instants"),
        )
    )
    return merged_periods.select(*keys, "from_ms", "to_ms", "value", "instants")
