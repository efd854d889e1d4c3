"""Enrich events with catalogue data: categories, roots, stock and properties as of event time.

``ancestors`` always maps ``categoryid`` to ``ancestorid``, whether recomputed or read from an export.
"""

from operator import call

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.functions.actions import DEFAULT_WEIGHTS, EventWeights
from aislewise.functions.draws import hash_bucket
from aislewise.functions.times import recency_weight
from aislewise.operators.activity import active_items
from aislewise.operators.categories import ancestor_map
from aislewise.operators.properties import (
    category_snapshots,
    category_values,
    descriptive_snapshots,
    stock_snapshots,
)
from aislewise.operators.ratings import filter_rateable_events, with_event_rating
from aislewise.operators.sizing import (
    ROWS_PER_TASK,
    bounded_tasks,
    estimate_num_partitions,
)
from aislewise.operators.skew import skew_join, salt_skewed_keys
from aislewise.operators.timeline import SnapshotTimes, Timeline
from aislewise.session import run_concurrently
from aislewise.sources.scratch import materialize

_COPIES_PER_ROW = 4096
_ITEM_TIME_KEYS = ["itemid", "ts_ms"]


def active_item_categories(events: DataFrame, properties: DataFrame) -> DataFrame:
    """Return every category ``value``, as a string, ever assigned to an item in ``events``."""
    item_categories = category_values(properties).distinct()
    return skew_join(
        item_categories,
        materialize(active_items(events), "active-items"),
        "itemid",
        "left_semi",
    )


def items_in_categories(
    events: DataFrame, properties: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return the items in ``events`` that were ever assigned directly to one of ``categories``."""
    item_categories = category_snapshots(properties).select("itemid", "categoryid")
    category_ids = materialize(categories.select("categoryid").distinct(), "categories")
    matches = skew_join(
        item_categories, category_ids, "categoryid", "left_semi"
    ).distinct()
    return matches.join(active_items(events), "itemid", "left_semi")


def all_root_categories(
    events: DataFrame, properties: DataFrame, ancestors: DataFrame
) -> DataFrame:
    """Return the root for each event and category snapshot of its item, regardless of time.

    Weekly snapshots mostly repeat the same root, so they are aggregated into one row with a count
    before the shuffle and exploded only after the join.
    """
    with_roots = skew_join(
        category_snapshots(properties), ancestors.dropna(), "categoryid"
    )
    remaining_copies = F.explode(
        F.sequence(F.col("count"), F.lit(1), F.lit(-_COPIES_PER_ROW))
    )
    root_counts = (
        with_roots.groupBy("itemid", "ancestorid")
        .count()
        .withColumn("count", remaining_copies)
    )
    copies = F.array_repeat(
        "ancestorid", F.least("count", F.lit(_COPIES_PER_ROW)).cast("int")
    )
    joined = skew_join(events, materialize(root_counts, "item-roots"), "itemid")
    return joined.select("itemid", "ts_ms", F.explode(copies).alias("ancestorid"))


def category_timeline(properties: DataFrame) -> Timeline:
    """Build a point-in-time lookup of each item's ``categoryid``."""
    return Timeline(category_snapshots(properties), "categoryid", changes_only=True)


def root_timeline(properties: DataFrame, tree: DataFrame) -> Timeline:
    """Build a point-in-time lookup of ``categoryid`` and its nullable root ``ancestorid``."""
    timeline, ancestors = run_concurrently(
        tree.sparkSession,
        call,
        [lambda: category_timeline(properties), lambda: ancestor_map(tree)],
    )
    return timeline.with_details(ancestors, "categoryid")


def rooted_events(
    events: DataFrame, properties: DataFrame, tree: DataFrame
) -> DataFrame:
    """Add the item's category and root ids as of event time, dropping events with no root."""
    enriched = root_timeline(properties, tree).join(events)
    return enriched.where(F.isnotnull("ancestorid")).drop("snapshot_ms")


def with_stock(events: DataFrame, properties: DataFrame) -> DataFrame:
    """Add the item's ``stock`` at event time: ``in_stock``, ``out_of_stock`` or ``unknown``."""
    timeline = Timeline(stock_snapshots(properties), "in_stock", changes_only=True)
    in_stock = F.col("in_stock")
    stock = (
        F.when(in_stock, "in_stock")
        .when(~in_stock, "out_of_stock")
        .otherwise("unknown")
    )
    return timeline.join(events, keep_unmatched=True).select(
        *events.columns, stock.alias("stock")
    )


def property_recency_weights(events: DataFrame, properties: DataFrame) -> DataFrame:
    """Weight each distinct event and descriptive property by 1 / its latest snapshot's age in days.

    A snapshot resets the age even if its value is unchanged.
    """
    distinct_events = events.select("ts_ms", "itemid", "visitorid").distinct()
    joined = SnapshotTimes(descriptive_snapshots(properties), "property").join(
        distinct_events
    )
    weight = recency_weight("snapshot_ms", "ts_ms").alias("weight")
    return joined.select(*distinct_events.columns, "property", weight)


def visitor_property_profile(
    events: DataFrame, properties: DataFrame, weights: EventWeights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Aggregate each visitor's interest in item property values as of event time.

    Each event fans out to several rows, so the aggregation's partition count is sized from the
    events. Partitioning by visitor compresses well; skewed visitors such as crawlers are salted
    by property value.
    """
    num_partitions = estimate_num_partitions(events)
    with bounded_tasks(
        events.sparkSession, max(num_partitions, estimate_num_partitions(properties))
    ):
        timeline = Timeline(
            descriptive_snapshots(properties), "value", series="property"
        )
        # Pre-aggregate duplicate events before the join fans them out by item property.
        interactions = filter_rateable_events(events).groupBy(
            "visitorid", "itemid", "ts_ms"
        )
        interactions = interactions.agg(
            F.count("*").alias("events"), weights.total().alias("rating")
        )
        interactions = materialize(interactions, "moments")
        interactions, _ = salt_skewed_keys(
            interactions, "visitorid", "itemid", ROWS_PER_TASK // 4
        )
    joined = timeline.join(interactions).where(F.isnotnull("value"))
    recency_rating = F.col("rating") * recency_weight("snapshot_ms", "ts_ms")
    salt = hash_bucket(F.col("parts"), "property", "value")
    group_keys = ["visitorid", "part", "property", "value"]
    sum_cols = ["events", "rating", "recency_rating"]
    return (
        joined.withColumns({"part": salt, "recency_rating": recency_rating})
        .select(*group_keys, *sum_cols)
        .repartition(num_partitions, "visitorid", "part")
        .groupBy(*group_keys)
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .drop("part")
    )


def property_recency(events: DataFrame, properties: DataFrame) -> DataFrame:
    """Count prior properties and sum their recency weights per event ``itemid`` and ``ts_ms``."""
    item_times = events.select(*_ITEM_TIME_KEYS).distinct()
    joined = SnapshotTimes(descriptive_snapshots(properties), "property").join(
        item_times
    )
    weight_sum = F.sum(recency_weight("snapshot_ms", "ts_ms")).alias("weight_sum")
    return joined.groupBy(*_ITEM_TIME_KEYS).agg(
        F.count("*").alias("properties"), weight_sum
    )


def event_features(
    events: DataFrame,
    roots: Timeline,
    recency: DataFrame,
    weights: EventWeights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Add each event's weight, its root from ``root_timeline`` and its ``property_recency``."""
    rated = with_event_rating(events, weights)
    return skew_join(
        roots.join(rated, keep_unmatched=True), recency, _ITEM_TIME_KEYS, "left"
    ).select(
        *rated.columns,
        "ancestorid",
        F.zeroifnull("properties").alias("properties"),
        F.zeroifnull("weight_sum").alias("weight_sum"),
    )
