"""Queries that enrich events with item properties and the category tree."""

from pyspark.sql import DataFrame, SparkSession

from aislewise.jobs.catalogue import export_event_features
from aislewise.operators import categories, enrichment, merchandising
from aislewise.plans.shared_sql import (
    CATEGORY_SNAPSHOTS,
    FUNNEL_COUNTS,
    EVENTS_WITH_CATEGORY,
    FUNNEL_METRICS,
    IN_TIMESTAMP_RANGE,
    CATEGORY_PATHS,
    EVENTS_WITH_ROOT_CATEGORY,
    EVENT_WEIGHT,
)
from aislewise.plans.shop import ShopDataset

_DESCRIBED_BEFORE = """item_properties s ON s.itemid = e.itemid AND s.ts_ms < e.ts_ms
    AND s.property NOT IN ('categoryid', 'available')"""
_RECENCY = "86400000 / (e.ts_ms::HUGEINT - s.ts_ms)"


def active_item_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Return all historical categories of each item that appears in events."""
    dataset = ShopDataset(spark, folder)
    return enrichment.active_item_categories(dataset.events(), dataset.properties())


ACTIVE_ITEM_CATEGORIES_SQL = """
SELECT DISTINCT itemid, value FROM item_properties
WHERE property = 'categoryid' AND itemid IN (SELECT itemid FROM shop_events)"""


def items_in_root_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Return items that appear in events and were ever assigned directly to a root category."""
    dataset = ShopDataset(spark, folder)
    roots_df = categories.root_categories(dataset.tree())
    return enrichment.items_in_categories(
        dataset.events(), dataset.properties(), roots_df
    )


ITEMS_IN_ROOT_CATEGORIES_SQL = f"""
SELECT DISTINCT itemid, categoryid FROM {CATEGORY_SNAPSHOTS}
WHERE itemid IN (SELECT itemid FROM shop_events)
    AND categoryid IN (SELECT categoryid FROM category_tree WHERE parentid IS NULL)"""


def event_root_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Join each event to the root of every category snapshot for its item."""
    dataset = ShopDataset(spark, folder)
    return enrichment.all_root_categories(
        dataset.events(), dataset.properties(), dataset.ancestors()
    )


EVENT_ROOT_CATEGORIES_SQL = f"""
SELECT itemid, e.ts_ms, ancestorid
FROM shop_events e JOIN {CATEGORY_SNAPSHOTS} USING (itemid) JOIN {CATEGORY_PATHS} USING (categoryid)"""


def event_root_categories_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Return events with their item's category and root category as of the event time."""
    enriched_df = ShopDataset(spark, folder).rooted_events()
    return enriched_df.select(
        "ts_ms", "visitorid", "itemid", "categoryid", "ancestorid"
    )


EVENT_ROOT_CATEGORIES_ASOF_SQL = f"""
SELECT ts_ms, visitorid, itemid, categoryid, ancestorid FROM {EVENTS_WITH_ROOT_CATEGORY}"""


def property_recency_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a recency weight for each descriptive property of each event's item."""
    dataset = ShopDataset(spark, folder)
    return enrichment.property_recency_weights(dataset.events(), dataset.properties())


PROPERTY_RECENCY_WEIGHTS_SQL = f"""
SELECT e.ts_ms, e.itemid, e.visitorid, s.property, max({_RECENCY}) AS weight
FROM shop_events e JOIN {_DESCRIBED_BEFORE} GROUP BY ALL"""


def visitor_property_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Build each visitor's preference profile from item property values as of the event time."""
    dataset = ShopDataset(spark, folder)
    return enrichment.visitor_property_profile(dataset.events(), dataset.properties())


VISITOR_PROPERTY_PROFILE_SQL = f"""
SELECT visitorid, property, value, count(*) AS events, sum(weight)::DOUBLE AS rating,
    sum(weight * recency) AS recency_rating
FROM (
    SELECT visitorid, property, value, {EVENT_WEIGHT} AS weight, {_RECENCY} AS recency
    FROM (SELECT *, row_number() OVER () AS event_no FROM shop_events) e JOIN {_DESCRIBED_BEFORE}
    QUALIFY 1 = row_number() OVER (
        PARTITION BY event_no, property ORDER BY s.ts_ms DESC, value DESC NULLS LAST))
WHERE visitorid IS NOT NULL AND value IS NOT NULL GROUP BY ALL"""


def event_feature_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export and return events with their weight, root category and property recency."""
    dataset = ShopDataset(spark, folder)
    input_paths = map(
        dataset.location, ("shop_events", "item_properties", "category_tree")
    )
    output_paths = dataset.scratch("ancestors"), dataset.scratch("features")
    return export_event_features(
        spark, *input_paths, *output_paths, "parquet", temporary=True
    )


EVENT_FEATURE_EXPORT_SQL = f"""
SELECT ts_ms, visitorid, event, itemid, transactionid, ({EVENT_WEIGHT})::DOUBLE AS event_rating,
    ancestorid, coalesce(properties, 0) AS properties, coalesce(weight_sum, 0) AS weight_sum
FROM {EVENTS_WITH_CATEGORY} LEFT JOIN {CATEGORY_PATHS} USING (categoryid)
LEFT JOIN (
    SELECT ts_ms, itemid, count(*) AS properties, sum(weight) AS weight_sum
    FROM (SELECT DISTINCT * EXCLUDE (visitorid) FROM ({PROPERTY_RECENCY_WEIGHTS_SQL}))
    GROUP BY ALL) USING (ts_ms, itemid)"""


def category_subtree_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up funnel and visitor counts so that each category includes its descendants."""
    dataset = ShopDataset(spark, folder)
    paths_df = categories.category_paths(dataset.tree())
    return merchandising.subtree_funnel(
        dataset.events(), dataset.properties(), paths_df
    )


CATEGORY_SUBTREE_FUNNEL_SQL = f"""
SELECT categoryid, coalesce(COLUMNS(* EXCLUDE (categoryid)), 0)
FROM (SELECT categoryid FROM {CATEGORY_PATHS}) LEFT JOIN (
    SELECT categoryid, count(DISTINCT visitorid) AS visitors, {FUNNEL_COUNTS}
    FROM (SELECT unnest(path) AS categoryid, visitorid, event FROM {EVENTS_WITH_ROOT_CATEGORY})
    GROUP BY 1) USING (categoryid)"""


def root_category_weekly_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly traffic and conversion rates for each root category."""
    return merchandising.weekly_root_funnel(ShopDataset(spark, folder).rooted_events())


ROOT_CATEGORY_WEEKLY_FUNNEL_SQL = f"""
SELECT ancestorid, date_trunc('week', epoch_ms(ts_ms))::DATE AS week_start, {FUNNEL_METRICS}
FROM {EVENTS_WITH_ROOT_CATEGORY} WHERE ts_ms {IN_TIMESTAMP_RANGE} GROUP BY 1, 2"""


def visitor_root_category_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate ratings by visitor and root category, as a dense complement to item ratings."""
    return merchandising.visitor_root_ratings(
        ShopDataset(spark, folder).rooted_events()
    )


VISITOR_ROOT_CATEGORY_RATINGS_SQL = f"""
SELECT *, rating / sum(rating) OVER (PARTITION BY visitorid) AS share FROM (
    SELECT visitorid, ancestorid, sum({EVENT_WEIGHT})::DOUBLE AS rating
    FROM {EVENTS_WITH_ROOT_CATEGORY} WHERE visitorid IS NOT NULL GROUP BY 1, 2)"""


def top_items_per_root_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten highest-rated items per root category, for cold-start visitors."""
    dataset = ShopDataset(spark, folder)
    return merchandising.top_items_per_root(
        dataset.events(), dataset.properties(), dataset.ancestors()
    )


TOP_ITEMS_PER_ROOT_CATEGORY_SQL = f"""
SELECT ancestorid,
    (row_number() OVER (PARTITION BY ancestorid ORDER BY points DESC, itemid))::INT AS place,
    itemid, points::DOUBLE AS rating
FROM (SELECT itemid, sum({EVENT_WEIGHT}) AS points FROM shop_events GROUP BY 1)
JOIN (
    SELECT itemid, categoryid FROM {CATEGORY_SNAPSHOTS} WHERE ts_ms IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY itemid ORDER BY ts_ms DESC, categoryid DESC)
) USING (itemid)
JOIN {CATEGORY_PATHS} USING (categoryid)
QUALIFY place <= 10"""
