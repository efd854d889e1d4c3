"""Conversion funnel queries over view, add-to-cart and purchase events."""

from pyspark.sql import DataFrame, SparkSession

from aislewise.jobs.reports import (
    report_visitor_funnel,
    store_bought_together,
    store_sessions,
)
from aislewise.operators import funnel
from aislewise.operators.enrichment import with_stock
from aislewise.plans.shared_sql import (
    FUNNEL_COUNTS,
    FUNNEL_METRICS,
    HAS_VISITOR_AND_ITEM,
    IN_TIMESTAMP_RANGE,
    VISITOR_COUNTS,
)
from aislewise.plans.shop import ShopDataset


def action_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count total events, views, add-to-cart events and purchases."""
    return funnel.action_counts(ShopDataset(spark, folder).events())


ACTION_COUNTS_SQL = f"SELECT {FUNNEL_COUNTS} FROM shop_events"


def visitor_funnel_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return a report of funnel counts and conversion rates per visitor."""
    dataset = ShopDataset(spark, folder)
    return report_visitor_funnel(
        spark, dataset.location("shop_events"), dataset.scratch("report"), "parquet"
    )


VISITOR_FUNNEL_REPORT_SQL = (
    f"SELECT visitorid, {FUNNEL_METRICS} FROM shop_events GROUP BY 1"
)


def top_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top twenty visitors by purchase count, with their conversion rates."""
    return funnel.top_buyers(funnel.visitor_funnel(ShopDataset(spark, folder).events()))


TOP_BUYERS_SQL = f"""
SELECT (row_number() OVER (ORDER BY transactions DESC, visitorid NULLS LAST))::INT AS place, *
FROM ({VISITOR_FUNNEL_REPORT_SQL}) QUALIFY place <= 20"""


def high_converters(spark: SparkSession, folder: str) -> DataFrame:
    """Return visitors whose purchases make up more than half of their events."""
    return funnel.high_converters(
        funnel.visitor_funnel(ShopDataset(spark, folder).events())
    )


HIGH_CONVERTERS_SQL = (
    f"SELECT * FROM ({VISITOR_FUNNEL_REPORT_SQL}) WHERE 2 * transactions > total"
)


def frequent_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Return visitors with more than ten purchases."""
    return funnel.frequent_buyers(
        funnel.visitor_funnel(ShopDataset(spark, folder).events())
    )


FREQUENT_BUYERS_SQL = (
    f"SELECT * FROM ({VISITOR_FUNNEL_REPORT_SQL}) WHERE transactions > 10"
)


def item_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Compute unique visitors, funnel counts and conversion rates for each item in events."""
    return funnel.item_funnel(ShopDataset(spark, folder).events())


ITEM_FUNNEL_SQL = f"""
SELECT itemid, count(DISTINCT visitorid) AS visitors, {FUNNEL_METRICS} FROM shop_events GROUP BY 1"""


def funnel_by_activity_band(spark: SparkSession, folder: str) -> DataFrame:
    """Compute funnel metrics for single-event, occasional and high-activity visitors."""
    return funnel.funnel_by_activity_band(
        funnel.visitor_funnel(ShopDataset(spark, folder).events())
    )


FUNNEL_BY_ACTIVITY_BAND_SQL = f"""
SELECT CASE WHEN counted_events = 1 THEN 'single' WHEN counted_events <= 10 THEN 'few' ELSE 'many'
    END AS band, count(DISTINCT [e.visitorid]) AS visitors, {FUNNEL_METRICS}
FROM shop_events e JOIN {VISITOR_COUNTS} c ON e.visitorid IS NOT DISTINCT FROM c.visitorid
GROUP BY 1"""


def funnel_by_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Compute funnel metrics by availability at event time: in stock, out of stock or unknown."""
    dataset = ShopDataset(spark, folder)
    return funnel.funnel_by(with_stock(dataset.events(), dataset.properties()), "stock")


FUNNEL_BY_AVAILABILITY_SQL = f"""
SELECT CASE available WHEN '1' THEN 'in_stock' WHEN '0' THEN 'out_of_stock' ELSE 'unknown'
    END AS stock, {FUNNEL_METRICS}
FROM (SELECT event, (
    SELECT s.value FROM item_properties s
    WHERE s.itemid = e.itemid AND s.ts_ms < e.ts_ms
        AND s.property = 'available' AND s.value IN ('0', '1')
    ORDER BY s.ts_ms DESC, s.value DESC LIMIT 1) AS available FROM shop_events e)
GROUP BY 1"""


def purchases_without_cart(spark: SparkSession, folder: str) -> DataFrame:
    """Return purchases with no prior add-to-cart, which explain rates that are null or above 1."""
    return funnel.purchases_without_cart(ShopDataset(spark, folder).events())


_EARLIER = """SELECT 1 FROM shop_events e
    WHERE e.visitorid = p.visitorid AND e.itemid = p.itemid AND e.ts_ms <= p.ts_ms"""

PURCHASES_WITHOUT_CART_SQL = f"""
SELECT ts_ms, visitorid, itemid, transactionid, EXISTS ({_EARLIER} AND e.event = 'view') AS viewed
FROM shop_events p
WHERE event = 'transaction' AND ts_ms IS NOT NULL AND {HAS_VISITOR_AND_ITEM}
    AND NOT EXISTS ({_EARLIER} AND e.event = 'addtocart')"""


def visitor_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return visitor sessions, using a 30-minute inactivity timeout."""
    dataset = ShopDataset(spark, folder)
    return store_sessions(
        spark, dataset.location("shop_events"), dataset.scratch("sessions"), "parquet"
    )


VISITOR_SESSIONS_SQL = f"""
WITH instants AS (
    SELECT visitorid, ts_ms,
        coalesce(ts_ms - lag(ts_ms) OVER (PARTITION BY visitorid ORDER BY ts_ms) > 1800000, true)
            AS starts
    FROM shop_events WHERE visitorid IS NOT NULL AND ts_ms {IN_TIMESTAMP_RANGE} GROUP BY 1, 2),
numbered AS (
    SELECT *, (sum(starts::INT) OVER (PARTITION BY visitorid ORDER BY ts_ms))::BIGINT AS session_no
    FROM instants)
SELECT visitorid, session_no, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, {FUNNEL_COUNTS},
    count(DISTINCT itemid) AS items
FROM shop_events JOIN numbered USING (visitorid, ts_ms) GROUP BY 1, 2"""


def items_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return the ten items most frequently bought with each item."""
    dataset = ShopDataset(spark, folder)
    input_path = dataset.location("shop_events")
    output_path = dataset.scratch("bought-together")
    return store_bought_together(spark, input_path, output_path, "parquet")


ITEMS_BOUGHT_TOGETHER_SQL = """
WITH lines AS (
    SELECT transactionid, itemid, count(*) OVER (PARTITION BY itemid) AS orders FROM shop_events
    WHERE event = 'transaction' AND transactionid IS NOT NULL AND itemid IS NOT NULL GROUP BY 1, 2)
SELECT a.itemid,
    (row_number() OVER (PARTITION BY a.itemid ORDER BY count(*) DESC, b.itemid))::INT AS place,
    b.itemid AS other_itemid, count(*) AS orders_together, count(*) / a.orders AS confidence,
    count(*) / a.orders / b.orders * (SELECT count(DISTINCT transactionid) FROM lines) AS lift
FROM lines a JOIN lines b ON a.transactionid = b.transactionid AND a.itemid <> b.itemid
GROUP BY a.itemid, b.itemid, a.orders, b.orders QUALIFY place <= 10"""
