"""A Spark SQL report over inputs and stored results in multiple formats."""

from operator import call

from pyspark.sql import DataFrame, SparkSession

from aislewise.jobs import catalogue
from aislewise.jobs.sql import NamedTable, run_sql
from aislewise.jobs.streams import land_topics
from aislewise.operators.sizing import bounded_tasks, estimate_num_partitions
from aislewise.plans.categories import CATEGORY_TREE_UPSERT_SQL
from aislewise.plans.shared_sql import (
    CATEGORY_SNAPSHOTS,
    EVENT_FIELDS,
    valid_records_sql,
    topic_records_sql,
)
from aislewise.plans.shop import ShopDataset
from aislewise.schemas import EVENTS
from aislewise.session import run_concurrently
from aislewise.sources.scratch import materialize
from aislewise.streaming.landing import Landing

_TRAFFIC_BY_SOURCE_AND_ROOT = r"""
WITH traffic AS (
    SELECT 'log' AS source, visitorid, itemid FROM logged_events
    UNION ALL SELECT 'csv', visitorid, itemid FROM exported_events
    UNION ALL SELECT 'topic', visitorid, itemid FROM landed_events),
filed AS (
    SELECT itemid, max(struct(ts_ms, try_cast(value AS BIGINT) AS id)).id AS categoryid
    FROM snapshots
    WHERE property = 'categoryid' AND ts_ms IS NOT NULL AND value RLIKE r'\A[0-9]{1,18}\z'
    GROUP BY itemid),
roots AS (SELECT itemid, ancestorid FROM filed JOIN ancestor_map USING (categoryid))
SELECT source, ancestorid, count(*) AS events,
    count(DISTINCT visitorid) AS visitors, count(DISTINCT itemid) AS items
FROM traffic LEFT JOIN roots USING (itemid)
GROUP BY source, ancestorid"""


def named_sources_sql_report(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate traffic by source (log, CSV or topic) and root category of the upserted tree."""
    dataset = ShopDataset(spark, folder)
    messages_path = dataset.location("topic_messages")
    landing_path, tree_path, roots_path, export_path = map(
        dataset.scratch, ("landed", "tree", "roots", "ancestor-map")
    )

    def land_messages() -> None:
        land_topics(spark, messages_path, landing_path, dataset.scratch("progress"))

    def upsert_tree_and_export_ancestors() -> None:
        catalogue.store_category_tree(
            spark, dataset.location("category_tree"), tree_path, roots_path, "parquet"
        )
        catalogue.apply_category_changes(spark, messages_path, tree_path, roots_path)
        catalogue.export_ancestor_map(
            spark, tree_path, export_path, "stored", single_file=False
        )

    run_concurrently(spark, call, [land_messages, upsert_tree_and_export_ancestors])
    tables = [
        NamedTable(
            "logged_events", "parquet", dataset.location("shop_events"), "events"
        ),
        NamedTable(
            "exported_events", "lines", dataset.location("event_csv_lines"), "events"
        ),
        NamedTable(
            "landed_events",
            "avro",
            Landing(spark, landing_path).folder(EVENTS),
            "events",
        ),
        NamedTable(
            "snapshots", "parquet", dataset.location("item_properties"), "properties"
        ),
        NamedTable("current_tree", "stored", tree_path, "tree"),
        NamedTable("ancestor_map", "ancestors", export_path),
    ]
    # The result is small, but the two distinct counts hold each event twice in task memory.
    input_dfs = (
        dataset.events(),
        dataset.table("event_csv_lines"),
        dataset.messages(),
        dataset.properties(),
    )
    with bounded_tasks(spark, estimate_num_partitions(*input_dfs)):
        return materialize(
            run_sql(spark, _TRAFFIC_BY_SOURCE_AND_ROOT, tables), "report"
        )


NAMED_SOURCES_SQL_REPORT_SQL = f"""
WITH traffic AS (
    SELECT 'log' AS source, visitorid, itemid FROM shop_events
    UNION ALL SELECT 'csv', visitorid, itemid FROM {valid_records_sql("event_csv_lines", EVENT_FIELDS)}
    UNION ALL SELECT 'topic', visitorid, itemid FROM {topic_records_sql("events", EVENT_FIELDS)}),
filed AS (
    SELECT itemid, last(categoryid ORDER BY ts_ms, categoryid) AS categoryid
    FROM {CATEGORY_SNAPSHOTS} WHERE ts_ms IS NOT NULL GROUP BY 1)
SELECT source, ancestorid, count(*) AS events,
    count(DISTINCT visitorid) AS visitors, count(DISTINCT itemid) AS items
FROM traffic LEFT JOIN filed USING (itemid)
LEFT JOIN ({CATEGORY_TREE_UPSERT_SQL}) USING (categoryid)
GROUP BY 1, 2"""
