"""Jobs that export and maintain the category tree and enrich events with catalogue data."""

import logging
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.functions.csv_records import parse_valid_records
from aislewise.operators import categories
from aislewise.operators.enrichment import (
    category_timeline,
    event_features,
    property_recency,
)
from aislewise.operators.sizing import bounded_tasks, estimate_num_partitions
from aislewise.schemas import (
    ANCESTOR_MAP,
    CATEGORIES,
    EVENTS,
    PROPERTIES,
    TOPIC_MESSAGES,
)
from aislewise.session import run_concurrently
from aislewise.sources import storage
from aislewise.sources.csv_files import (
    Locations,
    normalize_locations,
    read_exported_csv,
    replace_single_csv,
    write_new_csv,
)
from aislewise.sources.feeds import read_feed
from aislewise.sources.scratch import materialize, releasing_scratch
from aislewise.sources.tables import StoredTable, combine_rule

# Number of top-level categories in the shop; any other count suggests a corrupt tree.
EXPECTED_ROOTS = 25

_MESSAGE_ORDER = ("arrived_ms", "shard", "offset_no")

log = logging.getLogger(__name__)


def export_root_categories(
    spark: SparkSession, source: Locations, export: str, format: str = "csv"
) -> DataFrame:
    """Export categories with no parent to a single CSV file, overwriting any previous export."""
    tree = read_feed(spark, CATEGORIES, source, format)
    replace_single_csv(categories.root_categories(tree), export)
    roots = read_exported_csv(spark, export, "categoryid long")
    log.info("exported %d root categories", roots.count())
    return roots


@releasing_scratch
def export_ancestor_map(
    spark: SparkSession,
    source: Locations,
    export: str,
    format: str = "csv",
    expected_roots: int = EXPECTED_ROOTS,
    single_file: bool = True,
) -> DataFrame:
    """Export the category-to-root mapping as CSV, failing if the export already exists."""
    if storage.exists(spark, export):
        raise FileExistsError(f"{export} already exists")
    tree = read_feed(spark, CATEGORIES, source, format)
    write_new_csv(categories.ancestor_map(tree), export, single_file)
    ancestors = read_exported_csv(spark, export, ANCESTOR_MAP)
    root_count = categories.ancestor_count(ancestors).first().ancestors
    level = logging.INFO if root_count == expected_roots else logging.WARNING
    log.log(
        level,
        "the map has %d distinct ancestors; expected %d",
        root_count,
        expected_roots,
    )
    return ancestors


@releasing_scratch
def export_event_features(
    spark: SparkSession,
    events: Locations,
    properties: Locations,
    tree: Locations,
    ancestor_map: str,
    output: str,
    format: str = "csv",
    name: str = "event_features",
    temporary: bool = False,
) -> DataFrame:
    """Write every event enriched with its weight, root category and property recency.

    Roots are read from the export at ``ancestor_map``, which is built from ``tree`` if missing.
    The output is registered as ``name`` in the catalog, or as a temp view if ``temporary`` is set.
    """
    events_df = read_feed(spark, EVENTS, events, format)
    snapshots = read_feed(spark, PROPERTIES, properties, format)

    def get_or_create_ancestor_map() -> DataFrame:
        if storage.exists(spark, ancestor_map):
            return read_exported_csv(spark, ancestor_map, ANCESTOR_MAP)
        return export_ancestor_map(spark, tree, ancestor_map, format, single_file=False)

    tasks = [
        get_or_create_ancestor_map,
        lambda: category_timeline(snapshots),
        lambda: materialize(property_recency(events_df, snapshots), "recency"),
    ]
    table = StoredTable(spark, output)
    with bounded_tasks(spark, estimate_num_partitions(events_df, snapshots)):
        ancestors, timeline, recency = run_concurrently(spark, call, tasks)
        enriched = event_features(
            events_df, timeline.with_details(ancestors, "categoryid"), recency
        )
        output_df = table.replace(enriched)
    if temporary:
        output_df.createOrReplaceTempView(name)
    else:
        table.publish_as(name)
    return output_df


@combine_rule
def latest_parents(edges: DataFrame) -> DataFrame:
    """Return each category's latest parent in message order; edges with no message rank lowest."""
    latest = F.max(F.struct(*_MESSAGE_ORDER, "parentid")).alias("last")
    return edges.groupBy("categoryid").agg(latest).select("categoryid", "last.*")


def open_tree_table(spark: SparkSession, location: str) -> StoredTable:
    """Open a tree table: one row per category, with the message that last set its parent."""
    return StoredTable(spark, location, latest_parents)


@releasing_scratch
def store_category_tree(
    spark: SparkSession,
    source: Locations,
    tree: str,
    ancestors: str,
    format: str = "csv",
) -> DataFrame:
    """Overwrite the tree and its ancestor map as the baseline for updates from the topic."""
    parents = categories.deduplicate_parents(
        read_feed(spark, CATEGORIES, source, format)
    )
    null_message_cols = {name: F.lit(None).cast("long") for name in _MESSAGE_ORDER}
    tree_df = open_tree_table(spark, tree).replace(
        parents.withColumns(null_message_cols)
    )
    return StoredTable(spark, ancestors).replace(categories.ancestor_map(tree_df))


def apply_category_changes(
    spark: SparkSession, messages: Locations, tree: str, ancestors: str
) -> DataFrame:
    """Upsert new and moved categories from a table of topic messages and rebuild the ancestor map.

    Each category's latest message wins regardless of processing order, so replays are idempotent.
    Returns the tree with each category's current root and its previous root (``old_ancestorid``).
    """
    messages_df = spark.read.schema(TOPIC_MESSAGES).parquet(
        *normalize_locations(messages)
    )
    category_messages = messages_df.where(F.col("topic") == CATEGORIES.topic)
    records = parse_valid_records(
        category_messages, "payload", CATEGORIES.schema, *_MESSAGE_ORDER
    )
    changes = latest_parents(records.where(F.isnotnull("categoryid")))

    tree_table = open_tree_table(spark, tree)
    ancestor_table = StoredTable(spark, ancestors)
    old_ancestors = ancestor_table.read().withColumnRenamed(
        "ancestorid", "old_ancestorid"
    )
    tree_table.upsert(changes)
    parents = materialize(tree_table.read().select("categoryid", "parentid"), "tree")
    new_ancestors = ancestor_table.replace(categories.ancestor_map(parents))
    return parents.join(new_ancestors, "categoryid").join(
        old_ancestors, "categoryid", "left"
    )
