"""Queries for category tree structure and validation."""

from pyspark.sql import DataFrame, SparkSession

from aislewise.jobs import catalogue
from aislewise.jobs.reports import report_category_statistics
from aislewise.operators import categories
from aislewise.plans.shared_sql import (
    CATEGORY_FIELDS,
    CATEGORY_PARENTS,
    CATEGORY_PATHS,
    valid_records_sql,
    category_paths_sql,
    topic_records_sql,
)
from aislewise.plans.shop import ShopDataset

_EXPORTED_TREE = (
    f"WITH category_tree AS {valid_records_sql('category_csv_lines', CATEGORY_FIELDS)}"
)


def category_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tree's rows, categories, parentless rows and distinct edges."""
    return categories.tree_profile(ShopDataset(spark, folder).tree())


CATEGORY_PROFILE_SQL = """
SELECT count(*) AS tree_rows, count(DISTINCT categoryid) AS categories,
    count(*) FILTER (parentid IS NULL) AS parentless_rows,
    count(DISTINCT (categoryid, parentid)) AS distinct_edges
FROM category_tree"""


def category_statistics_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return summary statistics for the category CSV export."""
    dataset = ShopDataset(spark, folder)
    return report_category_statistics(
        spark,
        dataset.location("category_csv_lines"),
        dataset.scratch("report"),
        "lines",
    )


CATEGORY_STATISTICS_REPORT_SQL = f"{_EXPORTED_TREE} {CATEGORY_PROFILE_SQL}"


def child_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Return the direct children of each parent category."""
    return categories.child_categories(ShopDataset(spark, folder).tree())


CHILD_CATEGORIES_SQL = """
SELECT DISTINCT parentid, categoryid FROM category_tree
WHERE parentid IS NOT NULL ORDER BY 1, 2 NULLS FIRST"""


def parent_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Count the direct children of each parent category."""
    return categories.parent_categories(ShopDataset(spark, folder).tree())


PARENT_CATEGORIES_SQL = """
SELECT parentid, count(DISTINCT categoryid) AS children FROM category_tree GROUP BY 1"""


def root_category_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the root categories to CSV and return them."""
    dataset = ShopDataset(spark, folder)
    return catalogue.export_root_categories(
        spark, dataset.location("category_tree"), dataset.scratch("roots"), "parquet"
    )


ROOT_CATEGORY_EXPORT_SQL = """
SELECT DISTINCT categoryid FROM category_tree WHERE parentid IS NULL AND categoryid IS NOT NULL"""


def category_ancestors(spark: SparkSession, folder: str) -> DataFrame:
    """Map each category to its root category."""
    return ShopDataset(spark, folder).ancestors()


CATEGORY_ANCESTORS_SQL = f"""
SELECT categoryid, ancestorid FROM {CATEGORY_PARENTS} LEFT JOIN {CATEGORY_PATHS} USING (categoryid)"""


def ancestor_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count the distinct roots in the ancestor map as a sanity check on the tree."""
    return categories.ancestor_count(ShopDataset(spark, folder).ancestors())


ANCESTOR_COUNT_SQL = (
    f"SELECT count(DISTINCT ancestorid) AS ancestors FROM {CATEGORY_PATHS}"
)


def category_ancestor_export(spark: SparkSession, folder: str) -> DataFrame:
    """Build the ancestor map from the category CSV export, write it to CSV and read it back."""
    dataset = ShopDataset(spark, folder)
    return catalogue.export_ancestor_map(
        spark,
        dataset.location("category_csv_lines"),
        dataset.scratch("ancestors"),
        "lines",
    )


CATEGORY_ANCESTOR_EXPORT_SQL = f"{_EXPORTED_TREE} {CATEGORY_ANCESTORS_SQL}"


def category_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Return each category's depth and path from its root, for breadcrumbs and roll-ups."""
    return categories.category_paths(ShopDataset(spark, folder).tree())


CATEGORY_PATHS_SQL = f"""
SELECT categoryid, ancestorid, (len(path) - 1)::INT AS depth, path
FROM {CATEGORY_PARENTS} LEFT JOIN {CATEGORY_PATHS} USING (categoryid)"""


def category_tree_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Return categories whose root is ambiguous or unreachable, with the reason."""
    return categories.validate_tree(ShopDataset(spark, folder).tree())


CATEGORY_TREE_FAULTS_SQL = f"""
WITH RECURSIVE listed AS {CATEGORY_PARENTS}, above AS (
    SELECT categoryid, parentid AS reached FROM listed
    UNION
    SELECT a.categoryid, l.parentid FROM above a JOIN listed l ON l.categoryid = a.reached)
SELECT categoryid, CASE
    WHEN parentid NOT IN (SELECT categoryid FROM listed) THEN 'missing_parent'
    WHEN categoryid IN (SELECT categoryid FROM above WHERE reached = categoryid) THEN 'in_cycle'
    ELSE 'cut_off' END AS fault, parentid
FROM listed WHERE categoryid NOT IN (SELECT categoryid FROM above WHERE reached IS NULL)
UNION ALL
SELECT categoryid, 'several_parents', min(parentid) FROM (SELECT DISTINCT * FROM category_tree)
WHERE categoryid IS NOT NULL GROUP BY 1 HAVING count(*) > 1"""


def category_tree_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the categories topic into the stored tree and return it with new and old roots."""
    dataset = ShopDataset(spark, folder)
    table_paths = dataset.scratch("tree"), dataset.scratch("ancestors")
    catalogue.store_category_tree(
        spark, dataset.location("category_tree"), *table_paths, "parquet"
    )
    return catalogue.apply_category_changes(
        spark, dataset.location("topic_messages"), *table_paths
    )


CATEGORY_TREE_UPSERT_SQL = f"""
WITH changes AS (
    SELECT categoryid, parentid FROM {topic_records_sql("categories", CATEGORY_FIELDS)}
    WHERE categoryid IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY categoryid ORDER BY arrived_ms DESC, shard DESC, offset_no DESC)),
new_tree AS (FROM changes UNION ALL FROM {CATEGORY_PARENTS} ANTI JOIN changes USING (categoryid))
SELECT categoryid, parentid, n.ancestorid, o.ancestorid AS old_ancestorid
FROM new_tree
LEFT JOIN {category_paths_sql("(FROM new_tree)")} n USING (categoryid)
LEFT JOIN {CATEGORY_PATHS} o USING (categoryid)"""
