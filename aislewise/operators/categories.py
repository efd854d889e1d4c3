"""Category hierarchy operations: profiling, root lookup and ancestor paths.

Input trees may be inconsistent. A category's parent is its smallest non-null ``parentid``, and a
category whose parent chain reaches a cycle or a missing id has no root.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.operators.skew import skew_join
from aislewise.sources.scratch import materialize

# Each pass multiplies the distance traversed by this factor, so depth d takes about log(d) passes.
JUMPS_PER_PASS = 4


def tree_profile(tree: DataFrame) -> DataFrame:
    """Return one row counting tree rows, distinct categories, parentless rows and distinct edges."""
    edges = tree.groupBy("categoryid", "parentid").count()
    return edges.agg(
        F.zeroifnull(F.sum("count")).alias("tree_rows"),
        F.count_distinct("categoryid").alias("categories"),
        F.zeroifnull(F.sum(F.when(F.isnull("parentid"), F.col("count")))).alias(
            "parentless_rows"
        ),
        F.count("*").alias("distinct_edges"),
    )


def root_categories(tree: DataFrame) -> DataFrame:
    """Return categories that have a row with a null parent, even if another row specifies one."""
    roots = tree.where(F.isnull("parentid") & F.isnotnull("categoryid"))
    return roots.select("categoryid").distinct()


def child_categories(tree: DataFrame) -> DataFrame:
    """Return the distinct edges with a non-null parent, ordered by parent and then child."""
    edges = tree.where(F.isnotnull("parentid")).select("parentid", "categoryid")
    return edges.distinct().orderBy("parentid", "categoryid")


def parent_categories(tree: DataFrame) -> DataFrame:
    """Count the direct children of each parent; a null parent represents the top level."""
    return tree.groupBy("parentid").agg(
        F.count_distinct("categoryid").alias("children")
    )


def deduplicate_parents(tree: DataFrame) -> DataFrame:
    """Return one row per category, keeping its smallest non-null ``parentid``, if any."""
    categories = tree.where(F.isnotnull("categoryid"))
    return categories.groupBy("categoryid").agg(F.min("parentid").alias("parentid"))


def ancestor_map(tree: DataFrame) -> DataFrame:
    """Map each category to its root ``ancestorid``: itself for a root, null if it has none."""
    root = F.when(F.col("rooted"), F.col("top"))
    return _traverse_to_roots(tree, keep_paths=False).select(
        "categoryid", root.alias("ancestorid")
    )


def ancestor_count(ancestors: DataFrame) -> DataFrame:
    """Return one row with the number of distinct roots in an ancestor map."""
    return ancestors.agg(F.count_distinct("ancestorid").alias("ancestors"))


def category_paths(tree: DataFrame) -> DataFrame:
    """Return each category's root, depth and ``path`` from the root, or nulls if it has no root."""
    has_root = F.col("rooted")
    return _traverse_to_roots(tree, keep_paths=True).select(
        "categoryid",
        F.when(has_root, F.col("top")).alias("ancestorid"),
        F.when(has_root, F.col("depth")).cast("int").alias("depth"),
        F.when(has_root, F.col("path")).alias("path"),
    )


def validate_tree(tree: DataFrame) -> DataFrame:
    """Return one row per category and fault that makes its root ambiguous or unreachable.

    ``several_parents``  its rows have conflicting parents
    ``missing_parent``   its parent has no row
    ``in_cycle``         it is its own ancestor
    ``cut_off``          an ancestor has a missing parent or is in a cycle
    """
    categories = (
        tree.where(F.isnotnull("categoryid"))
        .distinct()
        .groupBy("categoryid")
        .agg(F.min("parentid").alias("parentid"), F.count("*").alias("parents"))
    )
    traversals = _traverse_to_roots(tree, keep_paths=False)
    known_parents = traversals.select(
        F.col("categoryid").alias("parentid"), F.lit(True).alias("parent_known")
    )
    cycle_members = _find_cycle_members(traversals).withColumn("in_cycle", F.lit(True))
    joined = categories.join(traversals, "categoryid").join(
        cycle_members, "categoryid", "left"
    )
    joined = skew_join(joined, known_parents, "parentid", "left")

    parent_fault = F.when(F.col("parents") > 1, "several_parents")
    reason = F.when(F.isnull("parent_known"), "missing_parent").when(
        F.col("in_cycle"), "in_cycle"
    )
    root_fault = F.when(~F.col("rooted"), reason.otherwise("cut_off"))
    fault = F.explode(F.array(parent_fault, root_fault)).alias("fault")
    return joined.select("categoryid", fault, "parentid").where(F.isnotnull("fault"))


def _traverse_to_roots(tree: DataFrame, keep_paths: bool) -> DataFrame:
    """Traverse from all categories to their roots in parallel, using pointer jumping.

    ``top`` is the ancestor reached after ``depth`` edges. ``rooted`` is true once ``top`` is known
    to be a root, and ``top`` becomes null if the traversal reaches a missing id.
    """
    traversals = deduplicate_parents(tree).select(
        "categoryid",
        F.coalesce("parentid", "categoryid").alias("top"),
        F.isnotnull("parentid").cast("long").alias("depth"),
        F.isnull("parentid").alias("rooted"),
        *([F.array("categoryid").alias("path")] if keep_paths else []),
    )
    traversals = materialize(traversals, "walks")
    levels_covered = 1
    while True:
        traversals = _jump_pointers(traversals)
        levels_covered *= JUMPS_PER_PASS
        # Depths are contiguous: if the last level covered is empty, so are all deeper levels,
        # and the traversals that are still active will never reach a root.
        if traversals.where(
            F.col("rooted") & (F.col("depth") == levels_covered - 1)
        ).isEmpty():
            return traversals


def _jump_pointers(traversals: DataFrame) -> DataFrame:
    """Extend each active traversal with the traversals of the ancestors it reaches."""
    next_hops = traversals.toDF(*(f"next_{name}" for name in traversals.columns))
    is_active = ~F.col("rooted") & F.isnotnull("top")
    # Shuffle finished traversals by their own id to avoid skew on a few root ids.
    join_key = F.when(is_active, F.col("top")).otherwise(F.col("categoryid"))
    join_condition = is_active & (join_key == F.col("next_categoryid"))
    update_exprs = {
        "categoryid": F.col("categoryid"),
        "top": F.when(F.col("rooted"), F.col("top")).otherwise(F.col("next_top")),
        "depth": F.col("depth") + F.zeroifnull("next_depth"),
        "rooted": F.coalesce("next_rooted", "rooted"),
        "path": F.coalesce(F.concat("next_path", "path"), "path"),
    }
    columns = [update_exprs[name].alias(name) for name in traversals.columns]
    for _ in range(JUMPS_PER_PASS - 1):
        traversals = skew_join(traversals, next_hops, join_condition, "left").select(
            *columns
        )
    return materialize(traversals, "walks")


def _find_cycle_members(traversals: DataFrame) -> DataFrame:
    """Find categories in cycles by advancing active traversals until the frontier stops shrinking."""
    prev_size = None
    while True:
        traversals = traversals.where(~F.col("rooted") & F.isnotnull("top"))
        frontier = traversals.select(F.col("top").alias("categoryid")).distinct()
        frontier_size = frontier.count()
        if frontier_size in (0, prev_size):
            return frontier
        traversals = _jump_pointers(traversals)
        prev_size = frontier_size
