"""Data skew utilities that spread hot keys across multiple tasks.

A promoted item or a crawler can account for a third of all rows. Simple aggregations handle this
through map-side partial aggregation. Joins, per-key lists and windows do not, so they use
``skew_join``, ``salt_skewed_keys`` and ``paginate``. None of these drops or samples result rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislewise.functions.draws import hash_bucket
from aislewise.session import apply_defaults
from aislewise.sources.scratch import materialize

MAX_WINDOW_ROWS = 200_000
PAGE_FAN_OUT = 64


def skew_join(
    facts: DataFrame, lookup: DataFrame, on: str | list | Column, how: str = "inner"
) -> DataFrame:
    """Join ``facts``, which may be skewed on the join key, to a lookup with few rows per key.

    Spark broadcasts the lookup if its runtime size allows. Otherwise adaptive execution splits
    each skewed fact partition into several tasks. It can only split a shuffle introduced by the
    join itself, so ``materialize`` any input that was just grouped by the join key.
    """
    apply_defaults(facts.sparkSession)
    return facts.join(lookup, on, how)


def _find_skewed_groups(
    df: DataFrame, keys: Sequence[str], limit: int
) -> tuple[DataFrame | None, int]:
    """Return the groups exceeding ``limit`` rows and the largest group size, or ``(None, 0)``."""
    group_sizes = df.groupBy(*keys).agg(F.count("*").alias("group_rows"))
    skewed_groups = group_sizes.where(F.col("group_rows") > limit)
    largest_group = skewed_groups.orderBy(F.desc("group_rows")).first()
    if largest_group is None:
        return None, 0
    return materialize(skewed_groups, "long-groups"), largest_group.group_rows


def salt_skewed_keys(
    df: DataFrame, key: str, hash_col: str, limit: int
) -> tuple[DataFrame, bool]:
    """Salt skewed keys by hashing ``hash_col`` into buckets of about ``limit`` rows.

    Adds the salt (``part``) and bucket count (``parts``). Also returns whether any key was salted.
    """
    skewed_groups, _ = _find_skewed_groups(df, [key], limit)
    if skewed_groups is None:
        return df.withColumns({"part": F.lit(0), "parts": F.lit(1)}), False
    num_buckets = F.coalesce(F.ceil(F.col("group_rows") / limit), F.lit(1)).cast("int")
    joined_df = skew_join(df, skewed_groups, key, "left")
    salted_df = joined_df.withColumns(
        {"part": hash_bucket(num_buckets, hash_col), "parts": num_buckets}
    )
    return salted_df.drop("group_rows"), True


@dataclass(frozen=True)
class Pages:
    """Range-partitions skewed groups into pages so that window functions can run per page.

    A page is identified by its lower bound. Rows in non-skewed groups have a null page.
    ``levels`` holds the page boundaries from coarse to fine. Each level subdivides the previous
    one, so a row is compared with only a few boundaries regardless of group size.
    """

    keys: Sequence[str]
    long_groups: DataFrame | None = None
    levels: Sequence[DataFrame] = ()

    def assign(
        self, df: DataFrame, order_col: str, just_before: bool = False
    ) -> DataFrame:
        """Add the ``page`` containing ``order_col``; ``just_before`` uses (start, stop] ranges."""
        df = df.withColumn("page", F.lit(None).cast(df.schema[order_col].dataType))
        for level in self.levels:
            df = _assign_pages_at_level(df, level, self.keys, order_col, just_before)
        return df


def paginate(df: DataFrame, keys: Sequence[str], order_col: str, limit: int) -> Pages:
    """Compute page boundaries for groups over ``limit`` rows; costs one count if there are none.

    Boundaries are sampled by hash, so pages average ``limit / 4`` distinct ``order_col`` values
    regardless of their distribution, and the result is deterministic across task retries.
    """
    skewed_groups, max_group_size = _find_skewed_groups(df, keys, limit)
    if skewed_groups is None:
        return Pages(keys)

    strides = [max(limit // 4, 2)]
    while strides[0] * PAGE_FAN_OUT < max_group_size:
        strides.insert(0, strides[0] * PAGE_FAN_OUT)

    skewed_df = skew_join(
        df,
        _prefix_boundary_keys(skewed_groups, keys),
        _group_join_conditions(keys),
        "left_semi",
    )
    # Also emit every row with hash 0, so that each group's first row is a boundary at every level.
    row_hash = F.xxhash64(*keys, order_col)
    sampled_hashes = F.when(
        row_hash % strides[-1] == 0, F.array(F.lit(0), row_hash)
    ).otherwise(F.array(F.lit(0)))
    candidates = skewed_df.select(
        *keys, order_col, F.explode(sampled_hashes).alias("draw")
    )
    boundaries = candidates.groupBy(*keys, "draw").agg(
        F.min(order_col).alias(order_col)
    )
    boundaries = Pages(keys).assign(materialize(boundaries, "cuts"), order_col)

    levels = []
    window = Window.partitionBy(*keys, "page").orderBy(order_col)
    for stride in strides:
        page_starts = (
            boundaries.where(F.col("draw") % stride == 0)
            .select(*keys, "page", order_col)
            .distinct()
        )
        level = page_starts.withColumn("cut_stop", F.lead(order_col).over(window))
        level = level.withColumnsRenamed({"page": "cut_parent", order_col: "cut_start"})
        levels.append(materialize(_prefix_boundary_keys(level, keys), "pages"))
        boundaries = _assign_pages_at_level(
            boundaries, levels[-1], keys, order_col, just_before=False
        )
    return Pages(keys, skewed_groups, levels)


def _prefix_boundary_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.withColumnsRenamed({key: f"cut_key_{key}" for key in keys})


def _group_join_conditions(keys: Sequence[str]) -> list[Column]:
    return [F.col(key).eqNullSafe(F.col(f"cut_key_{key}")) for key in keys]


def _assign_pages_at_level(
    df: DataFrame,
    level: DataFrame,
    keys: Sequence[str],
    order_col: str,
    just_before: bool,
) -> DataFrame:
    value = F.col(order_col)
    start = F.col("cut_start")
    stop = F.col("cut_stop")
    within_lower, within_upper = (
        (start < value, value <= stop)
        if just_before
        else (start <= value, value < stop)
    )
    matches_parent = F.col("page").eqNullSafe(F.col("cut_parent"))
    join_conditions = [
        *_group_join_conditions(keys),
        matches_parent,
        within_lower,
        stop.isNull() | within_upper,
    ]
    return (
        skew_join(df, level, join_conditions, "left")
        .withColumn("page", start)
        .drop(*level.columns)
    )


def with_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    limit: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Add a 0-based row number within each group (``place``) and the ``group_size``.

    ``order_by`` must be ascending and have no ties. ``df`` is evaluated more than once.
    """
    sort_key = F.struct(*(column.alias(f"by_{i}") for i, column in enumerate(order_by)))
    keyed_df = df.withColumn("sort_key", sort_key)
    pages = paginate(keyed_df, keys, "sort_key", limit)
    paged_df = pages.assign(keyed_df, "sort_key")

    page_window = Window.partitionBy(*keys, "page").orderBy(*order_by)
    full_page_window = page_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered_df = paged_df.withColumns(
        {
            "place": F.row_number().over(page_window).cast("long") - 1,
            "group_size": F.count("*").over(full_page_window),
        }
    )
    if pages.levels:
        group_window = Window.partitionBy(*keys)
        page_counts = (
            paged_df.where(F.col("page").isNotNull()).groupBy(*keys, "page").count()
        )
        offsets = page_counts.select(
            *keys,
            "page",
            (F.sum("count").over(group_window.orderBy("page")) - F.col("count")).alias(
                "rows_before"
            ),
            F.sum("count").over(group_window).alias("all_rows"),
        )
        page_keys = [*keys, "page"]
        offsets = materialize(_prefix_boundary_keys(offsets, page_keys), "page-offsets")
        numbered_df = numbered_df.join(
            offsets, _group_join_conditions(page_keys), "left"
        ).withColumns(
            {
                "place": F.col("place") + F.zeroifnull("rows_before"),
                "group_size": F.coalesce("all_rows", "group_size"),
            }
        )
    return numbered_df.select(*df.columns, "place", "group_size")
