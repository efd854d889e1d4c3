"""Split regions on Spark until each fits in one task, then self-join each region.

A member is a row of ``region``, ``node``, ``copies``, ``marks`` and ``shingles``. Members that
share a mark, such as the replicas ("guests") from one split, are compared in another region.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.functions.draws import hash_bucket
from aislewise.llm.common.frames import top_k_per_key
from aislewise.llm.common.ragged import Ragged
from aislewise.llm.jaccard import voronoi
from aislewise.llm.jaccard.shingles import Similarity
from aislewise.operators.blocks import JoinSide, cogroup_blocks
from aislewise.operators.skew import skew_join
from aislewise.sources.scratch import materialize

MEMBERS_PER_TASK = 1500
# When sizing tasks, a set counts as one extra member per this many shingles.
SHINGLES_PER_MEMBER = 1000

_MEMBER_COLUMNS = ["region", "node", "copies", "marks", "shingles"]
_ASSIGNMENT_DDL = """region string, node long, copies long, marks array<string>, shingles array<long>,
    parts array<long>, in_core boolean, is_settled boolean"""


def join_regions(
    members: DataFrame, similarity: Similarity, members_per_task: int = MEMBERS_PER_TASK
) -> DataFrame:
    """Return all matches within each region, in the output schema of ``voronoi.join_region``.

    Regions larger than about ``members_per_task`` are recursively partitioned around pivots.
    Those that pivots cannot split, such as dense clusters of near-duplicates, are tiled instead.
    """
    task_load = (1 + F.size("shingles") / SHINGLES_PER_MEMBER) / members_per_task
    share = F.least(task_load, F.lit(1 / voronoi.LEAF_MEMBERS))
    leaf_dfs, core_links = [], []
    while True:
        members = materialize(
            members.select(*_MEMBER_COLUMNS, share.alias("share")), "members"
        )
        size_aggs = F.sum("share").alias("tasks"), F.count("*").alias("n")
        sizes = members.groupBy("region").agg(*size_aggs)
        sizes = materialize(sizes.where(F.col("n") > 1), "region-sizes")
        small = sizes.where(F.col("tasks") <= 1)
        large = sizes.where(F.col("tasks") > 1)
        leaf_dfs.append(
            skew_join(members, small, "region", "left_semi").select(*_MEMBER_COLUMNS)
        )
        if large.isEmpty():
            break
        assigned = _assign_partitions(
            skew_join(members, large, "region", "left_semi"), similarity
        )
        assigned = materialize(assigned.withColumn("share", share), "placed")
        stats = materialize(_summarise_regions(assigned), "region-summaries")
        unsplit = skew_join(assigned, stats.where("NOT divides"), "region")
        leaf_dfs.append(_tile_regions(unsplit))
        others_in_core = F.col("core_copies") - F.col("copies")
        core_links.append(
            unsplit.where("in_core").select("node", "core_node", others_in_core)
        )
        members = _split_regions(
            skew_join(assigned, stats.where("divides"), "region", "left_semi")
        )

    def self_join_region(region: pa.Table) -> pa.Table:
        return voronoi.join_region(region, similarity)

    regions = reduce(DataFrame.union, leaf_dfs).groupBy("region")
    links = regions.applyInArrow(
        self_join_region, "node long, reached long, links long"
    )
    return reduce(DataFrame.union, core_links, links)


def _assign_partitions(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Assign partitions by cogrouping every block of a large region with the same pivot sample."""
    hash_order = [F.xxhash64("region", "node"), "node"]
    sample = top_k_per_key(members, "region", hash_order, voronoi.MAX_PIVOTS)
    return cogroup_blocks(
        JoinSide(materialize(sample, "pivots"), "node", F.lit(0)),
        JoinSide(members, "node", F.col("share")),
        "region",
        partial(_assign_block_partitions, radius=similarity.radius),
        _ASSIGNMENT_DDL,
    )


def _assign_block_partitions(
    sample: pa.Table, members: pa.Table, radius: float
) -> pa.Table:
    """Add each member's partitions (``parts``, primary first), ``in_core`` and ``is_settled``.

    If the region is not split, ``is_settled`` members need not be compared with each other. They
    either share the region's majority mark or are ``in_core``: within half the radius of the
    sample's majority set, so they all match by the triangle inequality.
    """
    sample = sample.sort_by("rank")
    sampled = Ragged.from_lists(sample["shingles"])
    sets = Ragged.from_lists(members["shingles"])
    memberships = voronoi.compute_memberships(
        sets, voronoi.select_pivots(sampled, radius), radius
    )
    partitions = Ragged.from_sizes(memberships.nonzero()[1], memberships.sum(axis=1))

    marks = Ragged.from_lists(members["marks"])
    majority_marks = _majority_values(sample["marks"])
    if len(majority_marks):
        in_core = np.zeros(len(sets), bool)
        is_settled = marks.sums(marks.values == majority_marks[0]) > 0
    else:
        distances = voronoi.distances(sets, _majority_values(sample["shingles"]))
        is_settled = in_core = (marks.sizes == 0) & (
            2 * distances + voronoi.TOLERANCE <= radius
        )
    new_columns = {
        "parts": partitions.to_lists(),
        "in_core": in_core,
        "is_settled": is_settled,
    }
    return pa.table({name: members[name] for name in _MEMBER_COLUMNS} | new_columns)


def _majority_values(lists: pa.ChunkedArray) -> np.ndarray:
    """Return the values that occur in more than half of the lists, in ascending order."""
    values, counts = np.unique(np.asarray(pc.list_flatten(lists)), return_counts=True)
    return values[2 * counts > len(lists)]


def _summarise_regions(assigned: DataFrame) -> DataFrame:
    """Compute each region's split decision (``divides``), tiling block counts and core stats."""

    def count_blocks(condition: Column) -> Column:
        return F.ceil(2 * F.sum(F.when(condition, F.col("share")).otherwise(0))).cast(
            "int"
        )

    by_part = assigned.select("region", F.explode("parts").alias("part")).groupBy(
        "region", "part"
    )
    pair_counts = (
        by_part.count().groupBy("region").agg(F.sum(F.pow("count", 2)).alias("pairs"))
    )
    totals = assigned.groupBy("region").agg(
        F.count("*").alias("n"),
        count_blocks(~F.col("is_settled")).alias("open_blocks"),
        count_blocks(F.col("is_settled")).alias("settled_blocks"),
        F.min(F.when(F.col("in_core"), F.col("node"))).alias("core_node"),
        F.sum(F.when(F.col("in_core"), F.col("copies"))).alias("core_copies"),
    )
    should_split = F.col("pairs") <= voronoi.MAX_SPLIT_COST_RATIO * F.pow("n", 2)
    return totals.join(pair_counts, "region").withColumn("divides", should_split)


def _move_to_subregion(
    members: DataFrame, part: Column, is_marked: Column, mark: Column
) -> DataFrame:
    """Move members to subregion ``part``, appending ``mark`` where ``is_marked`` is true."""
    marks = F.when(is_marked, F.array_append("marks", mark)).otherwise(F.col("marks"))
    updates = {"region": F.concat_ws("/", "region", part), "marks": marks}
    return members.withColumns(updates).select(*_MEMBER_COLUMNS)


def _split_regions(assigned: DataFrame) -> DataFrame:
    exploded = assigned.select(
        *_MEMBER_COLUMNS, F.posexplode("parts").alias("place", "part")
    )
    return _move_to_subregion(
        exploded,
        F.col("part"),
        F.col("place") > 0,
        F.concat(F.lit("guest of "), "region"),
    )


def _tile_regions(assigned: DataFrame) -> DataFrame:
    """Hash members into blocks and emit a region per block pair, unless both are ``is_settled``."""
    is_settled = F.col("is_settled")
    open_blocks = F.col("open_blocks")
    settled_block = open_blocks + hash_bucket(F.col("settled_blocks"), "node")
    block = F.when(is_settled, settled_block).otherwise(
        hash_bucket(open_blocks, "node")
    )
    n_paired_blocks = open_blocks + F.when(is_settled, 0).otherwise(
        F.col("settled_blocks")
    )
    other_block = F.explode(F.sequence(F.lit(0), n_paired_blocks - 1))
    pending = assigned.where(open_blocks > 0)
    paired = pending.select(
        *_MEMBER_COLUMNS, block.alias("own"), other_block.alias("other")
    )
    tile = F.concat_ws("x", F.least("own", "other"), F.greatest("own", "other"))
    return _move_to_subregion(
        paired, tile, F.col("own") != F.col("other"), F.concat(F.lit("block "), "own")
    )
