"""Cogroup two DataFrames by key, in blocks that keep task size bounded."""

from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aislewise.functions.draws import hash_bucket
from aislewise.operators.skew import skew_join
from aislewise.sources.scratch import materialize


class JoinSide(NamedTuple):
    """A join input: its rows, the column hashed to assign blocks, and each row's size in blocks.

    ``rows`` is evaluated twice.
    """

    rows: DataFrame
    dealt_by: str
    share: Column


def cogroup_blocks(
    left: JoinSide,
    right: JoinSide,
    join_key: str,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to every pair of left and right blocks with the same ``join_key``.

    A key with too many rows on either side is hash-partitioned into several blocks on that side,
    so task size stays bounded for skewed keys. Keys present on only one side are dropped.
    """

    def count_blocks(side: JoinSide, block_col: str) -> DataFrame:
        num_blocks = F.greatest(F.ceil(F.sum(side.share)), F.lit(1)).cast("int")
        return side.rows.groupBy(join_key).agg(num_blocks.alias(f"{block_col}s"))

    def group_by_block(
        side: JoinSide, block_col: str, other_block_col: str
    ) -> GroupedData:
        block_ids = {
            block_col: hash_bucket(F.col(f"{block_col}s"), join_key, side.dealt_by),
            other_block_col: F.explode(
                F.sequence(F.lit(0), F.col(f"{other_block_col}s") - 1)
            ),
        }
        assigned = skew_join(
            side.rows, layout.toDF(*layout.columns), join_key
        ).withColumns(block_ids)
        return assigned.groupBy(join_key, "left_block", "right_block")

    def apply_if_nonempty(left_block: pa.Table, right_block: pa.Table) -> pa.Table:
        return (
            func(left_block, right_block)
            if len(left_block) and len(right_block)
            else empty_table
        )

    empty_table = to_arrow_schema(StructType.fromDDL(schema)).empty_table()
    block_counts = count_blocks(left, "left_block").join(
        count_blocks(right, "right_block"), join_key
    )
    layout = materialize(block_counts, "layout")
    left_groups = group_by_block(left, "left_block", "right_block")
    right_groups = group_by_block(right, "right_block", "left_block")
    return left_groups.cogroup(right_groups).applyInArrow(apply_if_nonempty, schema)
