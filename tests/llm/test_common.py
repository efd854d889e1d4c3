"""Tests for the helpers shared across operators."""

import random
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import functions as F

from aislewise.llm.common.arrays import SCAN_BLOCK, prefix_scan
from aislewise.llm.common.components import connected_components
from aislewise.llm.common.frames import (
    bounded_sample,
    iter_blocks,
    sanitize_text,
    with_computed_columns,
)
from aislewise.sources.scratch import create_local_df
from tests.samples import collect_sorted


def test_blocks_respect_size_limit_except_for_single_oversized_row():
    texts = pa.array(["x" * size for size in [10] * 50 + [5000] + [300] * 20])
    blocks = list(iter_blocks(texts, 1000))
    assert pa.concat_arrays(blocks) == texts
    assert all(block.nbytes <= 1000 or len(block) == 1 for block in blocks)


def test_invalid_utf8_is_decoded_as_replacement_characters(spark):
    df = spark.sql("SELECT string(X'61FF62') AS text, 1 AS Seen")
    result_df = with_computed_columns(
        df, sanitize_text(), lambda texts: [texts.to_pylist()], "seen string"
    )
    assert result_df.columns == ["text", "seen"]
    assert collect_sorted(result_df.select("seen")) == [
        ("a\N{REPLACEMENT CHARACTER}b",)
    ]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    first_df, second_df = (
        bounded_sample(spark.range(0, 5000, 1, n), "id", 40) for n in (1, 7)
    )
    assert collect_sorted(first_df) == collect_sorted(second_df)
    assert first_df.count() == 40
    assert (
        bounded_sample(spark.range(5000).withColumn("key", F.lit(3)), "key", 40).count()
        == 40
    )


def test_prefix_scan_accumulates_across_blocks(spark):
    arrays = [
        list(range(size))
        for size in (0, 1, SCAN_BLOCK - 1, SCAN_BLOCK, 3 * SCAN_BLOCK + 1)
    ]
    df = create_local_df(spark, zip(arrays), "numbers array<int>")
    totals_df = df.select(prefix_scan(F.col("numbers"), lambda acc, x: acc + x))
    assert collect_sorted(totals_df) == [
        (list(accumulate(numbers, initial=0)),) for numbers in arrays
    ]


def test_connected_components_on_path_and_star_graphs(spark):
    shuffled = random.Random(1).sample(range(1000, 1060), 60)
    edges = [
        *pairwise(range(-5, 60)),
        *pairwise(shuffled),
        *((2**40, n) for n in range(100, 400)),
    ]
    result_df = connected_components(
        create_local_df(spark, [*edges * 2, (7000, 7000)], "a long, b long")
    )
    components = [range(-5, 60), shuffled, [*range(100, 400), 2**40]]
    assert collect_sorted(result_df) == sorted(
        (node, min(nodes)) for nodes in components for node in nodes
    )
