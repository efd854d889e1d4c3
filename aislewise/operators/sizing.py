"""Partition sizing that keeps join and aggregation tasks bounded as the input grows.

Spark uses a fixed number of shuffle partitions and coalesces them up to 64 MB of compressed data.
If a stage multiplies or widens its rows, a single task can end up sorting or aggregating gigabytes.
"""

import math
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from aislewise.session import changed_setting

ROWS_PER_TASK = 200_000

_FIRST_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_MOST_BYTES = {
    "spark.sql.files.maxPartitionBytes": 8 * 2**20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 8 * 2**20,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 16 * 2**20,
}


def estimate_num_partitions(*dfs: DataFrame) -> int:
    """Estimate the number of partitions needed for ``dfs``. Triggers a count of each DataFrame."""
    parallelism = dfs[0].sparkSession.sparkContext.defaultParallelism
    return max(math.ceil(sum(df.count() for df in dfs) / ROWS_PER_TASK), parallelism)


@contextmanager
def bounded_tasks(spark: SparkSession, tasks: int) -> Iterator[None]:
    """Temporarily use at least ``tasks`` initial shuffle partitions and limit partition sizes.

    Adaptive execution still coalesces small partitions and splits skewed ones. Stricter existing
    settings are preserved, and a streaming query started inside the block retains these limits.
    """
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    current_partitions = spark.conf.get(
        _FIRST_PARTITIONS, spark.conf.get("spark.sql.shuffle.partitions")
    )
    settings = {
        key: min(parse_bytes(spark.conf.get(key)), max_bytes)
        for key, max_bytes in _MOST_BYTES.items()
    }
    settings[_FIRST_PARTITIONS] = max(tasks, int(current_partitions))
    with ExitStack() as stack:
        for key, value in settings.items():
            stack.enter_context(changed_setting(spark, key, value))
        yield
