"""DataFrame helpers that bound memory use and avoid shuffling full document text."""

import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aislewise.functions.draws import SEED, hash_uniform
from aislewise.operators.skew import skew_join
from aislewise.sources.scratch import materialize

BLOCK_BYTES = 2 * 2**20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 3 * 2**20
BROADCAST_IDS = 1_000_000

Block = TypeVar("Block", pa.Array, pa.RecordBatch)


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"_work_{uuid.uuid4().hex[:12]}"


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 sequences with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Cap the byte size of Arrow batches sent to Python, unless a limit is already configured.

    Spark's default allows thousands of full texts, held off-heap by both the JVM and the worker.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def iter_blocks(values: Block, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Yield Arrow slices of at most ``block_bytes``; an oversized row gets its own block."""
    if len(values) > 1 and values.nbytes > block_bytes:
        step = math.ceil(len(values) / math.ceil(values.nbytes / block_bytes))
        for start in range(0, len(values), step):
            yield from iter_blocks(values.slice(start, step), block_bytes)
    elif len(values):
        yield values


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    compute: Callable[[pa.Array], Sequence[pa.Array | np.ndarray | list]],
    ddl: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns declared in ``ddl`` by applying ``compute`` to blocks of ``input_col``.

    Only ``input_col`` is sent to Python, so the other columns may be of any type.
    """
    limit_arrow_batch_bytes(df.sparkSession)
    schema = StructType.fromDDL(ddl)
    fields = list(to_arrow_schema(schema))

    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in iter_blocks(batch, block_bytes):
                columns = zip(compute(block), fields, strict=True)
                arrays = [pa.array(values, field.type) for values, field in columns]
                yield pa.StructArray.from_arrays(arrays, fields=fields)
            pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    result = F.arrow_udf(compute_batches, schema).asNondeterministic()(input_col)
    temp_col = temp_column_name()
    output_cols = {field: F.col(temp_col)[field] for field in schema.names}
    return df.withColumn(temp_col, result).withColumns(output_cols).drop(temp_col)


def bounded_sample(df: DataFrame, key: str, size: int, seed: int = SEED) -> DataFrame:
    """Sample at most ``size`` rows by hashing ``key``, independently of partitioning."""
    sample_key = hash_uniform(seed, key)
    n_rows = df.count()
    if n_rows > size:
        candidates = df.where(sample_key < (size + 6 * math.sqrt(size) + 20) / n_rows)
        # Only a heavily skewed key can leave too few rows below the threshold.
        df = candidates if candidates.count() >= size else df
        df = df.orderBy(sample_key, F.xxhash64(*df.columns)).limit(size)
    n_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism, min(n_rows, size) // 64 + 1
    )
    return materialize(df.repartition(n_partitions), "sample")


def join_ids(df: DataFrame, ids: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join a wide ``df`` to a narrow, materialized ``ids`` table, broadcasting ``ids`` if small."""
    return skew_join(
        df, F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, key, how
    )


def deduplicate_by_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Keep one row with the greatest ``order_col`` per ``key``, plus all rows with a null key.

    Duplicates are detected from the key column alone, and only their full rows are aggregated.
    """
    counts = (
        df.select(key)
        .dropna()
        .groupBy(key)
        .agg((F.count("*") > 1).alias("is_repeated"))
    )
    duplicate_keys = counts.where("is_repeated").select(key)
    if duplicate_keys.isEmpty():
        return df
    duplicate_keys = materialize(duplicate_keys, "repeated-ids")
    temp_col = temp_column_name()
    max_row = F.max_by(F.struct("*"), F.struct(order_col)).alias(temp_col)
    deduped = join_ids(df, duplicate_keys, key, "left_semi").groupBy(key).agg(max_row)
    result = join_ids(df, duplicate_keys, key, "left_anti").unionByName(
        deduped.select(f"{temp_col}.*")
    )
    return align_columns(result, df)


def align_columns(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Select the columns of ``reference_df`` from ``df``, escaping special characters in names."""
    return df.select(
        *("`" + name.replace("`", "``") + "`" for name in reference_df.columns)
    )


def top_k_per_key(df: DataFrame, key: str, order_by: Sequence, count: int) -> DataFrame:
    """Add a dense ``rank`` by ``order_by`` within each key and keep ranks up to ``count``.

    Spark applies the group limit before the shuffle, so a key may have any number of rows.
    """
    rank = F.dense_rank().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn("rank", rank).where(F.col("rank") <= count)


def most_common(df: DataFrame, column: Column) -> int | None:
    """Return the mode of ``column`` (the smallest value on ties), or None if ``df`` is empty."""
    counts = df.groupBy(column.alias("number")).count()
    mode_row = counts.orderBy(F.desc("count"), "number").first()
    return mode_row.number if mode_row else None
