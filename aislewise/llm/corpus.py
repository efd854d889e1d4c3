"""Readers for corpus tables, each stored as a Parquet file or directory named ``<table>.parquet``.

``documents``    doc_id, text, lang, source, n_chars
``labels``       doc_id and quality (1 for good, 0 for bad), for a subset of the documents
``embeddings``   vec_id, embedding
"""

import math
import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.sources import storage

FOLDS, HELD_OUT_FOLD = 4, 2
# A table this small may be one Parquet row group, which Spark reads in a single task.
ROW_GROUP_BYTES = 128 * 2**20
MIN_TASK_BYTES = 2**19


def is_held_out() -> Column:
    """Flag documents in the 25% holdout split excluded from training; false for a null id."""
    fold = F.crc32(F.col("doc_id").cast("string")) % FOLDS
    return fold.eqNullSafe(HELD_OUT_FOLD)


def tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)


@dataclass(frozen=True)
class Corpus:
    """Reader for the corpus tables stored in ``folder``."""

    spark: SparkSession
    folder: str

    def location(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def documents(self) -> DataFrame:
        """Read the documents table, repartitioning a single small file for parallelism."""
        path = self.location("documents")
        df = self.spark.read.parquet(path)
        if not storage.is_file(self.spark, path):
            return df
        size = storage.size_in_bytes(self.spark, path)
        n_partitions = min(
            math.ceil(size / MIN_TASK_BYTES), self.spark.sparkContext.defaultParallelism
        )
        return (
            df.repartition(n_partitions)
            if n_partitions > 1 and size <= ROW_GROUP_BYTES
            else df
        )

    def labels(self) -> DataFrame:
        return self.spark.read.parquet(self.location("labels"))

    def embeddings(self) -> DataFrame:
        return self.spark.read.parquet(self.location("embeddings"))
