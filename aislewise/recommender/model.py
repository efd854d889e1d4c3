"""A fitted ALS model: visitor and item factor tables keyed by the original 64-bit IDs."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.functions.vectors import dot, is_valid_vector
from aislewise.operators.skew import skew_join
from aislewise.session import run_concurrently
from aislewise.sources import storage
from aislewise.sources.scratch import materialize
from aislewise.sources.versions import VersionedDirectory

MODEL_LABEL = "model"
MLLIB, SPLIT = SOLVERS = ("mllib", "split")


@dataclass(frozen=True)
class AlsParams:
    """ALS hyperparameters. Each vector is regularised by ``reg_lambda`` times its rating count.

    Both solvers minimise the same loss. ``mllib`` is several times faster, but processes all
    ratings for an ID in one task and supports at most 2**32 IDs. ``split`` spreads hot keys across
    tasks and has no ID limit. ``blocks`` is the minimum number of blocks to partition ratings into.
    """

    rank: int = 20
    iterations: int = 20
    reg_lambda: float = 0.1
    alpha: float = 0.5
    solver: str = MLLIB
    blocks: int = 4

    def __post_init__(self):
        if self.solver not in SOLVERS:
            raise ValueError(f"unknown solver {self.solver!r}; choose from {SOLVERS}")
        if (
            min(self.rank, self.iterations, self.blocks, self.reg_lambda) <= 0
            or self.alpha < 0
        ):
            raise ValueError(
                f"{self}: alpha must be at least 0 and the other settings positive"
            )


DEFAULT_PARAMS = AlsParams()


@dataclass(frozen=True)
class FactorModel:
    """Visitor and item factors. Each row has a unique ID and ``params.rank`` finite features."""

    visitors: DataFrame
    items: DataFrame
    params: AlsParams = DEFAULT_PARAMS

    @classmethod
    def from_tables(
        cls, visitors: DataFrame, items: DataFrame, params: AlsParams = DEFAULT_PARAMS
    ) -> FactorModel:
        """Build a model from unvalidated factor tables, dropping invalid vectors."""
        rank = params.rank
        return cls(
            filter_valid_vectors(visitors, "visitorid", rank),
            filter_valid_vectors(items, "itemid", rank),
            params,
        )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> FactorModel:
        """Load the latest model version saved at ``location``."""
        versions = VersionedDirectory(spark, location).versions()
        model_versions = [
            version for version in versions if version.kind == MODEL_LABEL
        ]
        if not model_versions:
            raise FileNotFoundError(f"no model has been saved at {location}")
        return cls.read_folder(spark, model_versions[-1].location)

    @classmethod
    def read_folder(cls, spark: SparkSession, folder: str) -> FactorModel:
        """Load the model version stored in ``folder``."""
        return cls(
            spark.read.parquet(f"{folder}/visitors"),
            spark.read.parquet(f"{folder}/items"),
            AlsParams(**storage.read_json(spark, f"{folder}/params.json")),
        )

    def write_folder(self, folder: str) -> None:
        """Write the factor tables and hyperparameters to a new directory."""
        spark = self.items.sparkSession
        tables = {"visitors": self.visitors, "items": self.items}
        run_concurrently(
            spark, lambda name: tables[name].write.parquet(f"{folder}/{name}"), tables
        )
        storage.write_json(spark, f"{folder}/params.json", asdict(self.params))

    def save(self, location: str) -> FactorModel:
        """Save this model as a new version at ``location`` and return the reloaded model."""
        spark = self.items.sparkSession
        version = VersionedDirectory(spark, location).commit(
            MODEL_LABEL, self.write_folder
        )
        return self.read_folder(spark, version.location)

    def materialized(self) -> FactorModel:
        """Return a copy materialized to scratch tables, for repeated use without saving."""
        materialize_fn = partial(materialize, label="vectors")
        tables = (self.visitors, self.items)
        return FactorModel(
            *run_concurrently(self.items.sparkSession, materialize_fn, tables),
            self.params,
        )

    def vectors(self) -> DataFrame:
        """Union both tables into ``kind`` (``visitor`` or ``item``), ``id`` and ``features``."""
        return union_by_kind(self.visitors, self.items)

    def predict(self, df: DataFrame, keep_unscored: bool = False) -> DataFrame:
        """Add a ``prediction`` for each visitor-item pair in a batch or streaming DataFrame.

        Rows missing either vector are dropped, or get a null prediction with ``keep_unscored``.
        """
        how = "left" if keep_unscored else "inner"
        visitors = self.visitors.withColumnRenamed("features", "visitor_features")
        items = self.items.withColumnRenamed("features", "item_features")
        joined_df = skew_join(
            skew_join(df, visitors, "visitorid", how), items, "itemid", how
        )
        prediction = dot("visitor_features", "item_features", self.params.rank)
        return joined_df.select(*df.columns, prediction.alias("prediction"))


def filter_valid_vectors(vectors: DataFrame, id_column: str, rank: int) -> DataFrame:
    """Return the ID and ``features`` of each vector with exactly ``rank`` finite values."""
    return vectors.where(is_valid_vector("features", rank)).select(
        id_column, "features"
    )


def union_by_kind(visitors: DataFrame, items: DataFrame) -> DataFrame:
    """Union visitor and item tables, keyed by ``kind`` and ``id``. Other columns must match."""

    def with_kind(df: DataFrame, kind: str) -> DataFrame:
        return df.withColumnRenamed(f"{kind}id", "id").select(
            F.lit(kind).alias("kind"), "*"
        )

    return with_kind(visitors, "visitor").unionByName(with_kind(items, "item"))
