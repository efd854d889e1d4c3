"""Queries that derive implicit ratings from events and split them for training."""

from pyspark.sql import DataFrame, SparkSession

from aislewise.jobs.models import index_rating_ids
from aislewise.operators import ratings
from aislewise.plans.shared_sql import RATINGS, EVENT_WEIGHT
from aislewise.plans.shop import ShopDataset


def event_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Add an implicit rating to each event based on its event type."""
    return ratings.with_event_rating(ShopDataset(spark, folder).events())


EVENT_WEIGHTS_SQL = (
    f"SELECT *, ({EVENT_WEIGHT})::DOUBLE AS event_rating FROM shop_events"
)


def implicit_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sparse visitor-item rating matrix."""
    return ShopDataset(spark, folder).ratings()


IMPLICIT_RATINGS_SQL = f"SELECT * FROM {RATINGS}"


def rating_id_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return ratings with collision-free 32-bit visitor and item indices from stored ID maps."""
    dataset = ShopDataset(spark, folder)
    return index_rating_ids(
        spark, dataset.location("shop_events"), dataset.scratch("id-maps"), "parquet"
    )


def holdout_split(
    spark: SparkSession, folder: str, seed: int = ratings.SEED
) -> DataFrame:
    """Randomly split the ratings into 80% training and 20% test data."""
    return ratings.random_split(ShopDataset(spark, folder).ratings(), seed=seed)


def cross_validation_folds(
    spark: SparkSession, folder: str, seed: int = ratings.SEED
) -> DataFrame:
    """Return training and validation sets for five-fold cross-validation, plus the test set."""
    return ratings.cross_validation_layout(
        ShopDataset(spark, folder).ratings(), seed=seed
    )
