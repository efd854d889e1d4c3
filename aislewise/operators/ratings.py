"""Implicit visitor-item ratings derived from events, with train/test and cross-validation splits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.functions.actions import DEFAULT_WEIGHTS, EventWeights
from aislewise.functions.draws import SEED, hash_uniform
from aislewise.sources.tables import combine_rule

RATING_KEYS = ("visitorid", "itemid")
TEST_SHARE = 0.2
FOLDS = 5
TEST_FOLD = -1


def with_event_rating(
    events: DataFrame, weights: EventWeights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Add an ``event_rating`` column containing the weight of the event type."""
    return events.withColumn("event_rating", weights.column().cast("double"))


def filter_rateable_events(events: DataFrame) -> DataFrame:
    """Return events with non-null visitor and item IDs."""
    return events.where(F.isnotnull("visitorid") & F.isnotnull("itemid"))


def implicit_ratings(
    events: DataFrame, weights: EventWeights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Sum event weights per visitor-item pair into a sparse rating matrix, with no cap or decay."""
    return (
        filter_rateable_events(events)
        .groupBy(*RATING_KEYS)
        .agg(weights.total().alias("rating"))
    )


def rating_totals(
    events: DataFrame, weights: EventWeights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Aggregate ratings for storage as exact decimals, with ``events`` and ``last_ms``."""
    grouped_events = filter_rateable_events(events).groupBy(*RATING_KEYS)
    return grouped_events.agg(
        F.sum(weights.column()).alias("rating"),
        F.count("*").alias("events"),
        F.max("ts_ms").alias("last_ms"),
    )


@combine_rule
def add_rating_totals(totals: DataFrame) -> DataFrame:
    """Merge ``rating_totals`` from multiple event batches into one row per visitor-item pair."""
    return totals.groupBy(*RATING_KEYS).agg(
        F.sum("rating").cast(totals.schema["rating"].dataType).alias("rating"),
        F.sum("events").alias("events"),
        F.max("last_ms").alias("last_ms"),
    )


def ratings_from_totals(totals: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Convert stored totals to a rating matrix, appending any ``extra_cols``."""
    return totals.select(*RATING_KEYS, F.col("rating").cast("double"), *extra_cols)


def with_fold(
    ratings: DataFrame,
    num_folds: int = FOLDS,
    test_fraction: float = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Assign each visitor-item pair to ``TEST_FOLD`` or one of the equally likely folds 0, 1, ...

    ``fold`` depends only on the pair's IDs and the seed, so it is stable when the input is
    reordered or grows, and the test set is the same for any number of folds.
    """
    if num_folds < 1 or not 0 <= test_fraction < 1:
        raise ValueError("need at least one fold and a test share in [0, 1)")
    uniform_hash = hash_uniform(seed, *RATING_KEYS)
    cv_fold = F.least(
        F.floor((uniform_hash - test_fraction) / (1 - test_fraction) * num_folds),
        F.lit(num_folds - 1),
    )
    fold = F.when(uniform_hash < test_fraction, TEST_FOLD).otherwise(cv_fold)
    return ratings.withColumn("fold", fold.cast("int"))


def random_split(
    ratings: DataFrame, test_fraction: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Assign each pair a ``subset``: ``test`` with probability ``test_fraction``, else ``train``."""
    subset = F.when(F.col("fold") == TEST_FOLD, "test").otherwise("train")
    return (
        with_fold(ratings, 1, test_fraction, seed)
        .withColumn("subset", subset)
        .drop("fold")
    )


def cross_validation_layout(
    ratings: DataFrame,
    num_folds: int = FOLDS,
    test_fraction: float = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Label each pair as ``train``, ``validation`` or ``test`` for every cross-validation round."""
    fold = F.col("fold")
    subset = F.when(fold == TEST_FOLD, "test").when(
        fold == F.col("round_no"), "validation"
    )
    return (
        with_fold(ratings, num_folds, test_fraction, seed)
        .withColumn("round_no", F.explode(F.lit(list(range(num_folds)))))
        .select("round_no", *ratings.columns, subset.otherwise("train").alias("subset"))
    )


def time_split(
    events: DataFrame, cutoff_ms: int, weights: EventWeights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Build ``train`` ratings from pre-cutoff events and ``test`` ratings for unseen pairs."""
    train_rating = F.sum(F.when(F.col("ts_ms") < cutoff_ms, weights.column())).cast(
        "double"
    )
    grouped_events = (
        filter_rateable_events(events).where(F.isnotnull("ts_ms")).groupBy(*RATING_KEYS)
    )
    return grouped_events.agg(
        F.coalesce(train_rating, weights.total()).alias("rating"),
        F.when(train_rating.isNull(), "test").otherwise("train").alias("subset"),
    )
