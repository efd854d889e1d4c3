"""Tests for the invariants of random splits and 32-bit IDs, whose exact output is unspecified."""

import math

import pytest
from aislewise.operators.ratings import implicit_ratings, random_split
from aislewise.plans import ratings
from aislewise.plans.shop import ShopDataset
from tests.comparison import assert_matches_sql
from tests.samples import collect_sorted


def assert_split_fraction(pairs, mask, fraction):
    """Assert that ``mask`` selects approximately ``fraction`` of the pairs.

    The fraction is checked overall and for the most frequent visitor and item.
    """
    top_key_masks = (
        pairs[key] == pairs[key].mode()[0] for key in ("visitorid", "itemid")
    )
    for selected in (mask, *(mask[key_mask] for key_mask in top_key_masks)):
        assert (
            abs(selected.sum() - fraction * len(selected))
            <= 2 * math.sqrt(len(selected)) + 1
        )


def test_holdout_split_assigns_20_percent_to_test(spark, sample_shop):
    split_df = ratings.holdout_split(spark, sample_shop)
    assert_matches_sql(
        split_df.drop("subset"), sample_shop, ratings.IMPLICIT_RATINGS_SQL
    )
    pairs = split_df.toPandas()
    assert set(pairs.subset) == {"train", "test"}
    assert_split_fraction(pairs, pairs.subset == "test", 0.2)


def test_split_depends_on_seed_not_partitioning(spark, awkward_shop):
    shuffled_df = (
        ShopDataset(spark, awkward_shop)
        .events()
        .repartition(5)
        .sortWithinPartitions("event")
    )
    baseline = collect_sorted(ratings.holdout_split(spark, awkward_shop, seed=1))
    assert (
        collect_sorted(
            random_split(implicit_ratings(shuffled_df).repartition(3), seed=1)
        )
        == baseline
    )
    assert (
        collect_sorted(ratings.holdout_split(spark, awkward_shop, seed=2)) != baseline
    )


def test_each_pair_is_in_test_set_or_exactly_one_validation_fold(spark, sample_shop):
    folds = ratings.cross_validation_folds(spark, sample_shop).toPandas()
    subsets = folds.pivot(index=["visitorid", "itemid", "rating"], columns="round_no")[
        "subset"
    ]
    pairs = subsets.index.to_frame()
    assert sorted(subsets.index) == collect_sorted(
        ratings.implicit_ratings(spark, sample_shop)
    )
    assert list(subsets.columns) == [0, 1, 2, 3, 4]
    patterns = {tuple(sorted(row)) for row in subsets.itertuples(index=False)}
    assert patterns == {("test",) * 5, ("train",) * 4 + ("validation",)}
    assert_split_fraction(pairs, subsets[0] == "test", 0.2)
    for fold in subsets.columns:
        assert_split_fraction(pairs, subsets[fold] == "validation", 0.16)
