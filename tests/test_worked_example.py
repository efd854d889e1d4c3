"""Tests against hand-computed results for a small dataset, independent of the reference SQL."""

from collections import Counter

import pytest
from pytest import approx

from aislewise.functions.actions import EventWeights
from aislewise.operators.activity import (
    activity_histogram,
    count_frequencies,
    with_z_scores,
)
from aislewise.operators.ratings import implicit_ratings
from aislewise.plans import (
    activity,
    categories,
    enrichment,
    funnel,
    properties,
    ratings,
)
from aislewise.sources.scratch import create_local_df
from tests.samples import day_ms, make_df, collect_sorted, write_shop_tables

EVENTS = [
    (day_ms(1), 1, "view", 10, None),
    (day_ms(2), 1, "addtocart", 10, None),
    (day_ms(4), 1, "transaction", 10, 900),
    (day_ms(1), 2, "view", 10, None),
    (day_ms(1), 2, "view", 10, None),
    (day_ms(4), 2, "transaction", 20, 901),
    (day_ms(6), 3, "wishlist", 30, None),
]
SNAPSHOTS = [
    (day_ms(0), 10, "categoryid", "3"),
    (day_ms(1), 10, "categoryid", "3"),
    (day_ms(3), 10, "categoryid", "5"),
    (day_ms(0), 10, "400", "red"),
    (day_ms(2), 10, "400", "blue"),
    (day_ms(0), 10, "available", "1"),
    (day_ms(0), 20, "categoryid", "4"),
    (day_ms(5), 20, "400", "red"),
    (day_ms(0), 40, "categoryid", "2"),
]
TREE = [(1, None), (2, 1), (3, 2), (4, None), (5, 4)]


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    tables = {
        "shop_events": EVENTS,
        "item_properties": SNAPSHOTS,
        "category_tree": TREE,
    }
    return spark, write_shop_tables(tmp_path_factory.mktemp("worked"), **tables)


def make_visitor_counts_df(spark, counts):
    return create_local_df(
        spark, enumerate(counts), "visitorid long, counted_events long"
    )


def test_activity(shop):
    assert collect_sorted(activity.event_profile(*shop)) == [(7, 3, 3)]
    assert collect_sorted(activity.activity_summary(*shop))[0] == approx(
        (7 / 3, 3, 1.154701, 3, 2, 0)
    )
    assert collect_sorted(activity.activity_histogram(*shop)) == [
        (-2, -1.0, 1),
        (1, 0.5, 2),
    ]


def test_events_per_weekday_is_sorted_by_weekday(shop):
    days = [tuple(row) for row in activity.events_per_weekday(*shop).collect()]
    assert days == [
        (1, "Tuesday", 3),
        (2, "Wednesday", 1),
        (4, "Friday", 2),
        (6, "Sunday", 1),
    ]


def test_z_score_on_bin_boundary_falls_in_lower_bin(spark):
    # The mean is 1.25 and the standard deviation is 1, so the z-scores are exactly -0.25 and 3.75.
    counts_df = make_visitor_counts_df(spark, [1] * 15 + [5])
    assert collect_sorted(activity_histogram(count_frequencies(counts_df))) == [
        (-1, -0.5, 15),
        (7, 3.5, 1),
    ]


@pytest.mark.parametrize("counts", [[4], [4, 4, 4], [10**12] * 3])
def test_z_scores_are_null_for_constant_counts(spark, counts):
    scores = with_z_scores(make_visitor_counts_df(spark, counts)).collect()
    assert [row.standard_units for row in scores] == [None] * len(counts)
    assert activity_histogram(
        count_frequencies(make_visitor_counts_df(spark, counts))
    ).isEmpty()


def test_cart_ratio_is_null_without_cart_events(shop):
    assert collect_sorted(funnel.top_buyers(*shop)) == [
        (1, 1, 3, 1, 1, 1, 1 / 3, 1.0),
        (2, 2, 3, 2, 0, 1, 1 / 3, None),
        (3, 3, 1, 0, 0, 0, 0.0, None),
    ]


def test_profiles(shop):
    assert collect_sorted(funnel.action_counts(*shop)) == [(7, 3, 1, 2)]
    assert collect_sorted(properties.property_profile(*shop)) == [(9, 8, 3, 3)]
    assert collect_sorted(categories.category_profile(*shop)) == [(5, 5, 2, 5)]


def test_unknown_event_type_has_same_weight_as_purchase(shop):
    expected = [(1, 10, 2.0), (2, 10, 0.6), (2, 20, 1.0), (3, 30, 1.0)]
    assert collect_sorted(ratings.implicit_ratings(*shop)) == expected


def test_implicit_ratings_use_custom_weights(spark):
    weights = EventWeights({"transaction": 5, "view": 0.0625}, otherwise=0.5)
    ratings_df = implicit_ratings(make_df(spark, "shop_events", EVENTS), weights)
    assert collect_sorted(ratings_df) == [
        (1, 10, 5.5625),
        (2, 10, 0.125),
        (2, 20, 5.0),
        (3, 30, 0.5),
    ]


def test_event_category_enrichment(shop):
    def count_by_root(query):
        return Counter(row.ancestorid for row in query(*shop).collect())

    assert collect_sorted(enrichment.active_item_categories(*shop)) == [
        (10, "3"),
        (10, "5"),
        (20, "4"),
    ]
    assert collect_sorted(enrichment.items_in_root_categories(*shop)) == [(20, 4)]
    assert count_by_root(enrichment.event_root_categories) == {1: 10, 4: 6}
    assert count_by_root(enrichment.event_root_categories_asof) == {1: 4, 4: 2}


def test_recency_weights_exclude_snapshot_at_event_timestamp(shop):
    assert collect_sorted(enrichment.property_recency_weights(*shop)) == [
        (day_ms(1), 10, 1, "400", 1.0),
        (day_ms(1), 10, 2, "400", 1.0),
        (day_ms(2), 10, 1, "400", 0.5),
        (day_ms(4), 10, 1, "400", 0.5),
    ]


@pytest.mark.parametrize(
    "query", [categories.child_categories, properties.properties_per_item]
)
def test_query_results_are_sorted_with_nulls_first(spark, awkward_shop, query):
    result_df = query(spark, awkward_shop)
    assert [tuple(row) for row in result_df.collect()] == collect_sorted(result_df)
