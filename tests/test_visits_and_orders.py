"""Tests for sessionization and items bought together, using synthetic events."""

import random

import pytest

from aislewise.operators.baskets import find_bought_together
from aislewise.operators.sessions import sessionize
from aislewise.plans.funnel import ITEMS_BOUGHT_TOGETHER_SQL
from tests.comparison import assert_matches_sql
from tests.samples import make_df, collect_sorted, write_shop_tables


@pytest.mark.parametrize(
    ("gap_ms", "expected"),
    [
        (10, [(1, 0, 20, 4, 2), (2, 31, 31, 1, 0)]),
        (0, [(1, 0, 0, 2, 2), (2, 10, 10, 1, 1), (3, 20, 20, 1, 1), (4, 31, 31, 1, 0)]),
    ],
)
def test_session_ends_only_when_inactivity_exceeds_gap(spark, gap_ms, expected):
    views = [(31, None), (0, 1), (20, 1), (0, 2), (10, 1), (None, 1), (-1, 1)]
    events_df = make_df(
        spark, "shop_events", [(time, 7, "view", item, None) for time, item in views]
    )
    sessions_df = sessionize(events_df, gap_ms).select(
        "session_no", "start_ms", "end_ms", "total", "items"
    )
    assert collect_sorted(sessions_df) == expected


@pytest.mark.parametrize("large_order_items", [3, 25, 1000])
def test_bought_together_is_independent_of_large_order_limit(
    spark, tmp_path, large_order_items
):
    rng = random.Random(1)
    sizes = [300, 200, 60, 30, *(rng.randint(1, 6) for _ in range(200))]
    orders = [
        rng.sample(range(400), size) + [7] * (n % 2) for n, size in enumerate(sizes)
    ]
    events = [
        (0, 1, "transaction", item, n)
        for n, order in enumerate(orders)
        for item in order
    ]
    pairs_df = find_bought_together(
        make_df(spark, "shop_events", events), 10, large_order_items
    )
    assert_matches_sql(
        pairs_df,
        write_shop_tables(tmp_path, shop_events=events),
        ITEMS_BOUGHT_TOGETHER_SQL,
    )


def test_very_large_order_avoids_self_join_explosion(spark):
    events_df = spark.range(100_000).selectExpr(
        "'transaction' AS event", "id AS itemid", "0L AS transactionid"
    )
    pairs_df = find_bought_together(events_df, count=2)
    assert collect_sorted(pairs_df.groupBy("other_itemid").count()) == [
        (0, 99_999),
        (1, 99_999),
        (2, 2),
    ]
