"""Tests for skewed key handling, with thresholds low enough for small tables to trigger it."""

import random
from collections import Counter, defaultdict
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from aislewise.operators.enrichment import all_root_categories
from aislewise.operators.funnel import purchases_without_cart
from aislewise.operators.properties import value_periods
from aislewise.operators.skew import paginate, salt_skewed_keys, with_row_numbers
from aislewise.operators.timeline import SnapshotTimes, Timeline
from aislewise.sources.scratch import create_local_df
from tests.samples import make_df, sort_rows, collect_sorted

SKEW_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


def nulls_lowest(value):
    return value is not None, value


@pytest.fixture(scope="module")
def snapshots():
    """Return skewed snapshots: item 1 has two very long property histories; the rest are short."""
    rng = random.Random(3)
    keys = [(1, "price")] * 900 + [(1, "size")] * 200 + [(1, "colour")] * 3
    keys += [
        (item, name) for item in (None, 2, 3, 4) for name in ("price", "size", None)
    ] * 4
    values = ["a"] * 12 + ["b", None]
    rows = [(rng.randrange(1500), *key, rng.choice(values)) for key in keys]
    return [*rows, *[(700, 5, "price", "copy")] * 300, (None, 1, "price", "z")]


@pytest.fixture(scope="module")
def events():
    views = [(time, 1) for time in range(-2, 1503)]
    views += [
        (time, item)
        for time in (None, 0, 700, 701, 1600)
        for item in (None, 1, 2, 5, 9)
    ]
    return [
        (time, visitor_id, "view", item, None)
        for visitor_id, (time, item) in enumerate(views)
    ]


def build_property_histories(snapshots):
    """Map each (item, property) to its (timestamp, max value) pairs, sorted by timestamp."""
    values = defaultdict(lambda: defaultdict(list))
    for time, item, name, value in snapshots:
        if None not in (time, item, name):
            values[item, name][time].append(value)
    return {
        key: [(time, max(by_time[time], key=nulls_lowest)) for time in sorted(by_time)]
        for key, by_time in values.items()
    }


def latest_before(history, time):
    earlier = [
        snapshot for snapshot in history if time is not None and snapshot[0] < time
    ]
    return earlier[-1] if earlier else None


def test_paginate_bounds_page_size_and_preserves_order(spark):
    df = spark.range(30_000).select(
        F.when(F.col("id") % 3 > 0, F.col("id")).alias("key"),
        F.expr("id * id").alias("position"),
    )
    pages = paginate(df, ["key"], "position", limit=64)
    paged_rows = pages.assign(df, "position").orderBy("position").collect()
    hot_key_pages = [row.page for row in paged_rows if row.key is None]
    assert len(pages.levels) > 1
    assert len(paged_rows) == 30_000
    assert hot_key_pages == sorted(hot_key_pages)
    assert max(Counter(hot_key_pages).values()) < 4 * 64
    assert {row.page for row in paged_rows if row.key is not None} == {None}


def test_salting_splits_only_skewed_keys(spark):
    df = spark.range(3000).withColumn(
        "key", F.when(F.col("id") < 1000, 0).otherwise(F.col("id"))
    )
    salted_df, has_skew = salt_skewed_keys(df, "key", "id", limit=100)
    bucket_sizes = salted_df.groupBy("key", "part", "parts").count().collect()
    assert has_skew
    assert sum(row["count"] for row in bucket_sizes) == 3000
    assert max(row["count"] for row in bucket_sizes) < 150
    assert {row.key for row in bucket_sizes if row.parts > 1} == {0}


@pytest.mark.parametrize("limit", [8, 10_000])
def test_row_numbers_match_sort_order(spark, limit):
    rng = random.Random(4)
    keys = [1] * 600 + [None] * 100 + [rng.randrange(2, 60) for _ in range(200)]
    rows = [
        (key, rng.choice([0.0, -0.0, 1.5, rng.random()]), n)
        for n, key in enumerate(keys)
    ]
    expected = []
    for key in set(keys):
        group = sorted(
            (row for row in rows if row[0] == key), key=lambda row: (-row[1], row[2])
        )
        expected += [
            (*row, row_number, len(group)) for row_number, row in enumerate(group)
        ]
    df = create_local_df(spark, rows, "key long, score double, id long")
    numbered_df = with_row_numbers(df, ["key"], [-F.col("score"), F.col("id")], limit)
    assert collect_sorted(numbered_df) == sort_rows(expected)


@pytest.mark.parametrize("limit", [8, 10_000])
def test_asof_join_matches_latest_snapshot_per_property(
    spark, snapshots, events, limit
):
    expected = [
        (*event, name, *latest_before(history, event[0]))
        for (item, name), history in build_property_histories(snapshots).items()
        for event in events
        if event[3] == item and latest_before(history, event[0])
    ]
    snapshots_df = make_df(spark, "item_properties", snapshots)
    timeline = Timeline(snapshots_df, "value", "property", limit=limit)
    assert collect_sorted(
        timeline.join(make_df(spark, "shop_events", events))
    ) == sort_rows(expected)
    times_df = SnapshotTimes(snapshots_df, "property", limit).join(
        make_df(spark, "shop_events", events)
    )
    assert collect_sorted(times_df) == sort_rows(row[:-1] for row in expected)


@pytest.mark.parametrize("limit", [8, 10_000])
def test_changes_only_asof_join_keeps_unmatched_events(spark, snapshots, events, limit):
    prices = [row for row in snapshots if row[2] == "price"]
    histories = build_property_histories(prices)
    matches = (
        latest_before(histories.get((event[3], "price"), []), event[0])
        for event in events
    )
    expected = [
        (*event, snapshot and snapshot[1]) for event, snapshot in zip(events, matches)
    ]
    prices_df = make_df(spark, "item_properties", prices)
    timeline = Timeline(prices_df, "value", changes_only=True, limit=limit)
    joined_df = timeline.join(
        make_df(spark, "shop_events", events), keep_unmatched=True
    )
    assert collect_sorted(joined_df.drop("snapshot_ms")) == sort_rows(expected)


@pytest.mark.parametrize("limit", [8, 100, 10_000])
def test_value_periods_are_merged_across_pages(spark, snapshots, limit):
    expected = []
    for key, history in build_property_histories(snapshots).items():
        runs = [
            list(run) for _, run in groupby(history, key=lambda snapshot: snapshot[1])
        ]
        ends = [run[0][0] for run in runs[1:]] + [None]
        expected += [
            (*key, run[0][0], end, run[0][1], len(run)) for run, end in zip(runs, ends)
        ]
    periods_df = value_periods(make_df(spark, "item_properties", snapshots), limit)
    assert collect_sorted(periods_df) == sort_rows(expected)


def test_all_root_categories_preserves_duplicate_snapshots(spark):
    events_df = make_df(spark, "shop_events", [(1, 1, "view", 7, None)] * 2)
    snapshots_df = make_df(spark, "item_properties", [(0, 7, "categoryid", "3")] * 9001)
    ancestors_df = create_local_df(spark, [(3, 1)], "categoryid long, ancestorid long")
    assert all_root_categories(events_df, snapshots_df, ancestors_df).count() == 18_002
