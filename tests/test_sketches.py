"""Tests that sketch estimates match the exact results within their error bounds."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from aislewise.operators.sketches import estimate_daily_reach, find_heavy_hitters
from aislewise.plans import activity, properties
from aislewise.plans.shared_sql import IN_TIMESTAMP_RANGE, VISITOR_COUNTS
from tests.comparison import connect_duckdb
from tests.samples import sort_rows, collect_sorted


@pytest.fixture(params=["sample_shop", "awkward_shop", "empty_shop"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_estimates_close(result_df, folder, sql):
    """Assert the first two columns match the SQL result exactly, and the rest within 5% or 2."""
    with connect_duckdb(folder) as connection:
        exact = sort_rows(connection.sql(sql).fetchall())
    estimated = collect_sorted(result_df)
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    assert [row[2:] for row in estimated] == [
        approx(row[2:], rel=0.05, abs=2) for row in exact
    ]


def test_daily_reach(spark, folder):
    sql = f"""
    SELECT epoch_ms(ts_ms)::DATE AS day, count(*), count(DISTINCT visitorid), count(DISTINCT itemid)
    FROM shop_events WHERE ts_ms {IN_TIMESTAMP_RANGE} GROUP BY ROLLUP (day)"""
    assert_estimates_close(activity.approx_daily_reach(spark, folder), folder, sql)


def test_reach_at_high_cardinality(spark):
    events_df = spark.range(3_000_000).selectExpr(
        "id * 100 AS ts_ms", "id % 1000000 AS visitorid", "id % 50000 AS itemid"
    )
    (total_row,) = (
        estimate_daily_reach(events_df).where(F.isnull("event_date")).collect()
    )
    assert total_row[1:] == approx((3_000_000, 1_000_000, 50_000), rel=0.03)


def test_property_cardinality(spark, folder):
    sql = """
    SELECT property, count(*), count(DISTINCT itemid), count(DISTINCT value)
    FROM item_properties WHERE property IS NOT NULL GROUP BY 1"""
    assert_estimates_close(
        properties.approx_property_cardinality(spark, folder), folder, sql
    )


def test_activity_quantiles(spark, folder):
    with connect_duckdb(folder) as connection:
        counts = connection.sql(f"FROM {VISITOR_COUNTS}").fetchnumpy()["counted_events"]
    quantiles = collect_sorted(activity.approx_activity_quantiles(spark, folder))
    assert [row[0] for row in quantiles] == [250, 500, 750, 900, 990, 999]
    for per_mille, num_visitors, value in quantiles:
        assert num_visitors == len(counts)
        if not num_visitors:
            assert value is None
            continue
        assert value in counts
        assert np.sum(counts < value) <= (per_mille / 1000 + 0.0005) * num_visitors + 1
        assert np.sum(counts <= value) >= (per_mille / 1000 - 0.0005) * num_visitors - 1


def test_detects_heavy_hitter_at_threshold_among_rare_ids(spark):
    events_df = spark.range(200_000, numPartitions=16).selectExpr(
        "if(id % 1000 = 0, -1, id) AS visitorid", "if(id % 3 = 0, NULL, id) AS itemid"
    )
    assert collect_sorted(find_heavy_hitters(events_df)) == [("visitor", -1, 200)]
