"""Tests that jobs that widen or fan out events scale task count, not task size, with the input."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from aislewise.operators import sizing
from aislewise.plans import enrichment, named_sources
from aislewise.plans.shop import ShopDataset
from aislewise.schemas import SHOP_EVENTS
from tests.comparison import assert_matches_sql

ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
INITIAL_PARTITION_NUM_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
TASK_ROWS = 2000


@pytest.fixture
def narrow(configured, monkeypatch):
    """Return a session with far too few shuffle partitions for ``TASK_ROWS`` rows per task."""
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", TASK_ROWS)
    return configured({"spark.sql.shuffle.partitions": "2"})


def test_bounded_tasks_keeps_stricter_settings_and_restores_conf(configured):
    spark = configured({ADVISORY_PARTITION_SIZE_KEY: "16k"})
    original_conf = spark.conf.getAll
    with sizing.bounded_tasks(spark, 500):
        assert (
            spark.conf.get(ADVISORY_PARTITION_SIZE_KEY),
            spark.conf.get(INITIAL_PARTITION_NUM_KEY),
        ) == ("16384", "500")
    assert spark.conf.getAll == original_conf


def test_profile_aggregation_partitions_scale_with_event_count(
    narrow, sample_shop, monkeypatch
):
    monkeypatch.setattr("aislewise.operators.enrichment.ROWS_PER_TASK", 400)
    profiles_df = enrichment.visitor_property_profile(narrow, sample_shop)
    assert (
        profiles_df.rdd.getNumPartitions()
        >= ShopDataset(narrow, sample_shop).events().count() / TASK_ROWS
    )
    assert_matches_sql(
        profiles_df, sample_shop, enrichment.VISITOR_PROPERTY_PROFILE_SQL
    )


@pytest.fixture
def rows_per_partition(narrow, sample_shop, monkeypatch, capsys):
    """Return a query runner that reports events per shuffle partition for the last write."""

    def explain_and_write(df):
        capsys.readouterr()
        df.explain()
        return DataFrameWriter(df)

    def run_query(query) -> float:
        narrow.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        monkeypatch.setattr(type(narrow.range(0)), "write", property(explain_and_write))
        query(narrow, sample_shop)
        partition_counts = re.findall(
            r"hashpartitioning\(.*, (\d+)\)", capsys.readouterr().out
        )
        return ShopDataset(narrow, sample_shop).events().count() / min(
            map(int, partition_counts)
        )

    return run_query


def test_event_feature_join_partitions_scale_with_event_count(rows_per_partition):
    assert rows_per_partition(enrichment.event_feature_export) <= TASK_ROWS


def test_traffic_report_partitions_scale_with_event_count(rows_per_partition):
    assert rows_per_partition(named_sources.named_sources_sql_report) <= TASK_ROWS
