"""Tests that queries match their reference SQL on sample, edge-case and empty tables."""

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from aislewise.plans import funnel, properties, ratings
from aislewise.plans.enrichment import top_items_per_root_category
from aislewise.plans.index import get_named_queries, get_reference_sql
from aislewise.session import run_concurrently
from tests.comparison import assert_matches_sql

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.mark.parametrize(
    "query", [q for q in get_named_queries().values() if get_reference_sql(q)]
)
def test_query_matches_reference_sql(
    spark, sample_shop, awkward_shop, empty_shop, query, capsys, monkeypatch
):
    def explain_and_write(df: DataFrame) -> DataFrameWriter:
        df.explain()
        return DataFrameWriter(df)

    def check_query(folder: str) -> None:
        result_df = query(spark.newSession(), folder)
        assert_matches_sql(result_df, folder, get_reference_sql(query))
        result_df.explain()

    monkeypatch.setattr(type(spark.range(0)), "write", property(explain_and_write))
    run_concurrently(spark, check_query, [sample_shop, awkward_shop, empty_shop])
    plans = capsys.readouterr().out
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plans]


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (funnel.action_counts, "ReadSchema: struct<event:string>"),
        (funnel.top_buyers, "TakeOrderedAndProject"),
        (ratings.implicit_ratings, "partial_sum(UnscaledValue("),
        (properties.item_category_values, "EqualTo(property,categoryid)"),
        (top_items_per_root_category, "row_number(), 10, Partial"),
    ],
)
def test_plan_reduces_data_before_shuffle(spark, awkward_shop, query, expected, capsys):
    query(spark, awkward_shop).explain("formatted")
    assert expected in capsys.readouterr().out
