"""Tests for stored tables and scratch storage."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from aislewise.sources.scratch import (
    get_local_temp_dir,
    materialize,
    persisted,
    short_lived_scratch,
    create_local_df,
)
from aislewise.sources.tables import StoredTable
from tests.samples import collect_sorted


def make_counts_df(spark, *rows):
    return create_local_df(spark, rows, "key string, n long")


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


def get_input_paths(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_replace_does_not_affect_existing_readers(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    previous_df = table.replace(make_counts_df(spark, ("a", 1)))
    table.replace(make_counts_df(spark, ("b", 2)))
    assert collect_sorted(table.read()) == [("b", 2)]
    assert collect_sorted(previous_df) == [("a", 1)]
    assert table.superseded() == [f"{tmp_path}/v00000001-full"]


def test_upserts_are_idempotent_across_retries_and_compaction(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), add_up, max_versions=3)
    for name in "12234456":
        table.upsert(
            make_counts_df(spark, (None, 1), (name, 1)),
            make_counts_df(spark, (name, 0)),
            name,
        )
    assert collect_sorted(table.read()) == [
        (None, 6),
        *((name, 1) for name in "123456"),
    ]
    assert collect_sorted(table.ledger()) == [(name, 0) for name in "123456"]
    with pytest.raises(ValueError, match="combine"):
        StoredTable(spark, str(tmp_path)).read()


def test_small_upserts_are_compacted_without_rewriting_large_table(spark, tmp_path):
    large_df = spark.range(50_000).selectExpr("string(id) AS key", "1L AS n")
    for df in (make_counts_df(spark), large_df):
        StoredTable(spark, str(tmp_path)).replace(df)
    StoredTable(spark, str(tmp_path), add_up).upsert(make_counts_df(spark, ("7", 1)))
    table = StoredTable(spark, str(tmp_path), add_up, max_versions=3)
    for _ in range(6):
        table.upsert(make_counts_df(spark, ("7", 1)))
    assert collect_sorted(table.read().where("n > 1")) == [("7", 8)]
    assert len(list(tmp_path.iterdir())) == 7
    assert f"{tmp_path}/v00000002-full" not in table.superseded()
    # Superseded versions from other writers are listed but never deleted.
    assert f"{tmp_path}/v00000001-full" in table.superseded()


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), add_up)
    table.replace(make_counts_df(spark, ("a", 1)))
    failing_df = spark.range(9).select(
        F.lit("a").alias("key"), F.expr("1 div (id - 7)").alias("n")
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.upsert(failing_df, name="change")
    assert [path.name for path in tmp_path.iterdir()] == ["v00000001-full"]
    table.upsert(make_counts_df(spark, ("a", 2)), name="change")
    assert collect_sorted(table.read()) == [("a", 3)]


def test_reading_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path / "nothing")).read()


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files = get_input_paths(materialize(spark.range(3), "numbers"))
    assert files and all(checkpoint_dir in file.parents for file in files)


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077", "k8s://https://host"])
def test_local_temp_dir_fallback_raises_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_local_temp_dir(master)


def test_short_lived_scratch_removes_only_its_own_tables(spark):
    outer_files = get_input_paths(materialize(spark.range(3), "numbers"))
    with short_lived_scratch(spark):
        scoped_files = get_input_paths(materialize(spark.range(3), "numbers"))
        assert all(file.exists() for file in scoped_files)
    assert all(file.exists() for file in outer_files)
    assert not any(file.exists() for file in scoped_files)


def test_persisted_unpersists_on_exit(spark):
    with persisted(spark.range(5)) as df:
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory
