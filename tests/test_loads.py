"""Tests for load jobs, reports and the CLI, using CSV files of synthetic data."""

import logging
import os

import pytest

from aislewise import cli
from aislewise.jobs import catalogue, loads, reports
from aislewise.recommender.model import AlsParams, FactorModel
from aislewise.sources import storage
from aislewise.sources.scratch import get_app_scratch_dir
from aislewise.sources.tables import StoredTable
from tests.samples import (
    CATEGORY_HEADER,
    EVENT_HEADER,
    PROPERTY_HEADER,
    add_stream_file,
    collect_sorted,
    write_lines,
)


def test_each_event_file_is_loaded_once(spark, tmp_path):
    def run_load():
        table_paths = str(tmp_path / "events"), str(tmp_path / "quarantine")
        return collect_sorted(
            loads.load_events(spark, str(tmp_path / "in"), *table_paths)
        )

    valid_row = (5, 1, "view", 10, None, None)
    quarantined_row = (None, None, None, None, None, "5;1")
    write_lines(
        tmp_path / "in" / "a.csv", EVENT_HEADER, "5,1,view,10,", "5,1,view,10,", "5;1"
    )
    assert run_load() == [quarantined_row, valid_row, valid_row]
    assert run_load() == [quarantined_row, valid_row, valid_row]
    write_lines(
        tmp_path / "in" / "b.csv", EVENT_HEADER, "5,1,view,10,", "5,1,view,10,", "5;1"
    )
    assert run_load() == [quarantined_row] * 2 + [valid_row] * 4


def test_appends_new_export_with_reused_filename(spark, tmp_path):
    for line in ("0,1,colour,red", "1999,1,colour,blue"):
        path = write_lines(tmp_path / "latest.csv", PROPERTY_HEADER, line)
        history_df = loads.load_properties(spark, path, str(tmp_path / "history"))
    assert collect_sorted(history_df) == [
        (0, 1, "colour", "red", "1970-01-01 00:00:00"),
        (1999, 1, "colour", "blue", "1970-01-01 00:00:01"),
    ]


def test_merge_recovers_from_interruption_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    table_path = str(tmp_path / "ratings")
    initial_path = write_lines(
        tmp_path / "start.csv", EVENT_HEADER, "1,1,view,10,", "1,2,view,10,"
    )
    first_path = write_lines(tmp_path / "first.csv", EVENT_HEADER, "2,1,addtocart,10,")
    second_path = write_lines(tmp_path / "second.csv", EVENT_HEADER, "3,3,view,10,")
    loads.store_ratings(spark, initial_path, table_path)

    def fail_before_commit(session, location, write):
        write(f"{table_path}/_left-behind")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage, "write_new_folder", fail_before_commit)
        loads.merge_ratings(spark, first_path, table_path)
    assert StoredTable(spark, table_path).read().count() == 2

    merged_df = loads.merge_ratings(spark, first_path, table_path)
    assert collect_sorted(merged_df) == [(1, 10, 1.0, "updated"), (2, 10, 0.3, "kept")]
    merged_df = loads.merge_ratings(spark, [second_path, first_path], table_path)
    expected = [(1, 10, 1.0, "kept"), (2, 10, 0.3, "kept"), (3, 10, 0.3, "inserted")]
    assert collect_sorted(merged_df) == expected
    merged_df = loads.merge_ratings(spark, second_path, table_path)
    assert collect_sorted(merged_df) == [(*row[:3], "kept") for row in expected]


def test_merges_only_newly_appended_lines(spark, tmp_path):
    lines = ["1,1,view,10,", "2,2,view,10,", "2,2,view,10,"]
    for num_lines in (1, 2, 2, 3):
        path = write_lines(tmp_path / "today.csv", EVENT_HEADER, *lines[:num_lines])
        merged_df = loads.merge_ratings(spark, path, str(tmp_path / "ratings"))
    assert collect_sorted(merged_df) == [(1, 10, 0.3, "kept"), (2, 10, 0.6, "updated")]


def test_rerun_skips_unchanged_files_and_cleans_up_scratch_dir(spark, tmp_path):
    initial_entries = storage.list_visible_names(spark, get_app_scratch_dir(spark))
    for colour in ("red", "tan"):
        path = write_lines(
            tmp_path / "odd name.csv", PROPERTY_HEADER, f"0,1,colour,{colour}"
        )
        os.utime(path, (10**9, 10**9))
        history_df = loads.load_properties(spark, path, str(tmp_path / "history"))
    assert collect_sorted(history_df.select("value")) == [("red",)]
    assert (
        storage.list_visible_names(spark, get_app_scratch_dir(spark)) == initial_entries
    )


def test_jobs_and_sql_read_upserted_tables_and_exports(spark, tmp_path):
    tree_path, roots_path, export_dir, ratings_path = (
        str(tmp_path / name) for name in ("t", "r", "e", "ratings")
    )
    edges_path = write_lines(tmp_path / "tree.csv", CATEGORY_HEADER, "1,", "2,1", "3,2")
    catalogue.store_category_tree(spark, edges_path, tree_path, roots_path)
    changes_dir = add_stream_file(
        tmp_path / "in", "topic_messages", [("categories", 0, 0, 0, "2,")]
    )
    catalogue.apply_category_changes(spark, changes_dir, tree_path, roots_path)
    assert collect_sorted(
        catalogue.export_root_categories(spark, tree_path, export_dir, "stored")
    ) == [(1,), (2,)]

    events_path = write_lines(
        tmp_path / "events.csv", EVENT_HEADER, "1,5,view,3,", "broken"
    )
    loads.store_ratings(spark, events_path, ratings_path)
    loads.merge_ratings(spark, events_path, ratings_path)
    table_specs = [
        f"e=events.csv:{events_path}",
        f"t=tree.stored:{tree_path}",
        f"r=ratings:{ratings_path}",
    ]
    statement = "SELECT ts_ms, parentid, rating FROM e NATURAL JOIN r JOIN t ON itemid = categoryid"
    assert collect_sorted(cli.sql(spark, statement, table_specs)) == [(1, 2, 0.6)]
    with pytest.raises(ValueError, match="should read"):
        cli.main(
            ["sql", "--statement", statement, "--tables", table_specs[0], "nowhere"]
        )


def test_event_report_writes_tables_and_registers_views(spark, tmp_path):
    lines = ["0,1,view,10,", "0,1,view,11,", "86400000,2,view,10,"]
    source = write_lines(tmp_path / "a.csv", EVENT_HEADER, *lines)
    reports.report_event_statistics(spark, source, str(tmp_path / "report"))

    def read_report(name):
        return collect_sorted(StoredTable(spark, f"{tmp_path}/report/{name}").read())

    assert read_report("summary") == [
        pytest.approx((3, 2, 2, 1.5, 2, 0.5**0.5, 1.5, 1, 0))
    ]
    assert read_report("activity_histogram") == [(-1, -0.5, 1), (1, 0.5, 1)]
    assert read_report("events_per_weekday") == [(3, "Thursday", 2), (4, "Friday", 1)]
    assert spark.table("report_events").count() == 3
    assert collect_sorted(spark.table("report_visitor_counts")) == [(1, 2), (2, 1)]


def test_property_report_unions_input_files(spark, tmp_path):
    paths = [
        write_lines(tmp_path / f"{n}.csv", PROPERTY_HEADER, f"{n},1,size,9")
        for n in (1, 2)
    ]
    profile_df = reports.report_property_statistics(
        spark, paths, str(tmp_path / "report")
    )
    assert collect_sorted(profile_df) == [(2, 1, 1, 1)]
    assert spark.table("report_snapshots").count() == 2
    assert collect_sorted(spark.table("report_distinct_values")) == [
        (1, "size", "9", 2)
    ]


@pytest.mark.parametrize("schema", [None, "categoryid long, parentid long"])
def test_category_report_parses_numeric_ids_despite_malformed_lines(
    spark, tmp_path, schema
):
    source = write_lines(
        tmp_path / "a.csv", CATEGORY_HEADER, "1,", "2,1", "02,1", "3,NA", "4;1"
    )
    profile_df = reports.report_category_statistics(
        spark, source, f"{tmp_path}/out", schema=schema
    )
    assert collect_sorted(profile_df) == [(4, 3, 2, 3)]
    assert spark.table("report_tree").dtypes == [
        ("categoryid", "bigint"),
        ("parentid", "bigint"),
    ]


def test_funnel_report_is_sorted_by_purchases_descending(
    spark, awkward_shop, tmp_path, caplog
):
    source = f"{awkward_shop}/shop_events.parquet"
    with caplog.at_level(logging.INFO, "aislewise"):
        report_df = reports.report_visitor_funnel(
            spark, source, str(tmp_path), "parquet"
        )
    part_dfs = (spark.read.parquet(path) for path in sorted(report_df.inputFiles()))
    purchases = [row.transactions for part_df in part_dfs for row in part_df.collect()]
    assert purchases == sorted(purchases, reverse=True)
    assert f"has {len(purchases)} visitors" in caplog.text


def test_cli_runs_job(spark, awkward_shop, tmp_path, capsys):
    path_args = [
        "--source",
        f"{awkward_shop}/shop_events.parquet",
        "--model",
        str(tmp_path),
    ]
    options = "--format parquet --folds 2 --rank 3 --iterations 1 --alpha 0.25 0.75"
    cli.main(["train-and-evaluate", *path_args, *options.split()])
    assert "fold_1" in capsys.readouterr().out
    param_grid = [AlsParams(3, 1, 0.1, alpha) for alpha in (0.25, 0.75)]
    assert FactorModel.load(spark, str(tmp_path)).params in param_grid


@pytest.mark.usefixtures("spark")
def test_cli_runs_sql(awkward_shop, capsys):
    statement = "SELECT count(*) FROM shop_events"
    cli.main(["sql", "--folder", awkward_shop, "--statement", statement])
    assert " 541|" in capsys.readouterr().out


def test_cli_writes_named_query_result(spark, awkward_shop, tmp_path):
    cli.main(
        [
            "query",
            "--folder",
            awkward_shop,
            "--name",
            "top_buyers",
            "--output",
            str(tmp_path),
        ]
    )
    assert StoredTable(spark, str(tmp_path)).read().count() == 20
    with pytest.raises(ValueError, match="top_buyers"):
        cli.main(["query", "--folder", awkward_shop, "--name", "top_sellers"])


@pytest.mark.parametrize("job", cli.COMMANDS)
def test_every_command_prints_help(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([job.__name__.replace("_", "-"), "--help"])
    assert exc_info.value.code == 0
    assert job.__doc__.split()[0] in capsys.readouterr().out
