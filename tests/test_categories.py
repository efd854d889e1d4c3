"""Tests for very deep or invalid category trees, and for the tree export and update jobs."""

import logging
import random

import pytest

from aislewise.jobs import catalogue
from aislewise.operators.categories import ancestor_map, category_paths, validate_tree
from aislewise.sources.tables import StoredTable
from tests.samples import (
    CATEGORY_HEADER,
    EVENT_HEADER,
    PROPERTY_HEADER,
    add_stream_file,
    make_df,
    sort_rows,
    collect_sorted,
    write_lines,
)


def walk_ancestors(parents, start):
    """Return the categories visited from ``start`` upwards and the next ID (None after a root)."""
    visited, current = {}, start
    while current in parents and current not in visited:
        visited[current] = None
        current = parents[current]
    return list(visited), current


@pytest.fixture(scope="module")
def parents():
    """Parent map with a long chain, a cycle with a tail, an orphaned chain and random edges."""
    rng = random.Random(2)
    return {
        0: None,
        **{n: n - 1 for n in range(1, 70)},
        **{1000 + n: 1000 + (n + 1) % 300 for n in range(300)},
        **{n: n - 1 for n in range(1300, 1700)},
        **{n: n - 1 for n in range(2000, 2400)},
        **{n: rng.choice([None, *range(3000, 3065)]) for n in range(3000, 3060)},
    }


def test_resolves_category_paths_at_any_depth(spark, parents):
    expected = []
    for category in parents:
        path, next_id = walk_ancestors(parents, category)
        path_fields = (
            (path[-1], len(path) - 1, path[::-1])
            if next_id is None
            else (None, None, None)
        )
        expected.append((category, *path_fields))
    assert (
        collect_sorted(category_paths(make_df(spark, "category_tree", parents.items())))
        == expected
    )


def test_detects_cycles_and_orphaned_chains_of_any_length(spark, parents):
    expected = []
    for category, parent in parents.items():
        _, next_id = walk_ancestors(parents, category)
        if next_id is not None:
            violation = "in_cycle" if next_id == category else "cut_off"
            expected.append(
                (category, violation if parent in parents else "missing_parent", parent)
            )
    assert (
        collect_sorted(validate_tree(make_df(spark, "category_tree", parents.items())))
        == expected
    )


@pytest.mark.parametrize("depth", [0, 3, 4, 15, 16])
def test_ancestor_map_iterates_until_root_is_reached(spark, depth):
    chain_df = make_df(
        spark, "category_tree", [(0, None), *((n + 1, n) for n in range(depth))]
    )
    assert collect_sorted(ancestor_map(chain_df)) == [(n, 0) for n in range(depth + 1)]


def test_root_export_overwrites_only_previous_export(spark, tmp_path):
    export_dir = tmp_path / "roots"
    for root in (1, 5):
        tree_path = write_lines(
            tmp_path / f"tree-{root}.csv", CATEGORY_HEADER, f"{root},", f"2,{root}"
        )
        assert collect_sorted(
            catalogue.export_root_categories(spark, tree_path, str(export_dir))
        ) == [(root,)]
    assert [path.read_text() for path in export_dir.glob("[!.]*")] == [
        "categoryid\n5\n"
    ]
    with pytest.raises(FileExistsError):
        catalogue.export_root_categories(spark, tree_path, str(tmp_path))


def test_ancestor_export_writes_single_file_and_never_overwrites(
    spark, tmp_path, caplog
):
    tree_path = write_lines(
        tmp_path / "tree.csv", "parentid,categoryid", ",1", "1,2", "9,3"
    )
    export_dir = tmp_path / "ancestors"
    with caplog.at_level(logging.WARNING):
        ancestors_df = catalogue.export_ancestor_map(spark, tree_path, str(export_dir))
    assert collect_sorted(ancestors_df) == [(1, 1), (2, 1), (3, None)]
    assert "1 distinct ancestors; expected 25" in caplog.text
    (csv_path,) = export_dir.glob("*.csv")
    assert csv_path.read_text().startswith("categoryid,ancestorid\n")
    with pytest.raises(FileExistsError):
        catalogue.export_ancestor_map(spark, tree_path, str(export_dir))


def test_event_features_reuse_ancestor_map_and_are_queryable(spark, tmp_path):
    events_path = write_lines(
        tmp_path / "events.csv", EVENT_HEADER, "43200000,1,view,10,"
    )
    snapshots = ["0,10,categoryid,3", "0,10,400,red"]
    properties_path = write_lines(
        tmp_path / "properties.csv", PROPERTY_HEADER, *snapshots
    )
    ancestors_path = write_lines(tmp_path / "map.csv", "categoryid,ancestorid", "3,77")
    output_path = str(tmp_path / "features")
    catalogue.export_event_features(
        spark,
        events_path,
        properties_path,
        "none",
        ancestors_path,
        output_path,
        name="f",
    )
    features_df = spark.newSession().sql(
        "SELECT ancestorid, properties, weight_sum FROM f"
    )
    assert collect_sorted(features_df) == [(77, 1, 2.0)]


def test_category_changes_handle_replayed_and_out_of_order_messages(spark, tmp_path):
    initial_path = write_lines(
        tmp_path / "tree.csv", CATEGORY_HEADER, "1,", "2,1", "3,2", "4,"
    )
    table_paths = str(tmp_path / "tree"), str(tmp_path / "ancestors")
    catalogue.store_category_tree(spark, initial_path, *table_paths)
    changes = [("categories", 0, 1, 20, "2,4"), ("categories", 1, 0, 5, "5,3")]
    newer_dir = add_stream_file(tmp_path / "newer", "topic_messages", changes)
    older_dir = add_stream_file(
        tmp_path / "older", "topic_messages", [("categories", 0, 0, 10, "2,")]
    )

    expected = [
        (1, None, 1, 1),
        (2, 4, 4, 1),
        (3, 2, 4, 1),
        (4, None, 4, 4),
        (5, 3, 4, None),
    ]
    assert (
        collect_sorted(catalogue.apply_category_changes(spark, newer_dir, *table_paths))
        == expected
    )
    for messages_dir in (newer_dir, older_dir):
        rerun_df = catalogue.apply_category_changes(spark, messages_dir, *table_paths)
        assert collect_sorted(rerun_df) == [(*row[:3], row[2]) for row in expected]
    ancestors_df = StoredTable(spark, table_paths[1]).read()
    assert collect_sorted(ancestors_df) == sort_rows(
        (row[0], row[2]) for row in expected
    )
