"""Tests for strict CSV parsing and file reads, using synthetic and deliberately malformed lines."""

import gzip

import pytest

from aislewise.functions.csv_records import parse_records
from aislewise.schemas import (
    CATEGORIES,
    CATEGORY_TREE,
    EVENTS,
    ITEM_PROPERTIES,
    PROPERTIES,
)
from aislewise.sources.avro import write_new_avro
from aislewise.sources.csv_files import (
    infer_schema,
    parse_csv,
    read_csv,
    read_untyped_csv,
    write_new_csv,
)
from aislewise.sources.feeds import parse_feed, read_feed
from aislewise.sources.scratch import create_local_df
from aislewise.sources.tables import StoredTable
from tests.samples import (
    CATEGORY_HEADER,
    EVENT_HEADER,
    PROPERTY_HEADER,
    make_df,
    sort_rows,
    collect_sorted,
    write_lines,
)

VALID_LINES = {
    "1,2,colour,red": (1, 2, "colour", "red"),
    '"1","-2","colour","red"': (1, -2, "colour", "red"),
    ',NA,"","NA"': (None, None, None, None),
    '007,-0,na,"a, ""b"""': (7, 0, "na", 'a, "b"'),
    "1,2, padded ,back\\slash\\": (1, 2, " padded ", "back\\slash\\"),
    '1,2,",",""""': (1, 2, ",", '"'),
    '1,2,#x,"""NA"""': (1, 2, "#x", '"NA"'),
    f"{'9' * 18},2,x,é": (10**18 - 1, 2, "x", "é"),
    '1,2,x,"' + 'ab""' * 50_000 + '"': (1, 2, "x", 'ab"' * 50_000),
}
MALFORMED_LINES = [
    " ",
    "\t ",
    PROPERTY_HEADER,
    "1,2,colour",
    "1,2,colour,red,extra",
    "1;2;colour;red",
    '1,2,colour,"open',
    '1,2,colour,mid"dle',
    '1,2,colour,"closed"early',
    '1,2,colour, "late"',
    " 1,2,colour,red",
    "+1,2,colour,red",
    "#1,2,colour,red",
    "-,2,colour,red",
    "1.7E+12,2,colour,red",
    "\N{FULLWIDTH DIGIT ONE},2,colour,red",
    f"{'1' * 19},2,colour,red",
]


def collect_parse_results(parsed_df):
    rows = parsed_df.select("line", "accepted", *ITEM_PROPERTIES.names).collect()
    assert all(row[2:] == (None,) * 4 for row in rows if not row.accepted)
    return {row.line: row[2:] if row.accepted else None for row in rows}


def test_records_are_parsed_strictly(spark):
    expected = {**VALID_LINES, **dict.fromkeys([*MALFORMED_LINES, "", None])}
    lines_df = create_local_df(spark, [(line,) for line in expected], "line string")
    assert (
        collect_parse_results(parse_records(lines_df, "line", ITEM_PROPERTIES))
        == expected
    )


def test_files_are_parsed_strictly(spark, tmp_path):
    path = write_lines(
        tmp_path / "a.csv", PROPERTY_HEADER, *VALID_LINES, "", *MALFORMED_LINES
    )
    parsed_df = parse_feed(spark, PROPERTIES, path, "csv")
    assert collect_parse_results(parsed_df) == {
        **VALID_LINES,
        **dict.fromkeys(MALFORMED_LINES),
    }


def test_resolves_columns_by_name(spark, tmp_path):
    path = write_lines(
        tmp_path / "a.csv", 'parentid,note,"categoryid"', ",top,1", "1,,2"
    )
    assert collect_sorted(read_csv(spark, path, CATEGORY_TREE)) == [(1, None), (2, 1)]


def test_rejects_missing_column(spark, tmp_path):
    with pytest.raises(ValueError, match="parentid"):
        read_csv(
            spark,
            write_lines(tmp_path / "a.csv", "categoryid,parent", "1,"),
            CATEGORY_TREE,
        )


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    write_lines(tmp_path / "a.csv", CATEGORY_HEADER, "2,1")
    write_lines(tmp_path / "b.csv", "parentid,categoryid", "1,3")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path), CATEGORY_TREE).collect()
    with pytest.raises(ValueError, match="share one header"):
        parse_csv(spark, str(tmp_path), CATEGORY_TREE)


def test_multi_partition_read_skips_only_header(configured, tmp_path):
    spark = configured({"spark.sql.files.maxPartitionBytes": "500"})
    path = write_lines(
        tmp_path / "a.csv", CATEGORY_HEADER, *(f"{n},1" for n in range(600))
    )
    parsed_df = parse_feed(spark, CATEGORIES, path, "csv")
    assert parsed_df.rdd.getNumPartitions() > 5
    assert collect_sorted(parsed_df.select("categoryid")) == [(n,) for n in range(600)]


def test_reads_crlf_bom_and_gzip_files(spark, tmp_path):
    text = f"{CATEGORY_HEADER}\r\n1,\r\n2,1\r\n"
    (tmp_path / "a.csv").write_bytes(text.encode("utf-8-sig"))
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(text.encode()))
    for reader in (read_csv, parse_csv):
        edges_df = reader(spark, str(tmp_path), CATEGORY_TREE).select(
            *CATEGORY_TREE.names
        )
        assert collect_sorted(edges_df) == [(1, None)] * 2 + [(2, 1)] * 2


@pytest.mark.parametrize("lines", [[], [EVENT_HEADER]])
def test_file_without_records_returns_empty_df(spark, tmp_path, lines):
    events_df = read_feed(spark, EVENTS, write_lines(tmp_path / "a.csv", *lines), "csv")
    assert events_df.columns == EVENTS.schema.names
    assert events_df.isEmpty()


def test_reads_with_and_without_schema_inference(spark, tmp_path):
    path = write_lines(
        tmp_path / "a.csv", EVENT_HEADER, "5,1,view,10,NA", "6,2,view,10,7"
    )
    assert collect_sorted(read_untyped_csv(spark, path))[0] == (
        "5",
        "1",
        "view",
        "10",
        "NA",
    )
    inferred_df = read_csv(spark, path)
    assert inferred_df.columns == EVENTS.schema.names
    assert collect_sorted(inferred_df) == [
        (5, 1, "view", 10, None),
        (6, 2, "view", 10, 7),
    ]


def test_schema_inference_keeps_all_rows_of_mixed_type_column(spark, tmp_path):
    names = ["400", "401", "402", "categoryid", "available"]
    path = write_lines(
        tmp_path / "a.csv", PROPERTY_HEADER, *(f"1,2,{name},+1" for name in names)
    )
    assert collect_sorted(read_csv(spark, path)) == [
        (1, 2, name, "+1") for name in sorted(names)
    ]
    numeric_df = parse_csv(spark, path, infer_schema(spark, path, damage=0.5))
    assert collect_sorted(numeric_df.where("NOT accepted").select("line_no")) == [
        (5,),
        (6,),
    ]


@pytest.mark.parametrize("format", ["csv", "avro", "parquet", "stored", "table"])
def test_rows_round_trip_in_every_format(spark, tmp_path, format):
    rows = [
        (1, 2**40, " a,", 'say "é"\\'),
        (None, None, None, None),
        *[(-1, 3, "x", "y")] * 2,
    ]
    snapshots_df = make_df(spark, "item_properties", rows)
    source = "snapshots" if format == "table" else str(tmp_path / "folder with spaces")
    writers = {
        "csv": lambda: write_new_csv(snapshots_df, source),
        "avro": lambda: write_new_avro(snapshots_df, source),
        "parquet": lambda: snapshots_df.write.partitionBy("property").parquet(source),
        "stored": lambda: StoredTable(spark, source).replace(snapshots_df),
        "table": lambda: snapshots_df.createOrReplaceTempView(source),
    }
    writers[format]()
    assert collect_sorted(read_feed(spark, PROPERTIES, source, format)) == sort_rows(
        rows
    )


def test_rejects_unknown_format(spark):
    with pytest.raises(ValueError, match="unknown format"):
        read_feed(spark, EVENTS, "anywhere", "xml")
