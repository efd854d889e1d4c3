"""Read and write CSV files with a header row and one record per line."""

import csv
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from aislewise.functions.csv_records import (
    parse_valid_records,
    is_number,
    parse_records,
)
from aislewise.session import apply_defaults
from aislewise.sources import storage
from aislewise.sources.scratch import materialize

Locations = str | Sequence[str]

# Maps CSV header names to schema column names where they differ.
HEADER_ALIASES = {"timestamp": "ts_ms"}
SINGLE_FILE_NAME = "part-00000.csv"

# With no quote character and a separator that never occurs, the CSV reader yields raw lines,
# but still splits large files across tasks and validates and skips each file's header.
_RAW_LINE_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "quote": "",
    "sep": "\x1f<none>\x1f",
}
_RFC_4180_OPTIONS = {"header": True, "escape": '"'}


def normalize_locations(locations: Locations) -> list[str]:
    """Return one or more locations as a list."""
    return [locations] if isinstance(locations, str) else list(locations)


def read_untyped_csv(spark: SparkSession, locations: Locations) -> DataFrame:
    """Read all columns as strings, named by the header, to explore an unfamiliar export."""
    return spark.read.csv(normalize_locations(locations), **_RFC_4180_OPTIONS)


def read_csv(
    spark: SparkSession, locations: Locations, schema: StructType | str | None = None
) -> DataFrame:
    """Read CSV files, dropping malformed records. ``schema`` is inferred if omitted.

    Columns are matched by header name, in any order. All files must have the same header.
    """
    if schema is None:
        schema = infer_schema(spark, locations)
    elif isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    lines = spark.read.csv(normalize_locations(locations), **_RAW_LINE_OPTIONS)
    if not lines.columns:
        return spark.createDataFrame([], schema)
    file_schema = _schema_from_header(lines.columns[0], schema)
    return parse_valid_records(lines.toDF("line"), "line", file_schema).select(
        *schema.names
    )


def infer_schema(
    spark: SparkSession, locations: Locations, damage: float = 0.0
) -> StructType:
    """Infer each column as long if all its values are integers, and as string otherwise.

    By default, no record is lost to a type mismatch. For known ID columns, ``damage`` is the
    fraction of non-integer values to tolerate as malformed; ``parse_csv`` marks those as rejected.
    """
    names = (
        read_untyped_csv(spark, locations).withColumnsRenamed(HEADER_ALIASES).columns
    )
    raw_df = read_csv(
        spark, locations, StructType([StructField(n, StringType()) for n in names])
    )

    def is_numeric(name: str) -> Column:
        return F.count_if(~is_number(raw_df[name])) <= damage * F.count(raw_df[name])

    numeric_flags = raw_df.agg(*map(is_numeric, names)).first() if names else ()
    data_types = (LongType() if numeric else StringType() for numeric in numeric_flags)
    return StructType(list(map(StructField, names, data_types)))


def get_file_fingerprints(spark: SparkSession, locations: Locations) -> DataFrame:
    """List each ``file`` with a ``stamp`` of its size and mtime, without reading its contents."""
    files = spark.read.load(normalize_locations(locations), "binaryFile")
    mtime_micros = F.unix_micros("_metadata.file_modification_time")
    fingerprint = F.concat_ws(" bytes at ", "_metadata.file_size", mtime_micros)
    return files.select(
        F.col("_metadata.file_path").alias("file"), fingerprint.alias("stamp")
    )


def parse_csv(
    spark: SparkSession,
    locations: Locations,
    schema: StructType,
    only: Sequence[str] | None = None,
) -> DataFrame:
    """Parse non-empty data lines into ``file``, ``line_no``, ``line``, fields and ``accepted``.

    Accepted rows are the records ``read_csv`` returns. ``only`` restricts which files are read.
    """
    raw_df = spark.read.schema("line string").text(normalize_locations(locations))
    if only is not None:
        raw_df = raw_df.where(F.col("_metadata.file_path").isin(*only))
    lines = with_line_numbers(with_file_blocks(raw_df), "file")
    headers = lines.where(F.col("line_no") == 1).select("line").distinct().take(2)
    if len(headers) > 1:
        raise ValueError(
            f"the files must share one header, not {[row.line for row in headers]}"
        )
    file_schema = _schema_from_header(headers[0].line, schema) if headers else schema
    parsed_df = parse_records(filter_data_lines(lines), "line", file_schema)
    return parsed_df.select("file", "line_no", "line", *schema.names, "accepted")


def filter_data_lines(lines: DataFrame) -> DataFrame:
    """Drop headers and empty lines from numbered CSV lines."""
    return lines.where((F.col("line_no") != 1) & (F.col("line") != ""))


def with_file_blocks(df: DataFrame) -> DataFrame:
    """Add the source ``file`` path and ``block`` start offset to each row of a text source."""
    metadata_cols = {
        "file": F.col("_metadata.file_path"),
        "block": F.col("_metadata.file_block_start"),
    }
    return df.withColumns(metadata_cols)


def with_line_numbers(df: DataFrame, *file_cols: str) -> DataFrame:
    """Add ``line_no`` to the direct output of ``with_file_blocks``; ``file_cols`` identify a file.

    Large files are still read in blocks, and each block's lines get consecutive IDs as they are
    read. Cumulative line counts then give each block's offset from those IDs to line numbers.
    """
    apply_defaults(df.sparkSession)
    indexed_df = materialize(
        df.withColumn("slot", F.monotonically_increasing_id()), "lines"
    )
    block_aggs = F.max("slot").alias("last"), F.count("*").alias("n")
    block_stats = indexed_df.groupBy(*file_cols, "block").agg(*block_aggs)
    last_line_no = F.sum("n").over(Window.partitionBy(*file_cols).orderBy("block"))
    offsets = block_stats.select(
        *file_cols, "block", (last_line_no - F.col("last")).alias("shift")
    )
    joined_df = indexed_df.join(materialize(offsets, "blocks"), [*file_cols, "block"])
    return joined_df.select(
        *df.columns, (F.col("slot") + F.col("shift")).alias("line_no")
    )


def _schema_from_header(header: str, schema: StructType) -> StructType:
    """Build a schema in header order, typing columns that are not in ``schema`` as strings."""
    names = [HEADER_ALIASES.get(name, name) for name in next(csv.reader([header]))]
    missing_or_duplicate = [name for name in schema.names if names.count(name) != 1]
    if missing_or_duplicate:
        raise ValueError(
            f"the CSV header {header!r} must name each of {missing_or_duplicate} exactly once"
        )
    return StructType(
        [
            (
                schema[name]
                if name in schema.names
                else StructField(f"_extra_{i}", StringType())
            )
            for i, name in enumerate(names)
        ]
    )


def _write_csv(df: DataFrame, folder: str) -> None:
    no_trim_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    df.write.csv(folder, **_RFC_4180_OPTIONS, **no_trim_options)


def read_exported_csv(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read a CSV export from this library, failing on a header mismatch or malformed record."""
    return spark.read.csv(
        folder, schema, enforceSchema=False, mode="FAILFAST", **_RFC_4180_OPTIONS
    )


def write_new_csv(df: DataFrame, folder: str, single_file: bool = False) -> None:
    """Write ``df`` as CSV to ``folder``, which must not already exist.

    With ``single_file``, rows are still computed in parallel but written by one task, which
    suits output meant for manual inspection.
    """
    df = df.repartition(1) if single_file else df
    storage.write_new_folder(
        df.sparkSession, folder, lambda staging_dir: _write_csv(df, staging_dir)
    )


def replace_single_csv(df: DataFrame, folder: str) -> None:
    """Write a small DataFrame as a single CSV file, overwriting any previous export.

    Raises ``FileExistsError`` if ``folder`` contains other files, as the path is probably mistyped.
    """
    spark = df.sparkSession
    if set(storage.list_visible_names(spark, folder)) - {SINGLE_FILE_NAME}:
        raise FileExistsError(f"{folder} holds files that are not an earlier export")
    storage.replace_file(
        spark,
        folder,
        SINGLE_FILE_NAME,
        lambda staging_dir: _write_csv(df.repartition(1), staging_dir),
    )
