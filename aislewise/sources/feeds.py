"""Read events, property snapshots and the category tree from any supported source format.

``parquet``  Parquet files or directories
``stored``   a ``StoredTable`` written by one of the jobs, with all upserts applied
``table``    a table or view in the session catalog, by name
``avro``     a topic landed as Avro files
``csv``      CSV files with a header row
``lines``    a Parquet table of raw CSV lines: ``file_no``, ``line_no``, ``line``
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.functions.csv_records import parse_records
from aislewise.schemas import CSV_LINES, Feed
from aislewise.sources.avro import read_avro
from aislewise.sources.csv_files import (
    Locations,
    normalize_locations,
    filter_data_lines,
    parse_csv,
    read_csv,
)
from aislewise.sources.tables import StoredTable

TEXT_FORMATS = ("csv", "lines")
FORMATS = ("parquet", "stored", "table", "avro", *TEXT_FORMATS)


def read_feed(
    spark: SparkSession, feed: Feed, source: Locations, format: str
) -> DataFrame:
    """Read and union records from one or more locations using the feed's schema.

    Duplicates are kept. Malformed CSV lines are dropped; use ``parse_feed`` to inspect them.
    """
    locations = normalize_locations(source)
    if format == "parquet":
        return (
            spark.read.schema(feed.schema)
            .parquet(*locations)
            .select(*feed.schema.names)
        )
    if format == "avro":
        return read_avro(spark, locations, feed.schema)
    if format == "csv":
        return read_csv(spark, locations, feed.schema)
    if format == "lines":
        return (
            parse_feed(spark, feed, source, format)
            .where("accepted")
            .select(*feed.schema.names)
        )
    if format == "stored":
        tables = [StoredTable(spark, location).read() for location in locations]
    elif format == "table":
        tables = [spark.table(name) for name in locations]
    else:
        raise ValueError(f"unknown format {format!r}; choose from {FORMATS}")
    cast_cols = [F.col(field.name).cast(field.dataType) for field in feed.schema]
    return reduce(DataFrame.unionByName, (table.select(*cast_cols) for table in tables))


def parse_feed(
    spark: SparkSession, feed: Feed, source: Locations, format: str
) -> DataFrame:
    """Parse an export's data lines into ``file``, ``line_no``, ``line``, fields and ``accepted``."""
    if format == "csv":
        return parse_csv(spark, source, feed.schema)
    if format == "lines":
        lines = filter_data_lines(
            spark.read.schema(CSV_LINES).parquet(*normalize_locations(source))
        )
        renamed_df = lines.select(
            F.col("file_no").cast("string").alias("file"), "line_no", "line"
        )
        return parse_records(renamed_df, "line", feed.schema)
    raise ValueError(f"{format!r} is not a text format; choose from {TEXT_FORMATS}")
