"""Run Spark SQL over inputs and stored results registered under caller-defined view names."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from aislewise.operators.ratings import ratings_from_totals
from aislewise.schemas import ANCESTOR_MAP, CATEGORIES, EVENTS, PROPERTIES
from aislewise.session import apply_defaults
from aislewise.sources.csv_files import read_csv, read_exported_csv
from aislewise.sources.feeds import read_feed
from aislewise.sources.tables import StoredTable

_FEEDS = {"events": EVENTS, "properties": PROPERTIES, "tree": CATEGORIES}
_OTHER_FORMATS = {
    "stored": lambda spark, location: StoredTable(spark, location).read(),
    "ratings": lambda spark, location: ratings_from_totals(
        StoredTable(spark, location).read()
    ),
    "ancestors": lambda spark, location: read_exported_csv(
        spark, location, ANCESTOR_MAP
    ),
    "parquet": lambda spark, location: spark.read.parquet(location),
    "table": lambda spark, name: spark.table(name),
    "csv": read_csv,
}


class NamedTable(NamedTuple):
    """A data source exposed to SQL as ``name``.

    If ``feed`` is set (``events``, ``properties`` or ``tree``), the source is read with that feed's
    schema in any supported feed format. Otherwise it keeps its own schema, and the format is
    ``stored``, ``parquet``, ``table``, ``csv``, ``ratings`` (a stored ratings table) or
    ``ancestors`` (an exported ancestor map).
    """

    name: str
    format: str
    location: str
    feed: str | None = None

    @classmethod
    def parse(cls, spec: str) -> NamedTable:
        """Parse a ``name=format:location`` or ``name=feed.format:location`` spec."""
        name, _, source = spec.partition("=")
        qualified_format, _, location = source.partition(":")
        if not (name and location):
            raise ValueError(f"{spec!r} should read name=[feed.]format:location")
        feed, _, format = qualified_format.rpartition(".")
        return cls(name, format, location, feed or None)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the current contents of the table."""
        if self.feed in _FEEDS:
            return read_feed(spark, _FEEDS[self.feed], self.location, self.format)
        if self.feed is None and self.format in _OTHER_FORMATS:
            return _OTHER_FORMATS[self.format](spark, self.location)
        raise ValueError(
            f"{self}: name a feed of {[*_FEEDS]} or a format of {[*_OTHER_FORMATS]}"
        )


def run_sql(
    spark: SparkSession, statement: str, tables: Sequence[NamedTable]
) -> DataFrame:
    """Register each of ``tables`` as a temp view and run the SQL statement."""
    for table in tables:
        table.read(spark).createOrReplaceTempView(table.name)
    return apply_defaults(spark).sql(statement)
