"""Incremental, exactly-once loading of CSV exports into stored tables.

Each table records its ingested files in the same commit as their rows. Reruns skip unchanged files
without reading them. If complete lines were appended to a file, only those are loaded. A file whose
prefix has changed is treated as a new export under the same name and is loaded in full.
"""

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.operators.properties import with_readable_time
from aislewise.operators.ratings import RATING_KEYS, rating_totals, ratings_from_totals
from aislewise.operators.skew import skew_join
from aislewise.schemas import EVENTS, PROPERTIES, Feed
from aislewise.sources.csv_files import Locations, get_file_fingerprints, parse_csv
from aislewise.sources.feeds import parse_feed, read_feed
from aislewise.sources.scratch import materialize, releasing_scratch, create_local_df
from aislewise.sources.tables import StoredTable
from aislewise.streaming.counters import ratings_table

log = logging.getLogger(__name__)


class _IncrementalExport:
    """Parsed lines of the files that are new or changed for any of ``tables``, read only once."""

    def __init__(
        self, feed: Feed, source: Locations, format: str, *tables: StoredTable
    ):
        spark = tables[0].spark
        if format == "csv":
            fingerprints = materialize(get_file_fingerprints(spark, source), "stamps")
            parsed = parse_csv(
                spark, source, feed.schema, _find_changed_files(fingerprints, tables)
            )
        else:
            fingerprints = create_local_df(spark, [], "file string, stamp string")
            parsed = parse_feed(spark, feed, source, format)
        audit_cols = {
            "line_hash": F.xxhash64("line_no", "line"),
            "rejected_line": F.when(~F.col("accepted"), F.col("line")),
        }
        self._lines = materialize(
            parsed.withColumns(audit_cols).drop("line"), "parsed-lines"
        )
        files = self._lines.groupBy("file").agg(
            F.max("line_no").alias("last_line"), _checksum()
        )
        self._files = files.join(fingerprints, "file", "left")

    def deliver(
        self,
        table: StoredTable,
        write: Callable[[DataFrame, DataFrame], None],
        transform: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Transform and write the lines not yet loaded into ``table``; return the transformed rows.

        ``write`` is the table's ``append`` or ``upsert`` method.
        """
        files, lines = self._files, self._lines
        ledger = table.ledger()
        if ledger is not None:
            files = materialize(files.subtract(ledger), "new-files")
            lines = self._unseen(ledger)
        rows = transform(lines)
        if ledger is not None and files.isEmpty():
            log.info("%s already has every file", table.location)
        else:
            write(rows, files)
        return rows

    def _unseen(self, ledger: DataFrame) -> DataFrame:
        """Return the lines after each file's longest loaded prefix whose checksum still matches."""
        states = ledger.select(
            "file", "last_line", F.col("checksum").alias("known")
        ).distinct()
        states = materialize(states, "known-files")
        prefixes = skew_join(self._lines, states, "file").where("line_no <= last_line")
        matched = (
            prefixes.groupBy(*states.columns).agg(_checksum()).where("checksum = known")
        )
        offsets = materialize(
            matched.groupBy("file").agg(F.max("last_line").alias("seen")), "seen"
        )
        return skew_join(self._lines, offsets, "file", "left").where(
            "seen IS NULL OR line_no > seen"
        )


def _checksum() -> Column:
    return F.sum(F.col("line_hash").cast("decimal(20, 0)")).alias("checksum")


def _find_changed_files(
    fingerprints: DataFrame, tables: tuple[StoredTable, ...]
) -> list[str] | None:
    """Return files whose fingerprint is missing from any table's ledger, or None for all files."""
    ledgers = [table.ledger() for table in tables]
    if any(ledger is None for ledger in ledgers):
        return None
    changed = (
        fingerprints.join(ledger, fingerprints.columns, "left_anti")
        for ledger in ledgers
    )
    return sorted({row.file for files in changed for row in files.collect()})


@releasing_scratch
def load_events(
    spark: SparkSession,
    source: Locations,
    table: str,
    quarantine: str,
    format: str = "csv",
) -> DataFrame:
    """Append new event files to a typed table, and their malformed lines to a quarantine table.

    Returns the union of both tables, where each row has either event fields or a ``rejected_line``.
    """
    valid = StoredTable(spark, table)
    invalid = StoredTable(spark, quarantine)
    export = _IncrementalExport(EVENTS, source, format, valid, invalid)
    fields = EVENTS.schema.names
    export.deliver(valid, valid.append, lambda df: df.where("accepted").select(*fields))
    export.deliver(
        invalid,
        invalid.append,
        lambda df: df.where("NOT accepted").select("file", "rejected_line"),
    )
    return valid.read().unionByName(
        invalid.read().drop("file"), allowMissingColumns=True
    )


@releasing_scratch
def load_properties(
    spark: SparkSession, source: Locations, table: str, format: str = "csv"
) -> DataFrame:
    """Append new property files to a typed history table, adding a human-readable timestamp."""

    def to_snapshots(df: DataFrame) -> DataFrame:
        return with_readable_time(df.where("accepted").select(*PROPERTIES.schema.names))

    history = StoredTable(spark, table)
    _IncrementalExport(PROPERTIES, source, format, history).deliver(
        history, history.append, to_snapshots
    )
    return history.read()


def store_ratings(
    spark: SparkSession, source: Locations, table: str, format: str = "csv"
) -> DataFrame:
    """Rebuild the ratings table from events, such as the landed events topic."""
    totals = rating_totals(read_feed(spark, EVENTS, source, format))
    return ratings_from_totals(ratings_table(spark, table).replace(totals), "events")


def merge_ratings(
    spark: SparkSession, source: Locations, table: str, format: str = "csv"
) -> DataFrame:
    """Merge events from new files into the ratings table, upserting only the affected pairs.

    Returns the full table with each pair's ``outcome``: ``kept``, ``inserted`` or ``updated``.
    """
    ratings = ratings_table(spark, table)
    updates = _IncrementalExport(EVENTS, source, format, ratings).deliver(
        ratings, ratings.upsert, lambda df: rating_totals(df.where("accepted"))
    )
    new_events = F.col("new_events")
    outcome = F.when(new_events.isNull(), "kept").when(
        new_events == F.col("events"), "inserted"
    )
    updates = updates.select(*RATING_KEYS, F.col("events").alias("new_events"))
    merged = ratings.read().join(updates, list(RATING_KEYS), "left")
    return ratings_from_totals(merged, outcome.otherwise("updated").alias("outcome"))
