"""As-of joins that match each event to the latest earlier snapshot of its item."""

from __future__ import annotations

from copy import copy

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislewise.operators.skew import Pages, paginate, skew_join
from aislewise.sources.scratch import materialize

MAX_SPANS_PER_LOOKUP = 256


class Timeline:
    """Item snapshots, materialized once for as-of joins with any number of event batches.

    Each snapshot becomes a validity span ending at the next snapshot, and events are range-joined
    to the span containing their timestamp. Events are never sorted or grouped by item. Histories
    with more than ``limit`` snapshots are split into pages, so an event is compared with at most
    about that many spans per history, even when events and snapshots are skewed on the same item.

    :param snapshots: DataFrame with ``itemid``, ``ts_ms`` and the columns named below
    :param value: column to look up; timestamp ties resolve to the greatest value, with nulls lowest
    :param series: column, such as ``property``, that splits an item into separate histories
    :param changes_only: drop snapshots with an unchanged value; use when snapshot age is not needed
    """

    def __init__(
        self,
        snapshots: DataFrame,
        value: str | None = None,
        series: str | None = None,
        changes_only: bool = False,
        limit: int = MAX_SPANS_PER_LOOKUP,
    ):
        self._series = series
        history_keys = ["itemid", series] if series else ["itemid"]
        value_cols = [value] if value else []
        self._found = [*history_keys[1:], "snapshot_ms", *value_cols]

        df = snapshots.select(
            *history_keys, F.col("ts_ms").alias("snapshot_ms"), *value_cols
        )
        df = df.where(
            " AND ".join(f"{key} IS NOT NULL" for key in [*history_keys, "snapshot_ms"])
        )
        self._pages = paginate(df, history_keys, "snapshot_ms", limit)
        if self._pages.levels:
            grouped_snapshots = df.groupBy(*history_keys, "snapshot_ms")
            df = (
                grouped_snapshots.agg(F.max(value).alias(value))
                if value
                else df.distinct()
            )
        df = self._pages.assign(df, "snapshot_ms")

        window = Window.partitionBy(*history_keys, "page").orderBy(
            "snapshot_ms", *value_cols
        )
        next_snapshot_ms = F.lead("snapshot_ms").over(window)
        spans = df.withColumn("span_end", next_snapshot_ms).where(
            "span_end IS DISTINCT FROM snapshot_ms"
        )
        if changes_only:
            is_unchanged = (
                F.lag(F.struct(value)).over(window).eqNullSafe(F.struct(value))
            )
            changes = spans.withColumn("repeats", is_unchanged).where(~F.col("repeats"))
            spans = changes.withColumn("span_end", next_snapshot_ms)
        self._spans = materialize(
            spans.select(
                F.col("itemid").alias("span_item"),
                _page_key(series).alias("span_page"),
                "span_end",
                *self._found,
            ),
            "spans",
        )

    def with_details(self, details: DataFrame, value: str) -> Timeline:
        """Return a timeline enriched with ``details``, which must have one row per ``value``.

        The details are joined to the spans, so the much larger event table is still joined once.
        """
        enriched = copy(self)
        enriched._spans = materialize(
            skew_join(self._spans, details, value, "left"), "spans"
        )
        enriched._found = [*self._found, *details.drop(value).columns]
        return enriched

    def join(self, events: DataFrame, keep_unmatched: bool = False) -> DataFrame:
        """Add the series, ``snapshot_ms`` and value of the latest strictly earlier snapshot.

        Returns one row per event and matching series. Null timestamps and item IDs never match.
        ``keep_unmatched`` performs a left join and is only supported without a series.
        """
        if keep_unmatched and self._series:
            raise ValueError(
                "unmatched events can be kept only where an item has one history"
            )
        join_conditions = [
            F.col("itemid") == F.col("span_item"),
            F.col("snapshot_ms") < F.col("ts_ms"),
            F.col("span_end").isNull() | (F.col("ts_ms") <= F.col("span_end")),
        ]
        probe_df = events
        if self._pages.levels:
            probe_df = _explode_page_keys(events, self._pages, self._series)
            join_conditions.append(F.col("page_key").eqNullSafe(F.col("span_page")))
        joined_df = skew_join(
            probe_df,
            self._spans,
            join_conditions,
            "left" if keep_unmatched else "inner",
        )
        return joined_df.select(*events.columns, *self._found)


class SnapshotTimes:
    """As-of lookup of snapshot timestamps only, for items with many series.

    Each series is stored as one sorted timestamp array per page. The join therefore matches one row
    per output row, and the snapshot is located in the array by binary search.
    """

    def __init__(
        self, snapshots: DataFrame, series: str, limit: int = MAX_SPANS_PER_LOOKUP
    ):
        history_keys = ["itemid", series]
        df = snapshots.select(
            *history_keys, F.col("ts_ms").alias("snapshot_ms")
        ).dropna()
        self._series = series
        self._pages = paginate(df, history_keys, "snapshot_ms", limit)
        sorted_times = F.sort_array(F.collect_set("snapshot_ms")).alias("times")
        page_times = (
            self._pages.assign(df, "snapshot_ms")
            .groupBy(*history_keys, "page")
            .agg(sorted_times)
        )
        join_keys = F.col("itemid").alias("span_item"), _page_key(series).alias(
            "span_page"
        )
        self._times = materialize(
            page_times.select(*join_keys, series, "times"), "snapshot-times"
        )
        max_array_size = limit
        if self._pages.levels:
            (max_array_size,) = self._times.agg(F.max(F.size("times"))).first()
        self._steps = [
            1 << bit for bit in reversed(range((max_array_size - 1).bit_length()))
        ]

    def join(self, events: DataFrame) -> DataFrame:
        """Return the latest strictly earlier ``snapshot_ms`` per event and series that has one."""
        join_conditions = [
            F.col("itemid") == F.col("span_item"),
            F.get("times", 0) < F.col("ts_ms"),
        ]
        probe_df = events
        if self._pages.levels:
            probe_df = _explode_page_keys(events, self._pages, self._series)
            join_conditions.append(F.col("page_key").eqNullSafe(F.col("span_page")))
        joined_df = skew_join(probe_df, self._times, join_conditions).withColumn(
            "at", F.lit(0)
        )
        for step in self._steps:
            next_index = F.expr(f"if(get(times, at + {step}) < ts_ms, at + {step}, at)")
            joined_df = joined_df.withColumn("at", next_index)
        return joined_df.select(
            *events.columns, self._series, F.get("times", "at").alias("snapshot_ms")
        )


def _page_key(series: str | None) -> Column:
    """Return the join key identifying a page within an item; null for unpaginated histories."""
    if series is None:
        return F.col("page")
    return F.when(F.col("page").isNotNull(), F.struct(series, "page"))


def _explode_page_keys(
    events: DataFrame, pages: Pages, series: str | None
) -> DataFrame:
    """Emit each event once for its item's unpaginated histories and once per paginated history."""

    def with_page_key(df: DataFrame) -> DataFrame:
        paged_df = pages.assign(df, "ts_ms", just_before=True)
        return paged_df.select(*events.columns, _page_key(series).alias("page_key"))

    if series is None:
        return with_page_key(events)
    skewed_histories = pages.long_groups.select("itemid", series)
    replicated_events = with_page_key(
        skew_join(events, skewed_histories, "itemid")
    ).where("page_key IS NOT NULL")
    return events.unionByName(replicated_events, allowMissingColumns=True)
