"""Shop activity statistics: event volume, timing and distribution across visitors.

Events-per-visitor statistics are computed from a frequency table of event counts. N events produce
at most sqrt(2N) distinct counts, so the table is small for any event log, and the median and
standard deviation are exact without sorting the visitors.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.functions.times import (
    day_name,
    is_valid_timestamp,
    utc_date,
    format_utc_timestamp,
)

ACTIVITY_THRESHOLDS = (1, 10)
HISTOGRAM_BIN_WIDTH = 0.5


def with_readable_date(events: DataFrame) -> DataFrame:
    """Replace ``ts_ms`` with a ``date`` string column in UTC."""
    return events.withColumn("date", format_utc_timestamp("ts_ms")).drop("ts_ms")


def event_profile(events: DataFrame) -> DataFrame:
    """Return one row with the event count and exact distinct non-null visitor and item counts."""
    return events.agg(
        F.count("*").alias("events"),
        F.count_distinct("visitorid").alias("visitors"),
        F.count_distinct("itemid").alias("items"),
    )


def active_items(events: DataFrame) -> DataFrame:
    """Return the distinct items that appear in any event."""
    return events.where(F.isnotnull("itemid")).select("itemid").distinct()


def events_per_weekday(events: DataFrame) -> DataFrame:
    """Count events per UTC weekday, Monday first, omitting days with no events."""
    weekday = F.weekday(utc_date("ts_ms")).alias("weekday")
    counts = (
        events.where(is_valid_timestamp("ts_ms"))
        .groupBy(weekday)
        .agg(F.count("*").alias("events"))
    )
    with_day_names = counts.select(
        "weekday", day_name("weekday").alias("day_name"), "events"
    )
    return with_day_names.orderBy("weekday")


def events_per_visitor(events: DataFrame) -> DataFrame:
    """Return ``counted_events`` per visitor; events with a null visitor are grouped in one row."""
    return events.groupBy("visitorid").agg(F.count("*").alias("counted_events"))


def count_frequencies(counts: DataFrame) -> DataFrame:
    """Return the number of ``visitors`` for each value of ``counted_events``."""
    return counts.groupBy("counted_events").agg(F.count("*").alias("visitors"))


def activity_summary(
    frequencies: DataFrame, thresholds: Sequence[int] = ACTIVITY_THRESHOLDS
) -> DataFrame:
    """Summarise event counts in one row: mean, max, stddev, median and visitors over thresholds."""
    count = F.col("counted_events")
    visitors = F.col("visitors")
    n, total, variance_numerator = _moments()
    return frequencies.agg(
        (total.cast("double") / n).alias("mean_events"),
        F.max(count).alias("max_events"),
        F.sqrt(F.try_divide(variance_numerator.cast("double"), n * (n - 1.0))).alias(
            "sd_events"
        ),
        F.percentile(count, 0.5, visitors).alias("median_events"),
        *(
            F.zeroifnull(F.sum(F.when(count > t, visitors))).alias(f"over_{t}")
            for t in thresholds
        ),
    )


def with_z_scores(counts: DataFrame) -> DataFrame:
    """Add each visitor's z-score as ``standard_units``; null if the counts have zero variance."""
    return _standardize(counts, count_frequencies(counts))


def activity_histogram(
    frequencies: DataFrame, bin_width: float = HISTOGRAM_BIN_WIDTH
) -> DataFrame:
    """Count visitors in right-closed z-score bins centred on multiples of ``bin_width``."""
    scores = _standardize(frequencies, frequencies).where(F.isnotnull("standard_units"))
    bin_no = F.ceil(F.col("standard_units") / bin_width - 0.5).alias("bin_no")
    bins = scores.groupBy(bin_no).agg(F.sum("visitors").alias("visitors"))
    bin_centre = (F.col("bin_no") * float(bin_width)).alias("bin_centre")
    return bins.select("bin_no", bin_centre, "visitors").orderBy("bin_no")


def _moments() -> tuple[Column, Column, Column]:
    """Return exact integer aggregates of the frequencies: n, sum(x), n * sum(x^2) - sum(x)^2."""
    count = F.col("counted_events").cast("decimal(19, 0)")
    n = F.sum("visitors")
    total = F.sum(count * F.col("visitors"))
    return n, total, n * F.sum(count * count * F.col("visitors")) - total * total


def _standardize(df: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Add z-scores computed from integer moments, so that scores on a bin edge are exact."""
    names = ("n", "total", "scatter")
    moments = F.struct(*(moment.alias(name) for moment, name in zip(_moments(), names)))
    n, total, variance_numerator = (
        F.col(f"moments.{name}").cast("double") for name in names
    )
    scaled_diff = n * F.col("counted_events") - total
    z_score = F.signum(scaled_diff) * F.sqrt(
        F.try_divide(scaled_diff * scaled_diff * (n - 1), n * variance_numerator)
    )
    return (
        df.withColumn("moments", frequencies.agg(moments).scalar())
        .withColumn("standard_units", z_score)
        .drop("moments")
    )
