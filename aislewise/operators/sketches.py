"""Approximate aggregations using mergeable sketches, to avoid shuffling every distinct ID."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislewise.functions.times import is_valid_timestamp, utc_date

# 2^14 HyperLogLog registers give a standard error of 0.8%, in at most 8 KB per sketch.
HLL_LG_CONFIG_K = 14
QUANTILES_PER_MILLE = (250, 500, 750, 900, 990, 999)
QUANTILE_ACCURACY = 10_000


def _hll_sketch(column: str | Column) -> Column:
    return F.hll_sketch_agg(column, HLL_LG_CONFIG_K)


def estimate_daily_reach(events: DataFrame) -> DataFrame:
    """Count events and estimate distinct visitors and items per UTC day.

    Includes a grand total row with a null date. It is computed by merging the daily sketches, so
    the log is scanned only once.
    """
    events_by_day = events.where(is_valid_timestamp("ts_ms")).groupBy(
        utc_date("ts_ms").alias("event_date")
    )
    daily = events_by_day.agg(
        F.count("*").alias("events"),
        _hll_sketch("visitorid").alias("visitors"),
        _hll_sketch("itemid").alias("items"),
    )
    overall = daily.agg(
        F.zeroifnull(F.sum("events")).alias("events"),
        F.hll_union_agg("visitors").alias("visitors"),
        F.hll_union_agg("items").alias("items"),
    )
    estimates = {name: F.hll_sketch_estimate(name) for name in ("visitors", "items")}
    return daily.unionByName(overall, allowMissingColumns=True).withColumns(estimates)


def estimate_property_cardinality(properties: DataFrame) -> DataFrame:
    """Count snapshots and estimate distinct items and values per property name."""
    # Hash the value first because the sketch ignores empty strings.
    value_hash = F.when(F.isnotnull("value"), F.xxhash64("value"))
    snapshots_by_property = properties.where(F.isnotnull("property")).groupBy(
        "property"
    )
    return snapshots_by_property.agg(
        F.count("*").alias("snapshots"),
        F.hll_sketch_estimate(_hll_sketch("itemid")).alias("items"),
        F.hll_sketch_estimate(_hll_sketch(value_hash)).alias("distinct_values"),
    )


def estimate_activity_quantiles(
    visitor_counts: DataFrame,
    quantiles_per_mille: Sequence[int] = QUANTILES_PER_MILLE,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Estimate quantiles of events per visitor, with relative rank error up to ``1 / accuracy``."""
    probabilities = [per_mille / 1000 for per_mille in quantiles_per_mille]
    summary = visitor_counts.agg(
        F.count("*").alias("visitors"),
        F.percentile_approx("counted_events", probabilities, accuracy).alias(
            "quantiles"
        ),
    )
    exploded_df = summary.select(
        "*", F.posexplode(F.lit(list(quantiles_per_mille))).alias("index", "per_mille")
    )
    return exploded_df.select(
        "per_mille", "visitors", F.get("quantiles", "index").alias("counted_events")
    )


def find_heavy_hitters(events: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Return visitors and items with at least ``min_support`` of all events, and their counts.

    A frequent-items sketch finds at most ``2 / min_support`` candidate IDs of each kind, with no
    false negatives. A second pass counts the candidates and puts all other events in one group,
    so non-candidate IDs are never shuffled.
    """
    id_cols_by_kind = {"visitor": "visitorid", "item": "itemid"}
    # A single task merges the sketches, so build one per core rather than one per input partition.
    coalesced_events = events.coalesce(
        events.sparkSession.sparkContext.defaultParallelism
    )
    frequent_ids = coalesced_events.freqItems(
        list(id_cols_by_kind.values()), min_support / 2
    ).toDF(*id_cols_by_kind)
    candidates = frequent_ids.unpivot([], list(id_cols_by_kind), "kind", "ids")
    candidates = candidates.select("kind", F.explode("ids").alias("id"))
    ids = (
        events.select(*id_cols_by_kind.values())
        .toDF(*id_cols_by_kind)
        .unpivot([], list(id_cols_by_kind), "kind", "id")
    )
    broadcast_candidates = F.broadcast(candidates.withColumn("proposed", F.col("id")))
    joined_df = ids.join(broadcast_candidates, ["kind", "id"], "left")
    counts = joined_df.groupBy("kind", F.col("proposed").alias("id")).agg(
        F.count("*").alias("events")
    )
    counts_with_totals = counts.withColumn(
        "all_events", F.sum("events").over(Window.partitionBy("kind"))
    )
    is_heavy_hitter = F.isnotnull("id") & (
        F.col("events") / F.col("all_events") >= min_support
    )
    return counts_with_totals.where(is_heavy_hitter).drop("all_events")
