"""Products that are ordered together."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aislewise.functions.actions import TRANSACTION
from aislewise.operators.skew import skew_join
from aislewise.sources.scratch import materialize

LIST_LENGTH = 10
LARGE_ORDER_ITEMS = 100


def find_bought_together(
    events: DataFrame,
    count: int = LIST_LENGTH,
    large_order_threshold: int = LARGE_ORDER_ITEMS,
) -> DataFrame:
    """Return the top ``count`` co-purchased items for each item, breaking ties by ascending ID.

    An order is the set of distinct items purchased under one ``transactionid``. Pairs are ranked
    by the number of orders containing both items. ``confidence`` is the fraction of the item's
    orders that also contain the other item, and ``lift`` is confidence divided by the other item's
    support (its fraction of all orders). Orders of every size are included;
    ``large_order_threshold`` affects only the execution strategy, not the result.
    """
    purchases = events.where(F.col("event") == TRANSACTION).select(
        "transactionid", "itemid"
    )
    order_lines = materialize(purchases.dropna().distinct(), "order-lines")
    sizes = order_lines.groupBy("transactionid").count()
    large_orders = materialize(
        sizes.where(F.col("count") > large_order_threshold), "large-orders"
    )

    small_orders = skew_join(
        order_lines, large_orders, "transactionid", "left_anti"
    ).groupBy("transactionid")
    baskets = small_orders.agg(F.collect_list("itemid").alias("basket"))
    pairs = baskets.select("basket", F.explode("basket").alias("itemid"))
    pairs = pairs.select("itemid", F.explode("basket").alias("other_itemid"))
    pair_counts = pairs.groupBy("itemid", "other_itemid").agg(
        F.count("*").alias("orders_together")
    )
    if not large_orders.isEmpty():
        large_order_lines = skew_join(
            order_lines, large_orders, "transactionid", "left_semi"
        )
        pair_counts = _with_large_orders(pair_counts, large_order_lines, count)
    top_pairs = _top_k_items(
        pair_counts.where(F.col("itemid") != F.col("other_itemid")), "itemid", count
    )

    item_counts = materialize(
        order_lines.groupBy("itemid").agg(F.count("*").alias("orders")), "item-orders"
    )
    other_counts = item_counts.toDF("other_itemid", "other_orders")
    confidence = F.col("orders_together") / F.col("orders")
    lift = confidence / (F.col("other_orders") / sizes.agg(F.count("*")).scalar())
    return skew_join(
        top_pairs.join(item_counts, "itemid"), other_counts, "other_itemid"
    ).select(
        "itemid",
        "place",
        "other_itemid",
        "orders_together",
        confidence.alias("confidence"),
        lift.alias("lift"),
    )


def _top_k_items(pair_counts: DataFrame, partition_key: str, count: int) -> DataFrame:
    window = Window.partitionBy(partition_key).orderBy(
        F.desc("orders_together"), "other_itemid"
    )
    ranked = pair_counts.withColumn("place", F.row_number().over(window))
    return ranked.where(F.col("place") <= count)


def _with_large_orders(
    pair_counts: DataFrame, order_lines: DataFrame, count: int
) -> DataFrame:
    """Add large orders to the small-order ``pair_counts`` without enumerating all their pairs.

    Items that appear in exactly the same large orders form a group with identical large-order
    co-occurrence counts. Ties are broken by ID, so apart from items paired in small orders, only
    a group's lowest IDs can rank in the top ``count``. Candidates are therefore generated per
    group rather than per item.
    """
    order_ids = F.sort_array(F.collect_list("transactionid")).alias("large")
    groups = order_lines.groupBy("itemid").agg(order_ids)
    groups = materialize(
        groups.withColumn("group", F.md5(F.to_json("large"))), "item-groups"
    )
    tied_items = groups.withColumns(
        {"other_itemid": F.col("itemid"), "orders_together": F.lit(0)}
    )
    candidates = _top_k_items(tied_items, "group", count + 1)
    candidates = materialize(
        candidates.withColumn("large", F.explode("large")), "group-orders"
    )
    group_orders = candidates.where(F.col("place") == 1).select("group", "large")
    matches = skew_join(
        group_orders, candidates.select("other_itemid", "large"), "large"
    )
    group_counts = matches.groupBy("group", "other_itemid").agg(
        F.count("*").alias("orders_together")
    )
    top_candidates = materialize(
        _top_k_items(group_counts, "group", count + 1), "group-partners"
    )

    join_keys = ["itemid", "other_itemid"]
    pairs = pair_counts.join(
        skew_join(groups, top_candidates, "group").select(*join_keys), join_keys, "full"
    )
    item_orders = groups.select("itemid", "large")
    pairs = skew_join(pairs, item_orders, "itemid", "left")
    pairs = skew_join(
        pairs, item_orders.toDF("other_itemid", "other_large"), "other_itemid", "left"
    )
    large_order_count = F.zeroifnull(
        F.array_size(F.array_intersect("large", "other_large"))
    )
    total_count = F.zeroifnull("orders_together") + large_order_count
    return pairs.select(*join_keys, total_count.alias("orders_together"))
