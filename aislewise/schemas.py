"""Explicit schemas for all input datasets. Timestamps are epoch milliseconds, UTC."""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    DataType,
    FloatType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_LONG = LongType()
_STRING = StringType()
_VECTOR = ArrayType(FloatType())


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SHOP_EVENTS = _build_schema(
    ts_ms=_LONG, visitorid=_LONG, event=_STRING, itemid=_LONG, transactionid=_LONG
)
ITEM_PROPERTIES = _build_schema(
    ts_ms=_LONG, itemid=_LONG, property=_STRING, value=_STRING
)
CATEGORY_TREE = _build_schema(categoryid=_LONG, parentid=_LONG)
ANCESTOR_MAP = _build_schema(categoryid=_LONG, ancestorid=_LONG)
CSV_LINES = _build_schema(file_no=_LONG, line_no=_LONG, line=_STRING)
TOPIC_MESSAGES = _build_schema(
    topic=_STRING, shard=_LONG, offset_no=_LONG, arrived_ms=_LONG, payload=_STRING
)
VISITOR_FACTORS = _build_schema(visitorid=_LONG, features=_VECTOR)
ITEM_FACTORS = _build_schema(itemid=_LONG, features=_VECTOR)


@dataclass(frozen=True)
class Feed:
    """The topic and record schema of one of the shop's three source feeds."""

    topic: str
    schema: StructType


EVENTS = Feed("events", SHOP_EVENTS)
PROPERTIES = Feed("items", ITEM_PROPERTIES)
CATEGORIES = Feed("categories", CATEGORY_TREE)
FEEDS = (EVENTS, PROPERTIES, CATEGORIES)
