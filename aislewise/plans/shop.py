"""Access to the shop's tables, each a Parquet file or folder named ``<table>.parquet``.

``shop_events``, ``item_properties``, ``category_tree``                typed feeds
``event_csv_lines``, ``property_csv_lines``, ``category_csv_lines``    unparsed CSV exports
``topic_messages``                                                     raw broker messages
``visitor_factors``, ``item_factors``                                  saved model factors
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from aislewise import schemas
from aislewise.operators.categories import ancestor_map
from aislewise.operators.enrichment import rooted_events
from aislewise.operators.ratings import implicit_ratings
from aislewise.recommender.model import (
    DEFAULT_PARAMS,
    FactorModel,
    filter_valid_vectors,
)
from aislewise.sources import storage
from aislewise.sources.scratch import new_scratch_location

TABLE_SCHEMAS = {
    "shop_events": schemas.SHOP_EVENTS,
    "item_properties": schemas.ITEM_PROPERTIES,
    "category_tree": schemas.CATEGORY_TREE,
    "event_csv_lines": schemas.CSV_LINES,
    "property_csv_lines": schemas.CSV_LINES,
    "category_csv_lines": schemas.CSV_LINES,
    "topic_messages": schemas.TOPIC_MESSAGES,
    "visitor_factors": schemas.VISITOR_FACTORS,
    "item_factors": schemas.ITEM_FACTORS,
}


@dataclass(frozen=True)
class ShopDataset:
    """Accessors for the tables in ``folder`` and commonly used derived DataFrames."""

    spark: SparkSession
    folder: str

    def location(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def scratch(self, label: str) -> str:
        """Return a new temporary output path that lasts for the lifetime of the application."""
        return new_scratch_location(self.spark, label)

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.location(name))

    def register_views(self) -> None:
        """Register each existing table as a temporary view with the same name."""
        for name in TABLE_SCHEMAS:
            if storage.exists(self.spark, self.location(name)):
                self.table(name).createOrReplaceTempView(name)

    def events(self) -> DataFrame:
        return self.table("shop_events")

    def properties(self) -> DataFrame:
        return self.table("item_properties")

    def tree(self) -> DataFrame:
        return self.table("category_tree")

    def messages(self) -> DataFrame:
        return self.table("topic_messages")

    def saved_model(self) -> FactorModel:
        return FactorModel.from_tables(
            self.table("visitor_factors"), self.table("item_factors")
        )

    def item_vectors(self) -> DataFrame:
        return filter_valid_vectors(
            self.table("item_factors"), "itemid", DEFAULT_PARAMS.rank
        )

    def ratings(self) -> DataFrame:
        return implicit_ratings(self.events())

    def ancestors(self) -> DataFrame:
        return ancestor_map(self.tree())

    def rooted_events(self) -> DataFrame:
        return rooted_events(self.events(), self.properties(), self.tree())
