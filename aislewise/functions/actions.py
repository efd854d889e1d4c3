"""Event metrics: funnel counts, conversion ratios and implicit-feedback weights."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event names as logged by the shop. Matching is case- and whitespace-sensitive.
VIEW = "view"
ADD_TO_CART = "addtocart"
TRANSACTION = "transaction"

FUNNEL_STAGES = {"views": VIEW, "add_to_cart": ADD_TO_CART, "transactions": TRANSACTION}
FUNNEL_COUNTS = ("total", *FUNNEL_STAGES)


@dataclass(frozen=True)
class EventWeights:
    """Implicit rating weights by event name, with a default for unlisted or null names."""

    by_event: Mapping[str, float]
    otherwise: float

    def column(self) -> Column:
        """Return the weight for the ``event`` column, to four decimal places.

        Decimal sums are exact, so ratings and their ties do not depend on row order.
        At this precision Spark sums them as plain 64-bit integers.
        """
        weight = _to_decimal(self.otherwise)
        for name, value in self.by_event.items():
            weight = F.when(F.col("event") == name, _to_decimal(value)).otherwise(
                weight
            )
        return weight

    def total(self) -> Column:
        """Return an aggregate that sums a group's weights into a floating-point rating."""
        return F.sum(self.column()).cast("double")


# A view is a weak signal and an add-to-cart a strong one; anything else is weighted as a purchase.
DEFAULT_WEIGHTS = EventWeights({VIEW: 0.3, ADD_TO_CART: 0.7}, otherwise=1.0)


def _to_decimal(weight: float) -> Column:
    return F.lit(weight).cast("decimal(8, 4)")


def funnel_counts() -> list[Column]:
    """Return count aggregates per funnel stage; non-funnel events count only towards ``total``."""
    stages = [
        F.count_if(F.col("event") == event).alias(name)
        for name, event in FUNNEL_STAGES.items()
    ]
    return [F.count("*").alias("total"), *stages]


def funnel_sums() -> list[Column]:
    """Return aggregates that roll up ``funnel_counts`` to a coarser grain."""
    return [F.sum(name).alias(name) for name in FUNNEL_COUNTS]


def conversion_ratios() -> dict[str, Column]:
    """Return the ratios of transactions to all events and to add-to-cart events.

    Visitors can buy without an add-to-cart event, so the second ratio may be null or exceed 1.
    """
    return {
        "transactions_to_total": F.try_divide("transactions", "total"),
        "transactions_to_add_to_cart": F.try_divide("transactions", "add_to_cart"),
    }
