"""Vector arithmetic on fixed-length array columns.

Sums are unrolled to stay inside whole-stage code generation, because Spark's higher-order array
functions are interpreted. All arithmetic is in double precision.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _element_sql(vector: str, index: int) -> str:
    return f"double(get(`{vector}`, {index}))"


def dot(left: str, right: str, rank: int) -> Column:
    """Return the dot product, summed in index order; null if any element is missing."""
    return F.expr(
        " + ".join(
            f"{_element_sql(left, i)} * {_element_sql(right, i)}" for i in range(rank)
        )
    )


def l2_norm(vector: str, rank: int) -> Column:
    """Return the Euclidean norm."""
    return F.sqrt(dot(vector, vector, rank))


def is_valid_vector(vector: str, rank: int) -> Column:
    """Check for exactly ``rank`` elements, all finite. Spark orders NaN above infinity."""
    return (F.size(vector) == rank) & (dot(vector, vector, rank) < float("inf"))


def divide_by_scalar(vector: str, divisor: str, rank: int) -> Column:
    """Divide each element by a non-zero numeric column."""
    return F.expr(
        f"array({', '.join(f'{_element_sql(vector, i)} / `{divisor}`' for i in range(rank))})"
    )


def weighted_sum(vector: str, weight: str, rank: int) -> Column:
    """Return an aggregate that computes the weighted sum of a group's vectors."""
    sums = (f"sum({_element_sql(vector, i)} * `{weight}`)" for i in range(rank))
    return F.expr(f"array({', '.join(sums)})")
