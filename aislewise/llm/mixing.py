"""Sample a corpus to match target token shares by source, language, topic or other columns.

Token counts are aggregated per combination of values (a cell). Iterative proportional fitting, or
raking, then finds one factor per value, such that using the product of a document's factors as its
sampling probability meets all targets at once (Deming and Stephan, 1940). Sampling is without
replacement, so probabilities are capped at 1 during the fit. Totals and factors are stored as
tables, so there is no limit on the number or size of sources.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.functions.draws import SEED, hash_uniform
from aislewise.llm.common.frames import temp_column_name
from aislewise.operators.skew import skew_join
from aislewise.sources import storage
from aislewise.sources.scratch import (
    materialize,
    new_scratch_location,
    short_lived_scratch,
    create_local_df,
)

KEEP_SHARE = 0.6
# These thresholds only select the execution strategy; they do not affect the results.
COLLECTED_CELLS = 1_000_000
BROADCAST_VALUES = 1_000_000
MAX_SWEEPS, TOLERANCE = 1000, 1e-9
# Clamp the factors, which would otherwise diverge when targets conflict.
MIN_FACTOR, MAX_FACTOR = 1e-30, 1e30
NOTABLE_GAP = 0.001

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TemperedTarget:
    """Temperature sampling target that weights each value by its token count to the ``exponent``.

    This favours values with few tokens. Every distinct value, including null, gets its own target.
    """

    exponent: float = 0.7


# Unnormalised weights by value. The None key (default weight 0) covers null and unlisted values.
Target = Mapping[str | None, float] | TemperedTarget


@dataclass(frozen=True)
class Margin:
    """Fitted sampling factors for one column.

    ``values`` has ``size`` rows of ``value``, ``factor``, ``target_share`` and ``expected_share``.
    Null and unlisted values fall back to the default factor ``rest``.
    """

    column: str
    values: DataFrame
    size: int
    rest: float

    def with_factor(self, documents: DataFrame, name: str) -> DataFrame:
        """Add each document's sampling factor as column ``name``, which must not already exist."""
        join_key = temp_column_name()
        factors = self.values.select(
            F.col("value").alias(join_key), F.col("factor").alias(name)
        )
        factors = F.broadcast(factors) if self.size <= BROADCAST_VALUES else factors
        join_condition = F.col(self.column).cast("string") == F.col(join_key)
        joined = skew_join(documents, factors, join_condition, "left").drop(join_key)
        return joined.withColumn(name, F.coalesce(name, F.lit(self.rest)))


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling factors, backed by scratch tables. Unseen values are treated as null."""

    margins: Sequence[Margin]

    @classmethod
    def calibrate(
        cls,
        documents: DataFrame,
        targets: Mapping[str, Target],
        tokens: str = "n_tokens",
        keep_share: float = KEEP_SHARE,
    ) -> Mixture:
        """Fit factors to the per-column ``targets``, sampling ``keep_share`` of all ``tokens``.

        Values are compared as strings. Null or negative token counts are treated as 0, and rows are
        not deduplicated. A value with too few tokens for its target is kept in full, and the
        shortfall is redistributed to the others. If targets conflict, the first column takes
        precedence. Both cases are logged and reflected in ``expected_share``.
        """
        if not targets or not 0 < keep_share <= 1:
            raise ValueError(
                "mixing needs a target, and a share to keep above 0 and up to 1"
            )
        keys = [
            _margin_level(*pair).alias(f"value_{m}")
            for m, pair in enumerate(targets.items())
        ]
        token_sum = F.sum(F.greatest(F.col(tokens).cast("double"), F.lit(0.0))).alias(
            "tokens"
        )
        cells = materialize(documents.groupBy(*keys).agg(token_sum), "token-sums")

        weights = [
            _target_weights(cells, m, target)
            for m, target in enumerate(targets.values())
        ]
        rake_fn = (
            _rake_on_driver if cells.count() <= COLLECTED_CELLS else _rake_distributed
        )
        fits = zip(targets, rake_fn(cells, weights, keep_share), strict=True)
        return cls([_build_margin(*pair) for pair in fits])

    def draw(self, documents: DataFrame, seed: int = SEED) -> DataFrame:
        """Add each document's calibrated sampling ``probability`` and a ``selected`` flag.

        Selection uses a hash of ``doc_id`` and ``text``, so duplicate rows get the same result.
        """
        return self._drawn(documents, seed, "probability", "selected")

    def sample(self, documents: DataFrame, seed: int = SEED) -> DataFrame:
        """Return the documents selected by ``draw``, preserving the input columns."""
        prob_col = temp_column_name()
        selected_col = temp_column_name()
        flagged = self._drawn(documents, seed, prob_col, selected_col)
        return flagged.where(F.col(selected_col)).drop(prob_col, selected_col)

    def _drawn(
        self, documents: DataFrame, seed: int, prob_col: str, selected_col: str
    ) -> DataFrame:
        uniform_col = temp_column_name()
        factor_cols = [temp_column_name() for _ in self.margins]
        # Hash before joining so Spark can prune the text column if the caller does not need it.
        df = documents.withColumn(uniform_col, hash_uniform(seed, "doc_id", "text"))
        for margin, factor_col in zip(self.margins, factor_cols, strict=True):
            df = margin.with_factor(df, factor_col)
        probability = _capped_product(factor_cols)
        new_columns = {
            prob_col: probability,
            selected_col: F.col(uniform_col) < probability,
        }
        return df.withColumns(new_columns).drop(uniform_col, *factor_cols)


def rake(
    levels: Sequence[np.ndarray],
    tokens: np.ndarray,
    weights: Sequence[np.ndarray],
    share: float,
) -> tuple[list[np.ndarray], np.ndarray]:
    """Fit and return the factors for each margin, along with the expected sampled tokens per cell.

    ``levels`` holds, for each margin, every cell's index into that margin's ``weights``.
    """
    factors = [(weight > 0).astype(float) for weight in weights]

    def expected_cell_tokens() -> np.ndarray:
        product = math.prod(
            factor[idx] for factor, idx in zip(factors, levels, strict=True)
        )
        return tokens * np.minimum(product, 1)

    def sum_margin(margin: int) -> np.ndarray:
        return np.bincount(
            levels[margin], expected_cell_tokens(), len(weights[margin])
        ).astype(float)

    budget = share * tokens.sum()
    targets = [
        _allocate_budget(weight, sum_margin(m), budget)
        for m, weight in enumerate(weights)
    ]
    factors[0] *= share
    for _ in range(MAX_SWEEPS):
        prev_tokens = expected_cell_tokens()
        for margin in reversed(range(len(targets))):
            totals = sum_margin(margin)
            ratio = np.divide(
                targets[margin], totals, out=np.ones_like(totals), where=totals > 0
            )
            clamped = np.clip(factors[margin] * ratio, MIN_FACTOR, MAX_FACTOR)
            factors[margin] = np.where(weights[margin] > 0, clamped, 0)
        if np.abs(expected_cell_tokens() - prev_tokens).sum() <= TOLERANCE * budget:
            break
    return factors, expected_cell_tokens()


def _allocate_budget(
    weights: np.ndarray, capacity: np.ndarray, budget: float
) -> np.ndarray:
    """Allocate the budget by weight, redistributing any excess over a value's ``capacity``."""
    is_capped = capacity <= 0
    while True:
        quota = (budget - capacity[is_capped].sum()) * _to_shares(
            np.where(is_capped, 0, weights)
        )
        if not (quota > capacity).any():
            return np.where(is_capped, capacity, quota)
        is_capped |= quota > capacity


def _to_shares(amounts: np.ndarray) -> np.ndarray:
    return amounts / (amounts.sum() or 1.0)


def _margin_level(column: str, target: Target) -> Column:
    """Cast the column to string. With explicit target weights, map unlisted values to null."""
    as_string = F.col(column).cast("string")
    if isinstance(target, TemperedTarget):
        return as_string
    return F.when(
        as_string.isin([str(value) for value in target if value is not None]), as_string
    )


def _target_weights(cells: DataFrame, margin: int, target: Target) -> DataFrame:
    """Return the target ``weight`` for each ``value`` of a margin."""
    if isinstance(target, TemperedTarget):
        weight = F.pow(F.greatest(F.sum("tokens"), F.lit(1.0)), target.exponent).alias(
            "weight"
        )
        return cells.groupBy(F.col(f"value_{margin}").alias("value")).agg(weight)
    explicit = [
        (str(value), float(weight))
        for value, weight in target.items()
        if value is not None
    ]
    rows = [*explicit, (None, float(target.get(None, 0)))]
    return create_local_df(cells.sparkSession, rows, "value string, weight double")


def _check_weights(weights: np.ndarray) -> None:
    if not (np.isfinite(weights) & (weights >= 0)).all():
        raise ValueError("target weights must be finite and not negative")


def _build_margin(column: str, fit: DataFrame) -> Margin:
    """Materialize a fitted margin and warn if its expected shares deviate notably from the target."""
    fit = materialize(fit, "factors")
    null_factor = F.max(F.when(F.col("value").isNull(), F.col("factor")))
    size, default_factor, weight_sum, token_sum = fit.agg(
        F.count("*"), null_factor, F.sum("weight"), F.sum("kept")
    ).head()
    target = F.col("weight") / (weight_sum or 1.0)
    expected = F.col("kept") / (token_sum or 1.0)
    # Use total variation distance: across thousands of values, each deviation alone may be tiny.
    distance = fit.agg(F.sum(F.abs(target - expected)) / 2).first()[0]
    if token_sum and distance > NOTABLE_GAP:
        log.warning(
            "the target of %s is missed by %.3f of the sample", column, distance
        )
    shares = target.alias("target_share"), expected.alias("expected_share")
    return Margin(
        column, fit.select("value", "factor", *shares), size, default_factor or 0.0
    )


def _rake_on_driver(
    cells: DataFrame, weights: list[DataFrame], share: float
) -> list[DataFrame]:
    """Rake on the driver. Return ``value``, ``weight``, ``factor`` and ``kept`` tokens per margin."""
    value_cols = [f"value_{m}" for m in range(len(weights))]
    table = cells.toArrow().sort_by([(name, "ascending") for name in value_cols])
    margins = [margin.toArrow().sort_by("value") for margin in weights]
    weight_arrays = [margin["weight"].to_numpy() for margin in margins]
    _check_weights(np.concatenate(weight_arrays))
    levels = [
        pc.index_in(table[c], m["value"]).to_numpy()
        for c, m in zip(value_cols, margins)
    ]
    factors, expected_tokens = rake(
        levels, table["tokens"].to_numpy(), weight_arrays, share
    )

    def build_fit_df(
        margin: pa.Table, indices: np.ndarray, factor: np.ndarray
    ) -> DataFrame:
        totals = pa.array(
            np.bincount(indices, expected_tokens, len(margin)), pa.float64()
        )
        fit = margin.append_column("factor", pa.array(factor)).append_column(
            "kept", totals
        )
        return cells.sparkSession.createDataFrame(fit).coalesce(1)

    return list(map(build_fit_df, margins, levels, factors))


def _rake_distributed(
    cells: DataFrame, weights: list[DataFrame], share: float
) -> list[DataFrame]:
    """Rake using Spark aggregations and joins, storing targets and factors on each cell's row."""
    spark = cells.sparkSession
    margins = range(len(weights))
    weights = [materialize(margin, "weights") for margin in weights]
    for m, margin in enumerate(weights):
        _check_weights(np.array(margin.agg(F.min("weight"), F.max("weight")).first()))
        cells = _with_value_column(
            cells, m, margin, F.signum("weight").alias(f"factor_{m}")
        )
    cells, expected_tokens = materialize(cells, "cells"), _expected_tokens(margins)

    def aggregate_margin(df: DataFrame, m: int) -> DataFrame:
        aggs = F.max(f"factor_{m}").alias("factor"), F.sum(expected_tokens).alias(
            "kept"
        )
        by_value = df.groupBy(f"value_{m}").agg(*aggs)
        fit = weights[m].join(by_value, _is_same_value(m), "left").drop(f"value_{m}")
        # A target value with no matching documents keeps its initial factor.
        factor = F.coalesce("factor", F.signum("weight") * (1.0 if m else share))
        return fit.withColumns({"factor": factor, "kept": F.zeroifnull("kept")})

    budget = share * cells.agg(F.sum("tokens")).first()[0]
    for m, capacities in enumerate(
        [materialize(aggregate_margin(cells, m), "supply") for m in margins]
    ):
        cells = _with_value_column(
            cells, m, capacities, _target_tokens(capacities, budget).alias(f"goal_{m}")
        )
    cells = cells.withColumn("factor_0", F.col("factor_0") * share)

    cleanup_fns = []
    for _ in range(MAX_SWEEPS):
        location = new_scratch_location(spark, "sweep")
        cleanup_fns.append(
            storage.write_new_folder(
                spark, location, partial(_run_raking_pass, cells, margins)
            )
        )
        cells = spark.read.parquet(f"{location}/cells")
        if len(cleanup_fns) > 1:
            cleanup_fns.pop(0)()
        if (
            cells.agg(F.sum(F.abs(expected_tokens - F.col("before")))).first()[0]
            <= TOLERANCE * budget
        ):
            break
    return [aggregate_margin(cells, m) for m in margins]


def _target_tokens(capacities: DataFrame, budget: float) -> Column:
    """Allocate the budget by ``weight``, capped at ``kept``. Spark version of ``_allocate_budget``."""
    weight, capacity = F.col("weight"), F.col("kept")
    rate, prev_n_uncapped = 0.0, None
    while True:
        is_uncapped = weight * rate < capacity
        sums = F.sum(F.when(~is_uncapped, capacity)), F.sum(F.when(is_uncapped, weight))
        capped_tokens, uncapped_weight, n_uncapped = capacities.agg(
            *sums, F.count_if(is_uncapped)
        ).first()
        if not uncapped_weight or n_uncapped == prev_n_uncapped:
            return F.least(weight * rate, capacity)
        rate = max(rate, (budget - (capped_tokens or 0.0)) / uncapped_weight)
        prev_n_uncapped = n_uncapped


def _run_raking_pass(cells: DataFrame, margins: range, folder: str) -> None:
    """Scale each margin to its targets and write the cells, with prior expected tokens as ``before``."""
    cells = cells.withColumn("before", _expected_tokens(margins))
    with short_lived_scratch(cells.sparkSession):
        for m in reversed(margins):
            factor = F.max(f"factor_{m}")
            ratio = F.coalesce(
                F.try_divide(F.max(f"goal_{m}"), F.sum(_expected_tokens(margins))),
                F.lit(1.0),
            )
            clamped = F.least(
                F.greatest(factor * ratio, F.lit(MIN_FACTOR)), F.lit(MAX_FACTOR)
            )
            scaled = F.when(factor > 0, clamped).otherwise(0.0).alias("scaled")
            by_value = cells.groupBy(F.col(f"value_{m}").alias("value")).agg(scaled)
            factors, factor_col = materialize(by_value, "factors"), f"factor_{m}"
            cells = _with_value_column(
                cells.drop(factor_col), m, factors, F.col("scaled").alias(factor_col)
            )
        cells.write.parquet(f"{folder}/cells")


def _with_value_column(
    cells: DataFrame, margin: int, table: DataFrame, expr: Column
) -> DataFrame:
    """Evaluate ``expr`` on ``table`` and left-join it to the cells on the margin's ``value``."""
    lookup = table.select("value", expr)
    return skew_join(cells, lookup, _is_same_value(margin), "left").drop("value")


def _is_same_value(margin: int) -> Column:
    return F.col("value").eqNullSafe(F.col(f"value_{margin}"))


def _expected_tokens(margins: range) -> Column:
    return F.col("tokens") * _capped_product([f"factor_{m}" for m in margins])


def _capped_product(factor_cols: Sequence[str]) -> Column:
    return F.least(math.prod(map(F.col, factor_cols)), F.lit(1.0))
