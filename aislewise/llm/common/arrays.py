"""Array column expressions that scale near-linearly with array length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SCAN_BLOCK = 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return 0 followed by the running aggregate of an integer array.

    ``combine`` must be associative. Appending copies the array, so the scan runs within blocks
    and across the block totals to limit copying.
    """

    def scan(values: Column, initial: Column) -> Column:
        def append_next(acc: Column, value: Column) -> Column:
            return F.concat(acc, F.array(combine(F.element_at(acc, -1), value)))

        return F.aggregate(values, F.array(initial).cast("array<int>"), append_next)

    def scan_blocks(values: Column) -> Column:
        block_starts = F.sequence(F.lit(1), F.size(values) + 1, F.lit(SCAN_BLOCK))
        blocks = F.transform(
            block_starts, lambda start: F.slice(values, start, SCAN_BLOCK)
        )
        block_totals = F.transform(
            blocks, lambda block: F.aggregate(block, F.lit(0), combine)
        )
        initial_values = F.slice(scan(block_totals, F.lit(0)), 1, F.size(block_starts))
        scans = F.zip_with(blocks, initial_values, scan)
        return F.flatten(
            F.transform(scans, lambda block_scan: F.slice(block_scan, 1, SCAN_BLOCK))
        )

    return let(numbers, scan_blocks)


def find_matches_with_offsets(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as structs of ``found`` and ``end``.

    ``found`` is the matched text and ``end`` is its end offset in code points.
    """

    def add_offsets(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        ends = F.slice(prefix_scan(lengths, lambda a, b: a + b), 2, F.size(matches))
        pairs = F.zip_with(
            matches, ends, lambda m, e: F.struct(m.alias("found"), e.alias("end"))
        )
        return F.when(F.size(matches) > 0, pairs).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)
