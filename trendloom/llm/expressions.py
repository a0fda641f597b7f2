"""Helpers for processing array columns using only built-in Spark expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SCAN_CHUNK = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once rather than once per array element."""
    return F.transform(F.array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the running totals of an integer array, with an extra leading 0.

    Appending copies the array, so totals are accumulated in small chunks and then concatenated.
    """

    def scan(array: Column) -> Column:
        def append_chunk(totals: Column, start: Column) -> Column:
            chunk = F.aggregate(
                F.slice(array, start + 1, SCAN_CHUNK),
                F.array(F.element_at(totals, -1)),
                lambda acc, x: F.concat(
                    acc, F.array(combine(F.element_at(acc, -1), x))
                ),
            )
            return F.concat(totals, F.slice(chunk, 2, SCAN_CHUNK))

        starts = F.sequence(F.lit(0), F.size(array), F.lit(SCAN_CHUNK))
        return F.aggregate(starts, F.array(F.lit(0)), append_chunk)

    return let(values, scan)
