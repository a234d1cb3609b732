"""Helpers for building column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    explode_outer,
    greatest,
    inline,
    least,
    lit,
    struct,
    transform,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def make_struct(**fields: ColumnOrName) -> Column:
    """Build a struct with the given field names."""
    return struct(*(as_column(value).alias(name) for name, value in fields.items()))


def explode_records(*records: Column) -> Column:
    """Explode each input row into one row per record, with the records' fields as columns."""
    return inline(array(*records))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to the inclusive range [`low`, `high`]. Null becomes `low`."""
    return least(greatest(value, lit(low)), lit(high))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once however often `body` references it."""
    return transform(array(value), body)[0]


def optimization_barrier(value: Column) -> Column:
    """Wrap an expression so that the optimizer does not inline it into downstream filters."""
    return explode_outer(array(value))
