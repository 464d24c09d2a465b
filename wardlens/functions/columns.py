"""Helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def as_column(column: ColumnLike) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return F.col(column) if isinstance(column, str) else column


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression in a generator so that it is evaluated exactly once per row.

    The optimiser would otherwise inline an expensive expression into every filter and join key
    that reads one of its fields.
    """
    return F.explode(F.array(expr))
