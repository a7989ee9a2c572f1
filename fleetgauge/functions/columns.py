"""Helpers for building column expressions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, passing expressions through unchanged."""
    return F.col(column) if isinstance(column, str) else column


def sortable_struct(order: Sequence[str], *value_cols: ColumnOrName) -> Column:
    """Build a struct that sorts by ``order``, so ``min`` and ``max`` select a whole record.

    Unlike the result of ``max_by``, it can be stored and re-aggregated later.
    """
    return F.struct(*order, *value_cols)
