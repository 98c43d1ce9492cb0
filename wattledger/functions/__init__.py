"""Column expressions for text, dates and exact decimal arithmetic, using only built-in Spark functions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit

ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def is_true(condition: ColumnLike) -> Column:
    """Coalesce a nullable boolean condition to false."""
    return coalesce(condition, lit(False))


def all_not_null(column_names: Iterable[str]) -> Column:
    """Return whether all the named columns are non-null."""
    return expr(
        " AND ".join(f"`{name}` IS NOT NULL" for name in column_names) or "true"
    )


def alias_columns(**columns: ColumnLike) -> list[Column]:
    """Alias each column to its keyword argument name, for use in ``select`` and ``agg``."""
    return [as_column(value).alias(name) for name, value in columns.items()]
