"""Column expressions composed from built-in Spark functions."""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnLike = Column | str


def to_column(value: ColumnLike) -> Column:
    """Return a Column given either a Column or a column name, as Spark's built-in functions do."""
    return col(value) if isinstance(value, str) else value
