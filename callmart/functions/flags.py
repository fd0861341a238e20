"""Convert boolean conditions to the 0/1 flags used in the case tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def any_flag(condition: Column) -> Column:
    """Aggregate function: return 1 if the condition is true for any row in the group, otherwise 0."""
    return F.max(flag(condition))
