"""Monthly definitions of active and churned customers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callmart.functions.flags import flag
from callmart.periods import ObservationWindow


def churns_in(month: Column) -> Column:
    """Return whether the customer churns in ``month``. An ``end_date`` of 1 February counts as January churn."""
    return (F.col("end_date") > month) & (F.col("end_date") <= F.add_months(month, 1))


def active_months(customers: DataFrame, window: ObservationWindow) -> DataFrame:
    """Return one row per customer active on each ``month_start`` in the window, with a ``churned`` flag."""
    month = F.col("month_start")
    end = F.col("end_date")
    is_active = (F.col("contract_start_date") <= month) & (end.isNull() | (end > month))
    customer_months = customers.withColumn(
        "month_start", F.explode(F.lit(window.months))
    )
    return customer_months.filter(is_active).withColumn(
        "churned", flag(churns_in(month))
    )
