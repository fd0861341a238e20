"""Clean the contract export before a build, so churned customers are not counted as active."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from callmart.sources.store import Store
from callmart.sources.tables import Sources
from callmart.warehouse.dimensions import (
    CONTRACT_COLUMNS,
    current_contracts,
    with_repaired_end_date,
)

CHECKED_CONTRACTS = "checked_contracts"


def clean_contracts(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    exclude: Sequence[tuple[str, date | None]] = (),
) -> Store:
    """Drop superseded and excluded contracts, and repair end dates.

    ``exclude`` lists (phone number, birth date) pairs. Publishes ``checked_contracts``, with each raw end date, its
    parsed value and its status; ``unreadable_end_dates``, for manual review; and ``customers``, with repairs
    applied, for use in a build's ``cleaned_folder``.
    """
    store = Store(spark, output_folder)
    raw_contracts = Sources(spark, input_folder).read("customers")
    current = current_contracts(raw_contracts, exclude).select(*CONTRACT_COLUMNS)
    checked_output = store.write(CHECKED_CONTRACTS, with_repaired_end_date(current))
    contracts = store.scan(checked_output)
    end_date = F.coalesce(F.col("end_date").cast("string"), "contract_end_date")
    derived_outputs = store.write_all(
        customers=contracts.withColumn("contract_end_date", end_date).select(
            *CONTRACT_COLUMNS
        ),
        unreadable_end_dates=contracts.filter(F.col("status") == "unreadable").select(
            *CONTRACT_COLUMNS
        ),
    )
    store.publish(checked_output, *derived_outputs)
    return store
