"""Star schema tables exposed as lazy DataFrames over an input folder."""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from callmart.periods import DEFAULT_AS_OF
from callmart.sources.tables import Sources
from callmart.warehouse import dimensions
from callmart.warehouse.pricing import price_traffic
from callmart.warehouse.records import union_feeds, merge_records


class Star:
    """Warehouse tables derived from the raw sources. Nothing is persisted, and sources are read only when needed.

    Queries should use the most upstream table that has the data they need: ``traffic`` requires no shuffle,
    ``records`` requires one, and ``fact`` adds the customer join.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_folder: str,
        as_of: date = DEFAULT_AS_OF,
        cleaned_folder: str | None = None,
    ) -> None:
        self.sources = Sources(spark, input_folder, cleaned_folder)
        self.as_of = as_of

    @cached_property
    def traffic(self) -> DataFrame:
        """The union of the three raw call feeds, classified by call type."""
        return union_feeds(self.sources.read)

    @cached_property
    def records(self) -> DataFrame:
        """The deduplicated call records."""
        return merge_records(self.traffic)

    @cached_property
    def fact(self) -> DataFrame:
        """The fact table: call records with plan, rate and total cost."""
        return price_traffic(self.traffic, self.contracts, self.call_rates)

    @cached_property
    def call_rates(self) -> DataFrame:
        """The per-minute rate for each plan and call type."""
        return self.sources.read("call_rates")

    @cached_property
    def contracts(self) -> DataFrame:
        """The current contract for each phone number, with source values unchanged."""
        return dimensions.current_contracts(self.sources.read("customers")).select(
            *dimensions.CONTRACT_COLUMNS
        )

    @cached_property
    def profiles(self) -> DataFrame:
        """The current contracts with end date, age and tenure."""
        return dimensions.with_age_and_tenure(self.contracts, self.as_of)

    @cached_property
    def customers(self) -> DataFrame:
        """The customer dimension: profiles enriched with location and county."""
        return dimensions.with_area(self.profiles, self.sources.read("phone_codes"))

    @cached_property
    def date_dim(self) -> DataFrame:
        """The date dimension."""
        return dimensions.date_dimension(self.traffic)
