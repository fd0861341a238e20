"""Batch and streaming readers for the raw tables in an input folder."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callmart.sources.schemas import SCHEMAS
from callmart.sources.store import Store


class Sources:
    """Reader for an input folder holding either a ``<table>.parquet`` file or folder per table, or CSV import output.

    Any tables published in ``cleaned_folder`` take precedence over those in the input folder.
    """

    def __init__(
        self, spark: SparkSession, folder: str, cleaned_folder: str | None = None
    ) -> None:
        self.spark = spark
        self._stores = [
            Store(spark, root) for root in (cleaned_folder, folder) if root is not None
        ]
        self._opened: dict[str, DataFrame] = {}
        if cleaned_folder is not None and not self._stores[0].outputs:
            raise LookupError(f"Nothing has been published in {cleaned_folder}.")

    def path(self, table: str) -> str:
        """Return the path to the table's Parquet data."""
        published_paths = (
            store.folder(store[table]) for store in self._stores if table in store
        )
        return next(published_paths, f"{self._stores[-1].root}/{table}.parquet")

    def read(self, table: str) -> DataFrame:
        """Read the table with its declared schema. Files are listed once, so all job steps see the same snapshot."""
        if table not in self._opened:
            self._opened.setdefault(
                table, self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table))
            )
        return self._opened[table]

    def stream(self, table: str, max_files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream of its existing and newly added files."""
        reader = self.spark.readStream.schema(SCHEMAS[table])
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        # The streaming file source rejects a path to a single file, but accepts a glob that matches only that path.
        parent, _, name = self.path(table).rpartition("/")
        return reader.parquet(f"{parent}/{{{name}}}")

    def fingerprint(self, tables: Iterable[str]) -> int | None:
        """Hash the tables' file metadata to detect added, removed or rewritten files without reading any data."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        file_hash = F.xxhash64("path", "length", "modificationTime")
        return (
            reader.load([self.path(table) for table in tables])
            .agg(F.bit_xor(file_hash))
            .first()[0]
        )
