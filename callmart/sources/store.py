"""A versioned output store that publishes Parquet tables and models atomically.

Overwriting a table in place corrupts it if the job fails midway. Instead, every write goes to a new folder,
and a job commits by creating a small manifest that lists the active folders::

    <root>/_manifests/0000000002.json
    <root>/call_fact/_versions/write=3f9c.../call_month=2021-01-01/part-...parquet
    <root>/customers/_versions/write=b07e.../part-...parquet

Readers use the latest manifest. Parquet readers skip names that start with an underscore, so reading a table's
folder directly finds no data instead of mixing all versions. Nothing is ever deleted, which gives readers
snapshot isolation. A store supports one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callmart.operators.frames import small_frame
from callmart.operators.versions import CHANGED_IN, IS_PRESENT, apply_changes, upsert
from callmart.session import map_concurrently, scratch_folder
from callmart.sources import files

# Spark's partition folder name for null values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Incremental jobs compact a partition once it spans more than this many folders.
MAX_FOLDERS = 16
# IDs and phone numbers take about a third less space than with Snappy.
COMPRESSION = "zstd"
_UNPARTITIONED = ""
_VERSIONS = "_versions"

PartitionFolders = dict[str, list[str]]


@dataclass(frozen=True)
class Output:
    """Manifest entry for a table or model, listing its folders by partition value relative to the store root.

    The change logs in ``changes`` are merged on read, upserting or deleting rows by ``key``.
    """

    name: str
    folders: PartitionFolders
    columns: dict[str, str] | None = None
    partition_by: str | None = None
    key: list[str] | None = None
    changes: PartitionFolders = field(default_factory=dict)

    @property
    def is_table(self) -> bool:
        """Whether this output is a table rather than an artifact such as a model."""
        return self.columns is not None

    @property
    def all_folders(self) -> PartitionFolders:
        """The data and change log folders, grouped by partition."""
        return _merge_partition_folders(self.folders, self.changes)

    def plus(self, other: Output) -> Output:
        """Return a copy with the data and change log folders of ``other`` appended."""
        if other.columns != self.columns:
            raise ValueError(
                f"Rows with {other.columns} do not fit table {self.name}, which has {self.columns}."
            )
        folders = _merge_partition_folders(self.folders, other.folders)
        changes = _merge_partition_folders(self.changes, other.changes)
        return replace(
            self, folders=folders, changes=changes, key=other.key or self.key
        )

    def only(self, partitions: Collection[str]) -> Output:
        """Return a copy containing only the given partitions."""
        folders, changes = (
            {p: folder_map[p] for p in folder_map if p in partitions}
            for folder_map in (self.folders, self.changes)
        )
        return replace(self, folders=folders, changes=changes)

    def without(self, partitions: Collection[str]) -> Output:
        """Return a copy excluding the given partitions."""
        return self.only(self.all_folders.keys() - set(partitions))


class Store:
    """A snapshot of an output folder, taken when opened and updated only when this instance publishes."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        manifests = [
            name
            for name in files.list_names(spark, f"{self.root}/_manifests")
            if name.endswith(".json")
        ]
        latest_manifest = (
            files.read_json(spark, f"{self.root}/_manifests/{manifests[-1]}")
            if manifests
            else {}
        )
        self.version: int = latest_manifest.get("version", 0)
        self.outputs = {
            entry["name"]: Output(**entry)
            for entry in latest_manifest.get("outputs", [])
        }
        self.notes: dict[str, Any] = latest_manifest.get("notes", {})

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> Store:
        """Create a store in the cluster's shared scratch space, for runs that do not specify an output folder."""
        return cls(spark, scratch_folder(spark, label))

    def __contains__(self, name: str) -> bool:
        return name in self.outputs

    def __getitem__(self, name: str) -> Output:
        if name not in self.outputs:
            raise LookupError(
                f"Nothing named {name} has been published in {self.root}."
            )
        return self.outputs[name]

    def read(self, name: str) -> DataFrame:
        """Read a published table."""
        return self.scan(self[name])

    def scan(self, table: Output) -> DataFrame:
        """Read a staged or published table, with support for partition pruning."""
        if not table.changes:
            return self._scan_folders(table.name, table.folders, table.columns)
        base_df = self._scan_folders(
            table.name, table.only(table.changes).folders, table.columns
        )
        change_log = self._scan_folders(
            table.name,
            table.changes,
            table.columns | {CHANGED_IN: "int", IS_PRESENT: "boolean"},
        )
        return apply_changes(base_df, change_log, table.key).union(
            self.scan(table.without(table.changes))
        )

    def folder(self, output: Output) -> str:
        """Return the folder of a model, or of an unpartitioned table created by a single write."""
        (folder,) = self._paths(output.all_folders)
        return folder

    def register_views(self) -> None:
        """Register each published table as a temporary view of the same name."""
        for output in self.outputs.values():
            if output.is_table:
                self.scan(output).createOrReplaceTempView(output.name)

    def write(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> Output:
        """Stage a table, invisible to readers until published. Partition values must be dates or numbers."""
        folder = self._new_folder(name)
        df.write.parquet(
            f"{self.root}/{folder}", partitionBy=partition_by, compression=COMPRESSION
        )
        columns = dict(df.dtypes)
        if partition_by is None:
            return Output(name, {_UNPARTITIONED: [folder]}, columns)
        prefix = f"{partition_by}="
        partition_dirs = [
            entry
            for entry in files.list_names(self.spark, f"{self.root}/{folder}")
            if entry.startswith(prefix)
        ]
        return Output(
            name,
            {
                entry.removeprefix(prefix): [f"{folder}/{entry}"]
                for entry in partition_dirs
            },
            columns,
            partition_by,
        )

    def write_all(self, **tables: DataFrame) -> list[Output]:
        """Stage multiple tables concurrently."""
        return map_concurrently(
            self.spark, lambda name: self.write(name, tables[name]), tables
        )

    def write_with(self, name: str, save_fn: Callable[[str], None]) -> Output:
        """Stage an artifact, such as a model, by calling ``save_fn`` with a new folder path."""
        folder = self._new_folder(name)
        save_fn(f"{self.root}/{folder}")
        return Output(name, {_UNPARTITIONED: [folder]})

    def write_changes(
        self,
        name: str,
        df: DataFrame,
        key_columns: Sequence[str],
        partition_by: str | None = None,
        removed: DataFrame | None = None,
    ) -> Output:
        """Stage a change log that deletes the ``removed`` rows and then upserts ``df`` on ``key_columns``.

        Pass the result to :meth:`extended`. A row that moves to another partition must be removed from its old one.
        """
        if name not in self:
            return self.write(name, df, partition_by)
        change_log = df.withColumn(IS_PRESENT, F.lit(True))
        if removed is not None:
            change_log = change_log.unionByName(
                removed.withColumn(IS_PRESENT, F.lit(False))
            )
        staged = self.write(
            name,
            change_log.withColumn(CHANGED_IN, F.lit(self.version + 1)),
            partition_by,
        )
        full_key = [
            column
            for column in df.columns
            if column in key_columns or column == partition_by
        ]
        return Output(name, {}, dict(df.dtypes), partition_by, full_key, staged.folders)

    def extended(self, staged: Output, replacing: Collection[str] = ()) -> Output:
        """Combine ``staged`` with the published table, if any, dropping the published partitions in ``replacing``."""
        return (
            self[staged.name].without(replacing).plus(staged)
            if staged.name in self
            else staged
        )

    def upserted(self, name: str, df: DataFrame, key_columns: Sequence[str]) -> Output:
        """Stage a full rewrite of the table with ``df`` upserted on ``key_columns``."""
        return self.write(
            name, upsert(self.read(name), df, key_columns) if name in self else df
        )

    def publish(
        self, *outputs: Output, withdraw: Collection[str] = (), **notes: Any
    ) -> None:
        """Atomically add or replace the given outputs and notes, and unpublish the outputs named in ``withdraw``.

        Raises ``FileExistsError`` if another writer has published since this instance's snapshot.
        """
        version = self.version + 1
        retained_outputs = [
            output for output in self.outputs.values() if output.name not in withdraw
        ]
        all_outputs = {output.name: output for output in (*retained_outputs, *outputs)}
        all_notes = self.notes | notes
        manifest = {
            "version": version,
            "notes": all_notes,
            "outputs": [asdict(o) for o in all_outputs.values()],
        }
        files.create_json(self.spark, self._manifest(version), manifest)
        self.version, self.outputs, self.notes = version, all_outputs, all_notes

    def save(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write and publish a table, then read it back."""
        self.publish(self.write(name, df, partition_by))
        return self.read(name)

    def save_all(self, **tables: DataFrame) -> None:
        """Write multiple tables concurrently and publish them atomically."""
        self.publish(*self.write_all(**tables))

    def compact(self, name: str, max_folders: int = 1) -> None:
        """Compact each partition that spans more than ``max_folders`` folders into one, applying its change log."""
        table = self[name]
        fragmented_partitions = [
            partition
            for partition, folders in table.all_folders.items()
            if len(folders) > max_folders
        ]
        if fragmented_partitions:
            compacted = self.write(
                name, self.scan(table.only(fragmented_partitions)), table.partition_by
            )
            self.publish(self.extended(compacted, replacing=fragmented_partitions))

    def superseded_folders(self) -> list[str]:
        """Return folders referenced only by earlier versions. They are safe to delete once their readers finish."""
        previous_folders = {
            folder
            for version in range(1, self.version)
            for entry in files.read_json(self.spark, self._manifest(version))["outputs"]
            for folder in self._paths(Output(**entry).all_folders)
        }
        return sorted(
            previous_folders.difference(
                *(self._paths(output.all_folders) for output in self.outputs.values())
            )
        )

    def _manifest(self, version: int) -> str:
        return f"{self.root}/_manifests/{version:010d}.json"

    def _paths(self, folders: PartitionFolders) -> list[str]:
        return [
            f"{self.root}/{folder}"
            for relative_paths in folders.values()
            for folder in relative_paths
        ]

    def _scan_folders(
        self, name: str, folders: PartitionFolders, columns: dict[str, str]
    ) -> DataFrame:
        schema = ", ".join(f"`{column}` {dtype}" for column, dtype in columns.items())
        if not folders:
            return small_frame(self.spark, [], schema)
        reader = self.spark.read.schema(f"{schema}, write string").option(
            "basePath", f"{self.root}/{name}/{_VERSIONS}"
        )
        return reader.parquet(*self._paths(folders)).select(*columns)

    @staticmethod
    def _new_folder(name: str) -> str:
        return f"{name}/{_VERSIONS}/write={uuid.uuid4().hex}"


def get_partition_names(df: DataFrame, partition_column: Column) -> list[str]:
    """Return the sorted, distinct partition values in ``df``, formatted as store partition names."""
    names_df = (
        df.select(partition_column.alias("value"))
        .distinct()
        .select(F.col("value").cast("string"))
    )
    return sorted(row.value or NULL_PARTITION for row in names_df.collect())


def is_in_partitions(partition_column: Column, names: Collection[str]) -> Column:
    """Return a predicate matching rows in the given date partitions, as named by :func:`get_partition_names`."""
    is_listed = partition_column.isin(
        [F.lit(name).cast("date") for name in names if name != NULL_PARTITION]
    )
    return (
        is_listed | partition_column.isNull() if NULL_PARTITION in names else is_listed
    )


def _merge_partition_folders(
    left: PartitionFolders, right: PartitionFolders
) -> PartitionFolders:
    return {
        partition: left.get(partition, []) + right.get(partition, [])
        for partition in sorted(left | right)
    }
