"""A folder of named Parquet tables with atomic multi-table commits.

Overwriting a Parquet folder is not atomic and cannot span tables. Every write therefore goes to a new folder,
and a job commits by publishing a release, a small JSON manifest that lists each table's current folders:

    <root>/<table>/write_id=<id>/[<partition>=<value>/]*.parquet
    <root>/_releases/<number>.json

Readers use the highest-numbered release. An interrupted job leaves only unreferenced folders, and nothing
is ever overwritten or deleted. Only one application may write to a warehouse at a time.
"""

import json
from collections import ChainMap
from collections.abc import Collection, Iterator, Mapping, MutableMapping, Sequence
from contextlib import contextmanager
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketyard.errors import ConcurrentReleaseError, NotPublishedError
from marketyard.parallel import run_in_parallel
from marketyard.scratch import COMPRESSION_CODEC, new_scratch_path
from marketyard.sources.files import HadoopFolder, StorageUsage
from marketyard.sources.namespace import update_catalog_tables

MAX_FOLDERS = 32

_RELEASES_DIR = "_releases"
_WRITE_ID = "write_id"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Snapshot:
    """A point-in-time view of a warehouse's tables and its `marks`, the metadata in which jobs record progress."""

    def __init__(
        self,
        spark: SparkSession,
        root: HadoopFolder,
        tables: MutableMapping,
        marks: MutableMapping,
    ):
        self.spark = spark
        self.root = root
        self.marks = marks
        self._tables = tables

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    @property
    def names(self) -> list[str]:
        return sorted(self._tables)

    def folders(self, name: str) -> list[str]:
        """Return a table's data folders, oldest first and relative to the root."""
        return self._entry(name)["folders"]

    def schema(self, name: str) -> StructType:
        return StructType.fromJson(self._entry(name)["schema"])

    def read(self, name: str, folders: Sequence[str] | None = None) -> DataFrame:
        """Read the current version of a table, or some of its folders. Later releases do not affect the DataFrame."""
        schema = self.schema(name)
        reader = self.spark.read.format(self._entry(name)["format"]).schema(schema)
        paths = [
            self.root / folder
            for folder in (self.folders(name) if folders is None else folders)
        ]
        df = reader.load(paths, basePath=self.root / name)
        return df.selectExpr(*(f"`{column}`" for column in schema.names))

    def usage(self, name: str) -> StorageUsage:
        folder_usages = [self.root.usage(folder) for folder in self.folders(name)]
        return StorageUsage(
            sum(usage.files for usage in folder_usages),
            sum(usage.bytes for usage in folder_usages),
        )

    def _entry(self, name: str) -> dict:
        if name not in self:
            raise NotPublishedError(
                f"Table {name} has not been published in {self.root.path}"
            )
        return self._tables[name]


class Release(Snapshot):
    """An open transaction. Data is written immediately, but is visible only to this object until published."""

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Replace the entire contents of a table with `df`."""
        self._list(name, df, [self._write(name, df, partition_by)])

    def replace_lines(self, name: str, lines_df: DataFrame) -> None:
        """Replace a table that has one string column, stored as plain text for other systems to load."""
        self._list(
            name,
            lines_df,
            [self._write(name, lines_df, file_format="text")],
            file_format="text",
        )

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace several tables in parallel."""
        run_in_parallel(
            self.spark, tables, lambda name: self.replace(name, tables[name])
        )

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to an unpartitioned table, creating it if it does not exist.

        Once a table reaches `MAX_FOLDERS` folders, the smaller half of them is compacted with the new rows.
        """
        if name not in self:
            self.replace(name, df)
            return
        retained_folders, folders_to_compact = self.folders(name), []
        if len(retained_folders) >= MAX_FOLDERS:
            folders_to_compact = sorted(
                retained_folders, key=lambda folder: self.root.usage(folder).bytes
            )[: len(retained_folders) // 2]
            retained_folders = [
                folder
                for folder in retained_folders
                if folder not in folders_to_compact
            ]
        df = self.read(name, folders_to_compact).unionByName(df)
        self._list(name, df, [*retained_folders, self._write(name, df)])

    def append_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Append to several tables in parallel."""
        run_in_parallel(
            self.spark, tables, lambda name: self.append(name, tables[name])
        )

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        partition_column: str,
        partition_values: Collection,
    ) -> None:
        """Drop the partitions whose `partition_column` is in `partition_values`, and add `df` in their place.

        Unlike dynamic partition overwrite, this also clears a partition that has no new rows. Values must be
        dates, strings that need no path escaping, or None. Files in all other partitions are left unchanged.
        """
        dropped_suffixes = tuple(
            f"/{partition_column}={_NULL_PARTITION if value is None else value}"
            for value in partition_values
        )
        partitions = [
            partition
            for folder in self.folders(name)
            for partition in self._partitions(folder, partition_column)
        ]
        retained_partitions = [
            partition
            for partition in partitions
            if not partition.endswith(dropped_suffixes)
        ]
        self._list(
            name, df, [*retained_partitions, self._write(name, df, [partition_column])]
        )

    def _partitions(self, folder: str, partition_column: str) -> list[str]:
        if f"/{partition_column}=" in folder:
            return [folder]
        return [
            f"{folder}/{entry}"
            for entry in self.root.names_in(folder)
            if entry.startswith(f"{partition_column}=")
        ]

    def _write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> str:
        folder = f"{name}/{_WRITE_ID}=w{uuid4().hex}"
        options = {"compression": COMPRESSION_CODEC} if file_format == "parquet" else {}
        df.write.partitionBy(*partition_by).save(
            self.root / folder, file_format, **options
        )
        return folder

    def _list(
        self, name: str, df: DataFrame, folders: list[str], file_format: str = "parquet"
    ) -> None:
        self._tables[name] = {
            "format": file_format,
            "schema": df.schema.jsonValue(),
            "folders": folders,
        }


class Warehouse(Snapshot):
    """The latest release under `root`, or a new warehouse in the shared checkpoint folder if `root` is omitted."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        folder = HadoopFolder(spark, root or new_scratch_path(spark))
        manifest_files = [
            name for name in folder.names_in(_RELEASES_DIR) if name.endswith(".json")
        ]
        latest_manifest = (
            json.loads(folder.read_text(f"{_RELEASES_DIR}/{manifest_files[-1]}"))
            if manifest_files
            else {}
        )
        super().__init__(
            spark,
            folder,
            latest_manifest.get("tables", {}),
            latest_manifest.get("marks", {}),
        )
        self.release_no = latest_manifest.get("release_no", 0)
        self._publishing = Lock()

    @contextmanager
    def release(self) -> Iterator[Release]:
        """Atomically publish the tables and marks changed in the `with` block, unless it raises.

        Threads and streams that share this object may open concurrent releases, provided they write different tables.
        """
        staged_tables, marks = {}, {}
        yield Release(
            self.spark,
            self.root,
            ChainMap(staged_tables, self._tables),
            ChainMap(marks, self.marks),
        )
        with self._publishing:
            release_no, tables, marks = (
                self.release_no + 1,
                self._tables | staged_tables,
                self.marks | marks,
            )
            draft_path = f"{_RELEASES_DIR}/{uuid4().hex}.draft"
            self.root.write_text(
                draft_path,
                json.dumps(
                    {"release_no": release_no, "tables": tables, "marks": marks}
                ),
            )
            if not self.root.rename(draft_path, _get_release_path(release_no)):
                raise ConcurrentReleaseError(
                    f"Another job published release {release_no} of {self.root.path}"
                )
            self.release_no, self._tables, self.marks = release_no, tables, marks
            update_catalog_tables(self, staged_tables)

    def publish(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace one table and return it as stored."""
        with self.release() as release:
            release.replace(name, df, partition_by)
        return self.read(name)

    def publish_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace several tables in one release."""
        with self.release() as release:
            release.replace_all(tables)

    def unused_paths(self) -> list[str]:
        """Return old manifests and unreferenced folders, for a retention job to delete while no other job is running."""
        update_catalog_tables(self, self.names)
        referenced_paths = {
            "/".join(folder.split("/")[:2])
            for name in self.names
            for folder in self.folders(name)
        }
        referenced_paths.add(_get_release_path(self.release_no))
        written_paths = [
            f"{name}/{entry}"
            for name in self.root.names_in("")
            for entry in self.root.names_in(name)
            if name == _RELEASES_DIR or entry.startswith(f"{_WRITE_ID}=")
        ]
        return [
            self.root / path for path in written_paths if path not in referenced_paths
        ]


def _get_release_path(release_no: int) -> str:
    return f"{_RELEASES_DIR}/{release_no:010d}.json"
