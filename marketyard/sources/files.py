"""Basic file operations on any Hadoop-compatible file system."""

from typing import NamedTuple

from pyspark.sql import SparkSession


class StorageUsage(NamedTuple):
    """File count and total size in bytes."""

    files: int
    bytes: int


class HadoopFolder:
    """A path on a Hadoop file system. Method arguments are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        hadoop_path = self._new_path(str(path))
        self._fs = hadoop_path.getFileSystem(self._settings)
        self.path = self._fs.makeQualified(hadoop_path).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _at(self, name: str):
        return self._new_path(self / name)

    def is_file(self) -> bool:
        """Return whether the path itself is a file rather than a folder."""
        return self._fs.isFile(self._new_path(self.path))

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._at(name))

    def names_in(self, name: str) -> list[str]:
        """Return the sorted entry names of a subfolder, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._at(name))
        )

    def usage(self, name: str = "") -> StorageUsage:
        summary = self._fs.getContentSummary(self._at(name))
        return StorageUsage(summary.getFileCount(), summary.getLength())

    def modified_at(self, name: str) -> int:
        """Return the modification time in epoch milliseconds. For a folder, this is when its entries last changed."""
        return self._fs.getFileStatus(self._at(name)).getModificationTime()

    def parquet_columns(self) -> list[str] | None:
        """Read column names from the footer of this Parquet file, or of one under this folder, without a Spark job."""
        file_status = self._first_data_file(
            self._fs.getFileStatus(self._new_path(self.path))
        )
        if file_status is None:
            return None
        reader = getattr(self._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        schema = (
            reader.readFooter(self._settings, file_status).getFileMetaData().getSchema()
        )
        return [schema.getFieldName(index) for index in range(schema.getFieldCount())]

    def _first_data_file(self, status):
        if status.isFile():
            return status if status.getLen() else None
        entries = self._fs.listStatus(status.getPath())
        visible_entries = (
            entry
            for entry in entries
            if not entry.getPath().getName().startswith((".", "_"))
        )
        return next(
            (
                file_status
                for file_status in map(self._first_data_file, visible_entries)
                if file_status is not None
            ),
            None,
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a file. Raises if it already exists."""
        stream = self._fs.create(self._at(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def remove_at_exit(self) -> None:
        """Delete the folder when the application exits. Use only on a folder that this run has just created."""
        self._fs.deleteOnExit(self._new_path(self.path))

    def rename(self, name: str, new_name: str) -> bool:
        """Rename a file unless the destination exists, and return whether the rename succeeded."""
        return not self.exists(new_name) and self._fs.rename(
            self._at(name), self._at(new_name)
        )
