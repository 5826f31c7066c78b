"""Folder operations on the cluster's shared file system: HDFS, an object store or a local disk."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A path on a Hadoop-compatible file system. Handles only file metadata, never row data."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        file_system, path = self.hadoop()
        if not file_system.exists(path):
            return []
        return sorted(
            entry.getPath().getName() for entry in file_system.listStatus(path)
        )

    def make(self) -> "Folder":
        """Create the folder and its parents if they do not exist."""
        file_system, path = self.hadoop()
        file_system.mkdirs(path)
        return self

    def mark(self, name: str) -> None:
        """Create an empty marker file. This is atomic because there is no content to write."""
        file_system, path = (self / name).hadoop()
        file_system.create(path, False).close()

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme, as required by the catalog."""
        file_system, path = self.hadoop()
        return file_system.makeQualified(path).toString()

    def hadoop(self):
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for this folder."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class ManagedFolder(Folder):
    """A randomly named folder that contains only this run's output. Only managed folders are ever deleted."""

    def __init__(self, parent: Folder, prefix: str):
        self.name = f"{prefix}{uuid.uuid4().hex}"
        super().__init__(parent.spark, f"{parent.path}/{self.name}")

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        file_system, path = self.hadoop()
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)


class ScratchFolder(ManagedFolder):
    """A temporary folder that is deleted when the application exits."""

    def __init__(self, parent: Folder):
        super().__init__(parent, "scratch-")
        file_system, path = self.make().hadoop()
        file_system.deleteOnExit(path)
