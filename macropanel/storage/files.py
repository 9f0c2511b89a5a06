"""Lightweight metadata operations on any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class Location:
    """A file or folder at any path Spark accepts (``hdfs://``, ``s3a://``, a plain path, ...)."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def children(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write ``text`` to a new file. Fails if the file already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def move_to(self, target: "Location") -> None:
        """Move the file or folder to ``target``, which must not exist, creating parent folders as needed."""
        self._system.mkdirs(target._path.getParent())
        if not self.rename_to(target):
            raise OSError(f"could not move {self._path} to {target._path}")

    def rename_to(self, target: "Location") -> bool:
        """Rename the file unless ``target`` already exists, and return whether the rename succeeded."""
        return not target.exists() and self._system.rename(self._path, target._path)


class TemporaryFolder(Location):
    """A folder that is created on construction and deleted by ``remove`` or on application exit."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self.make_folder()
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)
