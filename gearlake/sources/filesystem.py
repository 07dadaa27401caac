"""Basic file operations on any Spark-accessible storage, using the Hadoop FileSystem API."""

from pyspark.sql import SparkSession


class Location:
    """A file or folder path that may not exist yet. ``location / "name"`` returns a child path."""

    def __init__(self, spark: SparkSession, path: str):
        unqualified = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._spark = spark
        self._files = unqualified.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(unqualified)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path exists and is a file."""
        return self.exists() and self._files.getFileStatus(self._path).isFile()

    def entry_count(self) -> int:
        """Return the number of entries in the folder, or 0 if it does not exist."""
        return len(self._files.listStatus(self._path)) if self.exists() else 0

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small UTF-8 file, failing if it already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def rename(self, target: "Location") -> bool:
        """Rename the file to ``target`` unless that path exists; return whether it succeeded."""
        self._files.mkdirs(target._path.getParent())
        return not target.exists() and self._files.rename(self._path, target._path)

    def make_temporary_folder(self) -> None:
        """Create the folder and mark it for deletion on application exit; fail if it exists."""
        if self.exists():
            raise FileExistsError(self.uri)
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def remove_temporary_folder(self) -> None:
        """Delete the folder immediately, but only if this application created it as temporary."""
        if self._files.cancelDeleteOnExit(self._path):
            self._files.delete(self._path, True)
