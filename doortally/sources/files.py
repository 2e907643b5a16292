"""Read and write small control files on the file system Spark is configured to use."""

from pyspark.sql import SparkSession


class HadoopPath:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def version(self) -> str:
        """Return a fingerprint (path, size and modification time) that changes when the file is replaced."""
        status = self._system.getFileStatus(self._path)
        return f"{status.getPath().toString()} {status.getLen()} {status.getModificationTime()}"

    def names(self) -> set[str]:
        """Return the names of the directory's entries, or an empty set if it does not exist."""
        if not self.exists():
            return set()
        return {
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        }

    def read_text(self) -> str | None:
        if not self.exists():
            return None
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._system.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def make_temporary_folder(self) -> None:
        """Create a new directory at this path and register it for deletion on application exit."""
        if self.exists():
            raise FileExistsError(self._path.toString())
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def remove_temporary_folder(self) -> None:
        """Delete the directory now if this application created it as temporary; otherwise do nothing."""
        if self._system.cancelDeleteOnExit(self._path):
            self._system.delete(self._path, True)
