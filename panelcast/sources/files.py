"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from contextlib import closing

from pyspark.sql import SparkSession


class Location:
    """A file or directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, suffix: str = "") -> bool:
        """Return whether ``path + suffix`` exists."""
        return self._file_system.exists(self._path.suffix(suffix))

    def is_file(self) -> bool:
        return self._file_system.getFileStatus(self._path).isFile()

    def uri(self) -> str:
        """Return the normalized, fully qualified URI."""
        return self._file_system.makeQualified(self._path).toString()

    def size(self) -> int:
        """Return the total size of the file or directory in bytes."""
        return self._file_system.getContentSummary(self._path).getLength()

    def version(self) -> str:
        """Return a fingerprint that changes when the contents are overwritten or appended to."""
        return f"{self.size()}-{self._file_system.getFileStatus(self._path).getModificationTime()}"

    def touch(self, suffix: str = "") -> None:
        """Create an empty file at ``path + suffix``."""
        self._file_system.createNewFile(self._path.suffix(suffix))

    def set_time(self, suffix: str, mtime_ms: int) -> None:
        """Set the modification time of ``path + suffix``, if the file system supports it."""
        self._file_system.setTimes(self._path.suffix(suffix), mtime_ms, -1)

    def read_text(self, suffix: str) -> str:
        """Read the small text file at ``path + suffix``."""
        with closing(self._file_system.open(self._path.suffix(suffix))) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, suffix: str, text: str) -> None:
        """Write a small text file to ``path + suffix``."""
        with closing(self._file_system.create(self._path.suffix(suffix))) as stream:
            stream.write(text.encode())

    def rename(self, suffix: str, new_suffix: str) -> None:
        """Rename ``path + suffix`` to ``path + new_suffix``."""
        if not self._file_system.rename(
            self._path.suffix(suffix), self._path.suffix(new_suffix)
        ):
            raise OSError(f"cannot rename {self.uri()}{suffix}")

    def names(self, pattern: str) -> list[str]:
        """List the names of the files matching the glob ``path + pattern``."""
        return [
            status.getPath().getName()
            for status in self._file_system.globStatus(self._path.suffix(pattern)) or ()
        ]

    def remove(self) -> None:
        """Delete the directory recursively. Use only on uniquely named directories created by the current run."""
        self._file_system.delete(self._path, True)
