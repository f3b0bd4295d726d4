"""Basic file operations on any Hadoop-compatible file system."""

import hashlib

from pyspark.sql import SparkSession


class Location:
    """A file or directory on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, url: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(str(url))
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.url: str = self._system.makeQualified(self._path).toString()

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.url}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self._system.getFileStatus(self._path).isDirectory()

    def names(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._system.listStatus(self._path)
        ]

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._path).getLength()

    def fingerprint(self) -> str:
        """Return a fingerprint of the path, size and modification time of every file here."""
        files = self._system.listFiles(self._path, True)
        checksum = 0
        while files.hasNext():
            status = files.next()
            metadata = (
                f"{status.getPath()}:{status.getLen()}:{status.getModificationTime()}"
            )
            # Sum the hashes so the result does not depend on listing order.
            checksum += int.from_bytes(
                hashlib.sha256(metadata.encode()).digest()[:16], "big"
            )
        return f"{self.url}:{checksum:x}"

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
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, target: "Location") -> bool:
        """Move this file to ``target`` unless the target exists, and return whether it moved."""
        return not target.exists() and self._system.rename(self._path, target._path)

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._path)
