"""Basic file operations on any file system accessible to Spark."""

from uuid import uuid4

from pyspark.sql import SparkSession

DATA_SUBDIR = "data"


class Folder:
    """A directory on a Hadoop-compatible file system. All names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._to_path(str(path)).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.path = self._files.makeQualified(self._to_path(str(path))).toString()
        self._made: set[str] = set()

    def exists(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def names(self, name: str) -> list[str]:
        """Return the sorted entry names of a subdirectory, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._at(name))
        )

    def extent(self) -> str:
        """Return the file count and total size, used as a fingerprint to detect new files."""
        summary = self._files.getContentSummary(self._to_path(self.path))
        return f"{summary.getFileCount()} files, {summary.getLength()} bytes"

    def is_flat(self) -> bool:
        """Return whether the path is a directory with no subdirectories."""
        return (
            self._files.getContentSummary(self._to_path(self.path)).getDirectoryCount()
            == 1
        )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise FileExistsError if it already exists."""
        target_path = self._at(name)
        temp_path = self._at(f".draft-{uuid4().hex}")
        self._files.mkdirs(target_path.getParent())
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._files.rename(temp_path, target_path):
            self._files.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name} was created by another writer")

    def new_data_folder(self) -> str:
        """Return a unique data directory name for Spark to write to."""
        name = f"{DATA_SUBDIR}/{uuid4().hex}"
        self._made.add(name)
        return name

    def remove_if_own(self, name: str) -> None:
        """Delete `name` only if it is, or is inside, a directory allocated by this instance's `new_data_folder`."""
        if get_data_folder(name) in self._made:
            self._files.delete(self._at(name), True)

    def _at(self, name: str):
        return self._to_path(f"{self.path}/{name}")


def get_data_folder(name: str) -> str:
    """Return the data directory prefix of `name`, as allocated by `new_data_folder`."""
    return "/".join(name.split("/")[:2])
