"""Directory operations on any Hadoop-compatible file system."""

import uuid

from pyspark import SparkContext


class Folder:
    """A directory accessed through the Hadoop FileSystem for its URI."""

    def __init__(self, spark_context: SparkContext, uri: str):
        self.uri = str(uri).rstrip("/")
        self._hadoop_path = getattr(spark_context._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path().getFileSystem(
            spark_context._jsc.hadoopConfiguration()
        )
        self._reserved: list[str] = []

    def _path(self, name: str = ""):
        return self._hadoop_path(f"{self.uri}/{name}")

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        path = self._path(subfolder)
        if not self._files.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(path)
        )

    def read_text(self, name: str) -> str:
        """Read a small text file into a string."""
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a new text file."""
        self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Atomically create a new small file by writing to a temporary path and renaming it."""
        target_path = self._path(name)
        temp_path = self._path(f".draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self._files.mkdirs(target_path.getParent())
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            self._files.delete(temp_path, False)
            raise FileExistsError(f"{self.uri}/{name}")

    def reserve(self, prefix: str) -> str:
        """Reserve and return a unique subfolder name that starts with ``prefix``."""
        name = f"{prefix}{uuid.uuid4().hex}"
        self._reserved.append(name)
        return name

    def discard_reserved(self) -> None:
        """Delete only the subfolders reserved by this instance."""
        while self._reserved:
            self._files.delete(self._path(self._reserved.pop()), True)

    def new_temporary_subfolder(self, prefix: str) -> str:
        """Create a subfolder that is deleted on application exit, and return its URI."""
        name = self.reserve(prefix)
        self._files.mkdirs(self._path(name))
        self._files.deleteOnExit(self._path(name))
        return self._files.makeQualified(self._path(name)).toString()
