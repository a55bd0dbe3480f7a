"""Read and write small files on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory of small text files. Names that start with a dot are hidden."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(path)
        self._files = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._files.makeQualified(hadoop_path)

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the file system scheme."""
        return self._path.toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def has(self, name: str) -> bool:
        """Return whether ``name`` exists, without listing the directory."""
        return self._files.exists(self._path_class(self._path, name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._path)
        )
        # Fetch all paths as one "{path,path}" string, since a JVM call per entry is slow for a long version history.
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        names = (
            f",{listing[1:-1]}".split(f",{paths[0].getParent().toString()}/")[1:]
            if paths
            else []
        )
        return sorted(name for name in names if not name.startswith("."))

    def read(self, name: str) -> str:
        """Return the contents of a text file."""
        stream = self._files.open(self._path_class(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write(self, name: str, content: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_path = self._path_class(self._path, f".{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(content.encode()))
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._path_class(self._path, name)):
            raise OSError(f"Could not create {name} in {self._path.toString()}")
