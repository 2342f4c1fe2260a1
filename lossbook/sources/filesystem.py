"""Basic file operations for any Hadoop-compatible file system."""

from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


class SharedPath:
    """A file or directory path, resolved through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        path = spark._jvm.org.apache.hadoop.fs.Path(location)
        self._fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "SharedPath":
        return self._at(self._spark._jvm.org.apache.hadoop.fs.Path(f"{self}/{name}"))

    def _at(self, path: JavaObject) -> "SharedPath":
        """Wrap a Hadoop path, reusing this file system handle to avoid another lookup."""
        other = SharedPath.__new__(SharedPath)
        other._spark, other._fs, other._path = self._spark, self._fs, path
        return other

    @property
    def name(self) -> str:
        """The last component of the path."""
        return self._path.getName()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._fs.exists(self._path)

    def children(self) -> list["SharedPath"]:
        """Return the directory's entries sorted by name, or an empty list if it does not exist."""
        if not self.exists():
            return []
        names = sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )
        return [self / name for name in names]

    def changed_at(self) -> int:
        """Return the modification time in milliseconds since the Unix epoch."""
        return self._fs.getFileStatus(self._path).getModificationTime()

    def listing(self) -> DataFrame:
        """List each entry's ``path``, including hidden and empty ones, entirely within the JVM."""
        jvm = self._spark._jvm
        paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._fs.listStatus(self._path)
        )
        # Py4J requires an array's type to match the parameter type exactly.
        objects = self._spark.sparkContext._gateway.new_array(jvm.Object, len(paths))
        jvm.System.arraycopy(paths, 0, objects, 0, len(paths))
        path_strings = jvm.org.apache.commons.lang3.ArrayUtils.toStringArray(objects)
        jvm.System.arraycopy(path_strings, 0, objects, 0, len(paths))
        dataset = self._spark._jsparkSession.createDataset(
            jvm.java.util.Arrays.asList(objects),
            jvm.org.apache.spark.sql.Encoders.STRING(),
        )
        return DataFrame(dataset.toDF(), self._spark).toDF("path")

    def move_to(self, target: "SharedPath") -> None:
        """Move this file or directory to ``target``, which must not already exist."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"Could not move {self} to {target}")

    def touch(self) -> None:
        """Create an empty marker file."""
        self.write_text("")

    def write_text(self, text: str) -> None:
        """Write ``text`` to a small file."""
        with closing(self._fs.create(self._path)) as stream:
            stream.write(text.encode())

    def read_text(self) -> str:
        """Read a small file into a string."""
        with closing(self._fs.open(self._path)) as stream:
            return stream.readAllBytes().decode()


class OwnedFolder(SharedPath):
    """A directory created by this run, and therefore the only kind of path it may delete."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        if self.exists():
            raise FileExistsError(f"{self} exists already")
        self._fs.mkdirs(self._path)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._fs.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        self._fs.deleteOnExit(self._path)
