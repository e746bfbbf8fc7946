"""File and directory operations on any Hadoop-compatible file system."""

from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


class Location:
    """A file or directory on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._fs.getFileStatus(self._path).getLen()

    def children(self) -> list[str]:
        """Return the sorted names in this directory, excluding marker and checksum files."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def touch(self) -> None:
        self._fs.create(self._path).close()

    def read_text(self) -> str:
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def overwrite_text(self, text: str) -> None:
        with closing(self._fs.create(self._path)) as stream:
            stream.write(text.encode())

    def write_text(self, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_path = self._path.suffix(".draft")
        with closing(self._fs.create(temp_path)) as stream:
            stream.write(text.encode())
        if not self._fs.rename(temp_path, self._path):
            raise OSError(f"cannot create {self._path}")

    def move_to(self, target: "Location") -> None:
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot move {self._path} to {target._path}")

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self._fs.deleteOnExit(self._path)


def input_bytes(df: DataFrame, max_files: int) -> int | None:
    """Return the total input file size, or None if there are no files or over ``max_files``."""
    # Check the array length in the JVM; DataFrame.inputFiles would copy every path to Python.
    files = df._jdf.inputFiles()
    if not 0 < len(files) <= max_files:
        return None
    return sum(Location(df.sparkSession, unquote(file)).size() for file in files)


def resolve_save_mode(spark: SparkSession, output_dir: str, overwrite: bool) -> str:
    """Return the save mode, failing fast on a non-empty directory unless ``overwrite`` is set."""
    if overwrite:
        return "overwrite"
    if Location(spark, output_dir).children():
        raise FileExistsError(
            f"{output_dir} is not empty; ask for overwrite to replace its outputs"
        )
    return "errorifexists"
