"""Directory utilities for Spark's configured file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str, file_system=None):
        self._spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = file_system or hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._location = self._files.makeQualified(hadoop_path)
        self.path: str = self._location.toString()

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self.path}/{name}", self._files)

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def is_file(self) -> bool:
        return self._files.isFile(self._location)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._location).getLength()

    def holds_no_rows(self) -> bool:
        """Return whether Spark wrote no rows here. An empty write leaves at most one schema-only Parquet file."""
        names = self.names()
        if len(names) != 1 or not names[0].endswith(".parquet"):
            return not names
        reader = getattr(
            self._spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader"
        )
        return (
            reader.readFooter(self._files.getConf(), (self / names[0])._location)
            .getBlocks()
            .isEmpty()
        )

    def skipped_files(self, in_hidden_dir: bool = False) -> Iterator[str]:
        """Recursively yield the URIs of files that Spark's readers skip because they are empty or hidden."""
        for status in self._files.listStatus(self._location):
            path = status.getPath()
            is_hidden = in_hidden_dir or path.getName().startswith(("_", "."))
            if status.isDirectory():
                yield from (self / path.getName()).skipped_files(is_hidden)
            elif is_hidden or not status.getLen():
                yield path.toUri().toString()

    def create(self) -> "Folder":
        """Create the directory and its parents if they do not exist."""
        self._files.mkdirs(self._location)
        return self

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those that Spark's readers treat as hidden."""
        if not self.exists():
            return []
        # Fetch the listing as a single string to avoid three Py4J calls per entry.
        jvm = self._spark._jvm
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._location)
        )
        listing = getattr(jvm, "org.apache.commons.lang3.ArrayUtils").toString(paths)[
            1:-1
        ]
        names = f",{listing}".split(f",{self.path.rstrip('/')}/")[1:]
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def move_to(self, target: "Folder") -> None:
        """Rename this directory to ``target``, which must not exist, and point this instance at the new path."""
        if target.exists() or not self._files.rename(self._location, target._location):
            raise OSError(f"Could not move {self.path} to {target.path}")
        self._location, self.path = target._location, target.path

    @contextmanager
    def publishing(self, name: str) -> Iterator["OwnFolder"]:
        """Yield a hidden staging directory and publish it as ``name`` only if the block succeeds.

        Publishing is a single rename, so readers never see partial output. The block may discard the
        staging directory to skip publishing.
        """
        staging_dir = OwnFolder(self)
        try:
            yield staging_dir
        except Exception:
            staging_dir.discard()
            raise
        if not staging_dir.discarded:
            staging_dir.move_to(self / name)


class OwnFolder(Folder):
    """A newly created, uniquely named directory, hidden by default. Only this ``Folder`` type supports deletion."""

    def __init__(self, parent: Folder, prefix: str = "_staging"):
        super().__init__(
            parent._spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}", parent._files
        )
        self.discarded = False
        self.create()

    def discard(self) -> None:
        """Recursively delete the directory."""
        self._files.delete(self._location, True)
        self.discarded = True
