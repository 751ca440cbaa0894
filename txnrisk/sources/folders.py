"""Folder operations that DataFrame writers do not provide, on any file system Spark supports."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Spark's file sink records committed files in this subfolder. When it exists, readers ignore all other files.
COMMIT_LOG = "_spark_metadata"


class Folder:
    """A path accessed through the Hadoop FileSystem API.

    Only the instance that created a folder can delete it, which protects existing paths passed in as arguments.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.made_here = False

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def parent(self) -> "Folder":
        return Folder(
            self.spark,
            self._files.makeQualified(self._hadoop_path).getParent().toString(),
        )

    def exists(self) -> bool:
        return self._files.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._files.isFile(self._hadoop_path)

    def names(self) -> list[str]:
        """List the folder's entry names, excluding hidden entries as Spark's readers do."""
        entries = self._files.listStatus(self._hadoop_path) if self.exists() else []
        return sorted(
            name
            for entry in entries
            if not (name := entry.getPath().getName()).startswith(("_", "."))
        )

    def check_appendable(self) -> None:
        if (self / COMMIT_LOG).exists():
            raise ValueError(
                f"A stream writes to {self.path}; readers would not see files added beside it"
            )

    def size_in_bytes(self) -> int:
        return self._files.getContentSummary(self._hadoop_path).getLength()

    def create(self) -> "Folder":
        self._files.mkdirs(self._hadoop_path)
        return self

    def move_to(self, target: "Folder") -> None:
        if target.exists():
            raise FileExistsError(target.path)
        target.parent.create()
        if not self._files.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def write_text(self, name: str, text: str) -> None:
        stream = self._files.create((self / name)._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        stream = self._files.open((self / name)._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def child_until_exit(self) -> "Folder":
        """Create a temporary subfolder that is deleted when the application exits."""
        child = self._new_child()
        self._files.deleteOnExit(child._hadoop_path)
        return child

    @contextmanager
    def temporary_child(self) -> Iterator["Folder"]:
        """Yield a temporary subfolder that is deleted when the block exits."""
        child = self._new_child()
        try:
            yield child
        finally:
            child.remove()

    @contextmanager
    def drafted(self) -> Iterator["Folder"]:
        """Yield a hidden staging folder, and atomically rename it to this path only if the block succeeds."""
        with self.parent.temporary_child() as temp_folder:
            staging = temp_folder / "draft"
            yield staging
            staging.move_to(self)
        self.made_here = True

    def remove(self) -> None:
        if not self.made_here:
            raise PermissionError(f"{self.path} was not made by this run")
        self._files.delete(self._hadoop_path, True)

    def _new_child(self) -> "Folder":
        child = (self / f"_work/{uuid.uuid4().hex}").create()
        child.made_here = True
        return child
