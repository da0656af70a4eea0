"""Helpers for Hadoop-compatible file systems and scratch space on shared storage."""

import tempfile
from contextlib import AbstractContextManager, closing
from dataclasses import dataclass
from functools import cache, cached_property
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


@dataclass
class Folder:
    """A path on a Hadoop-compatible file system."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding the marker and temporary files that Spark also ignores."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def create(self) -> None:
        self._files.mkdirs(self._location)

    def write_text(self, text: str) -> None:
        """Write a small text file at this path."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        with closing(self._files.create(self._location, True)) as file:
            file.write(bytearray(content))

    def read_text(self) -> str:
        with closing(self._files.open(self._location)) as file:
            return bytes(file.readAllBytes()).decode()

    def first_bytes(self, num_bytes: int) -> bytes:
        with closing(self._files.open(self._location)) as file:
            return bytes(file.readNBytes(num_bytes))

    def rename(self, target: "Folder") -> None:
        if not self._files.rename(self._location, target._location):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def merge_into(self, target: "Folder") -> None:
        """Move all files into ``target``, preserving relative paths. Retrying completes a partial move."""
        if not target.exists():
            self.rename(target)
            return
        for name in self.names():
            (self / name).merge_into(target / name)


class TempFolder(Folder):
    """A uniquely named temporary folder. Only this folder type supports deletion, because it has a single owner."""

    def __init__(self, parent: Folder, prefix: str = ""):
        super().__init__(parent.spark, f"{parent.path}/{prefix}{uuid4().hex}")

    def remove(self) -> None:
        self._files.delete(self._location, True)


def shared_folder(spark: SparkSession) -> str:
    """Return the folder accessible to all executors. It must be configured unless Spark runs in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return _local_temp_folder()


def output_folder(spark: SparkSession, path: str | None = None) -> str:
    """Return a job's output folder: ``path`` if given, otherwise a unique path under the shared folder."""
    return path or f"{shared_folder(spark)}/shopfloor-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, avoiding recomputation even after executor loss."""
    return _write_and_read_back(df, output_folder(df.sparkSession))


class Scratch(AbstractContextManager):
    """Context manager that stores intermediate tables in the shared folder and deletes them on exit."""

    def __init__(self, spark: SparkSession):
        self._root = TempFolder(Folder(spark, shared_folder(spark)), "shopfloor-")
        self._tables: dict[str, TempFolder] = {}

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as ``name``, replacing any table of that name. ``df`` may derive from that table."""
        folder = TempFolder(self._root, f"{name}-")
        materialized_df = _write_and_read_back(df, folder.path)
        self.drop(name)
        self._tables[name] = folder
        return materialized_df

    def drop(self, name: str) -> None:
        if name in self._tables:
            self._tables.pop(name).remove()

    def __exit__(self, *exc_info) -> None:
        self._root.remove()


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@cache
def _local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="shopfloor-")
