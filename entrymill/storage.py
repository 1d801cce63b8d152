"""Utilities for folders and small files on any file system that Spark can write to.

Only an `OwnedFolder`, which is created by the current run, can be deleted. A plain `Location`
refers to a path the run does not own and has no delete method.
"""

from __future__ import annotations

import atexit
import os
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from entrymill.session import is_single_machine

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_CLAIM_MARKER = "_CLAIMED"


def escape_wildcards(uri: str) -> str:
    """Escape glob characters so Spark's readers treat the URI as a literal path."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", uri)


class Location:
    """A file or folder, given as a path or a Hadoop-compatible URI."""

    def __init__(self, spark: SparkSession, path: PathLike):
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self.spark = spark
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()
        self._is_mounted = self.uri.startswith("file:")

    def __str__(self) -> str:
        return self.uri

    def __repr__(self) -> str:
        return f"{type(self).__name__}({self.uri!r})"

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri}/{name}")

    @property
    def name(self) -> str:
        """The last segment of the path."""
        return self._path.getName()

    @property
    def parent(self) -> Location:
        """The parent folder."""
        return Location(self.spark, self._path.getParent().toString())

    @property
    def pattern(self) -> str:
        """The URI with glob characters escaped, for use with Spark's readers."""
        return escape_wildcards(self.uri)

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether this path is a folder."""
        return self._fs.isDirectory(self._path)

    def list_names(self) -> list[str]:
        """Return the sorted names in this folder, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def total_size(self) -> int:
        """Return the size in bytes of this file, or of all files in this folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Atomically create a small UTF-8 file."""
        if self.exists():
            raise FileExistsError(self.uri)
        temp_file = self.parent / f".{self.name}-{uuid.uuid4().hex}"
        raw_fs = self._fs.getRawFileSystem() if self._is_mounted else self._fs
        stream = raw_fs.create(temp_file._path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: Location) -> None:
        """Rename this file or folder; the target must not exist."""
        if target.exists():
            raise FileExistsError(target.uri)
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"Could not move {self} to {target}")

    def make_folder(self) -> Location:
        """Create this folder and its parents if they do not exist."""
        self._fs.mkdirs(self._path)
        return self

    def claim(self) -> OwnedFolder | None:
        """Create this folder, or return None if it exists. Only one concurrent caller succeeds."""
        if self.exists():
            return None
        try:
            if self._is_mounted:
                # Hadoop's exclusive create is not atomic on mounted file systems, but mkdir is.
                os.makedirs(self._path.toUri().getPath())
            else:
                self._fs.create((self / _CLAIM_MARKER)._path, False).close()
        except (FileExistsError, Py4JJavaError):
            if not self.exists():
                raise
            return None
        return OwnedFolder(self.spark, self)

    def create(self) -> OwnedFolder:
        """Create this folder, which must not exist."""
        if folder := self.claim():
            return folder
        raise FileExistsError(self.uri)

    def new_folder(self, prefix: str) -> OwnedFolder:
        """Create a uniquely named subfolder."""
        return (self / f"{prefix}-{uuid.uuid4().hex}").create()


PathLike = str | os.PathLike | Location


class OwnedFolder(Location):
    """A folder that the current run created and may therefore delete."""

    def discard(self) -> None:
        """Delete the folder recursively."""
        self._fs.delete(self._path, True)

    def discard_file(self, name: str) -> None:
        """Delete a file that this process wrote to the folder."""
        self._fs.delete((self / name)._path, False)

    def change_extensions(self, glob_pattern: str, old_ext: str, new_ext: str) -> None:
        """Change the extension of matching files that this process wrote under the folder."""
        path_class = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")
        for status in (
            self._fs.globStatus(path_class(f"{self.pattern}/{glob_pattern}")) or ()
        ):
            path = status.getPath()
            self._fs.rename(
                path,
                path_class(path.getParent(), path.getName().replace(old_ext, new_ext)),
            )

    def move_to(self, target: Location) -> None:
        """Rename the folder and retain ownership of it at the new path."""
        super().move_to(target)
        self._path, self.uri = target._path, target.uri

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        """Write a DataFrame to Parquet in this folder and read it back to truncate its lineage."""
        staging_path = self / name
        df.write.parquet(staging_path.uri)
        return self.spark.read.schema(df.schema).parquet(staging_path.pattern)


def get_shared_folder(spark: SparkSession) -> Location:
    """Return the folder for intermediate results, which all executors can access.

    The folder is configured by `spark.checkpoint.dir`. Only single-machine sessions may leave it
    unset, in which case a temporary folder is created and deleted when the process exits.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not is_single_machine(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="entrymill-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        folder = f"file:{temp_dir.name}"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    location = Location(spark, folder)
    if location.uri.startswith("file:") and not is_single_machine(spark):
        _validate_shared_mount(spark, location.uri)
    return location


@lru_cache(maxsize=1)
def _validate_shared_mount(spark: SparkSession, uri: str) -> None:
    """Check that a task can read a probe file. On unshared disks, staged tables are silently empty."""
    with scratch_folder(spark, inside=Location(spark, uri)) as scratch:
        (scratch / "probe").write_text("shared")
        try:
            spark.read.text((scratch / "probe").pattern).collect()
        except Py4JJavaError as error:
            raise RuntimeError(
                f"{uri} is not a folder that all executors share"
            ) from error


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder so it can be used after the job returns.

    With `spark.cleaner.referenceTracking.cleanCheckpoints` enabled, the files are deleted once the
    result is no longer referenced.
    """
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def scratch_folder(
    spark: SparkSession, inside: Location | None = None
) -> Iterator[OwnedFolder]:
    """Yield a temporary shared folder that is deleted on exit, even if the block raises.

    If `inside` is given, a hidden subfolder is created there so results can be renamed into place.
    """
    folder = (
        inside.new_folder("_scratch")
        if inside
        else get_shared_folder(spark).new_folder("scratch")
    )
    try:
        yield folder
    finally:
        folder.discard()


@contextmanager
def discarded_on_error(folder: OwnedFolder) -> Iterator[OwnedFolder]:
    """Yield the folder and delete it if the block raises."""
    try:
        yield folder
    except BaseException:
        folder.discard()
        raise


@contextmanager
def committed_folder(target: Location) -> Iterator[OwnedFolder]:
    """Yield a hidden staging folder that is atomically renamed to `target` on success."""
    with discarded_on_error(target.parent.new_folder("_draft")) as staging_folder:
        yield staging_folder
        staging_folder.move_to(target)
