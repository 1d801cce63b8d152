"""File system access from Python tasks, for formats that Spark cannot read or write natively."""

from __future__ import annotations

import sys
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps Hadoop S3A config keys to PyArrow S3FileSystem options.
_S3_OPTIONS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
    "assumed.role.arn": "role_arn",
}
_FORWARDED_CONF_PATTERN = (
    r"^(dfs\.|fs\.viewfs\.mounttable\.|fs\.azure\.account\.key\."
    rf"|fs\.s3a\.(bucket\..+\.)?({'|'.join(_S3_OPTIONS)})$)"
)


@dataclass(frozen=True)
class TaskFileSystem:
    """Opens file systems in tasks using the session's Hadoop mounts, endpoints and credentials."""

    settings: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def of(cls, spark: SparkSession) -> TaskFileSystem:
        """Capture the session's Hadoop settings so they can be serialized with its tasks."""
        return cls(
            dict(
                spark._jsc.hadoopConfiguration().getValByRegex(_FORWARDED_CONF_PATTERN)
            )
        )

    def folder(self, uri: str) -> fs.FileSystem:
        """Return a file system rooted at a folder, given its URI in Hadoop's string format."""
        scheme, _, path = uri.partition(":")
        authority, _, path = (
            path[2:].partition("/") if path.startswith("//") else ("", "", path)
        )
        path = "/" + path.lstrip("/")
        if scheme == "viewfs":
            return self.folder(self._mounted(authority or "default", path))
        if scheme == "file":
            return fs.SubTreeFileSystem(path, fs.LocalFileSystem())
        if scheme in ("s3", "s3a"):
            return fs.SubTreeFileSystem(
                authority + path, fs.S3FileSystem(**self._s3(authority))
            )
        if scheme == "hdfs":
            host = f"hdfs://{authority}" if authority else "default"
            base_fs = fs.HadoopFileSystem(host, port=0, extra_conf=self.settings)
            return fs.SubTreeFileSystem(path, base_fs)
        container, _, account = authority.partition("@")
        if account_key := self.settings.get(f"fs.azure.account.key.{account}"):
            base_fs = fs.AzureFileSystem(
                account.partition(".")[0], account_key=account_key
            )
            return fs.SubTreeFileSystem(container + path, base_fs)
        base_fs, root = fs.FileSystem.from_uri(f"{scheme}://{authority}{quote(path)}")
        return fs.SubTreeFileSystem(root, base_fs)

    def open(self, uri: str) -> pa.NativeFile:
        """Open a file for random-access reading."""
        parent_uri, _, name = uri.rpartition("/")
        return self.folder(parent_uri).open_input_file(name)

    def _mounted(self, mount_table: str, path: str) -> str:
        mount_point = path
        while mount_point:
            if target := self.settings.get(
                f"fs.viewfs.mounttable.{mount_table}.link.{mount_point}"
            ):
                return target.rstrip("/") + path.removeprefix(mount_point)
            mount_point = mount_point.rpartition("/")[0]
        raise FileNotFoundError(f"The mount table {mount_table} has no link for {path}")

    def _s3(self, bucket: str) -> dict[str, str]:
        return {
            arrow_option: self.settings[prefix + hadoop_key]
            for prefix in ("fs.s3a.", f"fs.s3a.bucket.{bucket}.")
            for hadoop_key, arrow_option in _S3_OPTIONS.items()
            if self.settings.get(prefix + hadoop_key)
        }


@contextmanager
def finished_file(
    filesystem: fs.FileSystem, name: str, staging_folder: str
) -> Iterator[pa.NativeFile]:
    """Write a temporary file in `staging_folder` and rename it to `name` once it is complete.

    This ensures that a failed or duplicate task attempt never leaves a partial file at `name`.
    """
    temp_path = f"{staging_folder}/{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    if parent := name.rpartition("/")[0]:
        filesystem.create_dir(parent)
    filesystem.move(temp_path, name)
