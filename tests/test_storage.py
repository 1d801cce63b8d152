"""Tests for shared folders and for publishing to non-local Hadoop file systems."""

import pytest

from entrymill import export_entries, storage
from entrymill.storage import (
    Location,
    committed_folder,
    scratch_folder,
    get_shared_folder,
)
from entrymill.task_files import TaskFileSystem
from tests.helpers import local, make_request, values


def test_scratch_folder_is_under_checkpoint_dir_and_removed_on_error(spark, shared_dir):
    with pytest.raises(KeyError), scratch_folder(spark) as scratch:
        assert local(scratch).parent == shared_dir
        scratch.stage(spark.range(3), "numbers")
        raise KeyError
    assert not local(scratch).exists()


def test_cluster_requires_configured_shared_folder(spark, monkeypatch):
    monkeypatch.setattr(storage, "CHECKPOINT_SETTING", "spark.entrymill.neverSet")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        get_shared_folder(spark)


def test_shared_mount_is_validated_once_on_cluster(spark, shared_dir, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "local-cluster[2,1,1024]")
    storage._validate_shared_mount.cache_clear()
    assert (
        local(get_shared_folder(spark)) == local(get_shared_folder(spark)) == shared_dir
    )
    assert storage._validate_shared_mount.cache_info()[:2] == (1, 1)
    assert not list(shared_dir.glob("_scratch-*"))


def test_existing_paths_are_never_overwritten(spark, tmp_path):
    folder = Location(spark, tmp_path)
    (folder / "taken" / "note").write_text("first")
    with pytest.raises(FileExistsError):
        (folder / "taken" / "note").write_text("second")
    with pytest.raises(FileExistsError), committed_folder(
        folder / "taken"
    ) as staging_dir:
        (staging_dir / "note").write_text("third")
    assert (folder / "taken").claim() is None
    assert [path.read_text() for path in tmp_path.rglob("*") if path.is_file()] == [
        "first"
    ]


def test_bundles_are_published_through_any_hadoop_file_system(spark, entries, project):
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_conf.set(
        "fs.viewfs.mounttable.store.link./projects", project.parent.as_uri()
    )
    request = make_request({"entry_id": "M"}, "json")
    bundle = export_entries(spark, entries, request, "viewfs://store/projects")
    assert bundle.location.uri.startswith("viewfs://store/projects/lab/")
    assert values(bundle.read()) == ["M"]
    assert bundle.location.claim() is None
    with TaskFileSystem.of(spark).open(f"{bundle.location}/metadata.json") as manifest:
        assert b'"num_entries_exported": 1' in manifest.read()


def test_task_file_system_prefers_per_bucket_settings_and_hides_secrets():
    # These are dummy credentials.
    settings = {
        "fs.s3a.access.key": "general",
        "fs.s3a.secret.key": "hidden",
        "fs.s3a.bucket.lab.access.key": "particular",
    }
    assert TaskFileSystem(settings)._s3("lab") == {
        "access_key": "particular",
        "secret_key": "hidden",
    }
    assert "hidden" not in repr(TaskFileSystem(settings))
