"""Tests for scratch directory location and cleanup."""

from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest

from spinmart import filesystem, scratch
from spinmart.warehouse.jobs import load_song_files
from tests.support import assert_matches_sql, settings


def use_checkpoint_dir(spark, path):
    allow_core_confs = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    return settings(spark, {**allow_core_confs, scratch.CHECKPOINT_SETTING: path})


def test_scratch_files_are_written_under_configured_checkpoint_dir(
    spark, awkward_dir, tmp_path
):
    shared_dir = tmp_path / "shared folder"
    with use_checkpoint_dir(spark, str(shared_dir)):
        results = [
            load_song_files(spark, awkward_dir),
            scratch.materialize(spark.range(3), "ids"),
        ]
    assert_matches_sql(results[0], "loaded_songs", awkward_dir)
    paths = [
        Path(unquote(urlparse(uri).path)) for df in results for uri in df.inputFiles()
    ]
    assert paths and all(path.is_relative_to(shared_dir) for path in paths)


def test_cluster_does_not_fall_back_to_local_scratch_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with use_checkpoint_dir(spark, ""), pytest.raises(
        RuntimeError, match="every executor"
    ):
        scratch.create_folder(spark, "anything")


def test_scratch_files_are_deleted_on_context_exit(spark):
    with scratch.materialized(spark.range(3), "numbers") as numbers_df:
        path = Path(urlparse(numbers_df.inputFiles()[0]).path)
        assert path.is_relative_to(urlparse(scratch.get_shared_root(spark)).path)
        assert numbers_df.count() == 3
    assert not path.parent.exists()


def test_preexisting_directory_is_never_removed(spark, tmp_path):
    with pytest.raises(FileExistsError):
        filesystem.create_temp_dir(spark, str(tmp_path))
    with pytest.raises(ValueError, match="temporary folders"):
        filesystem.remove_temp_dir(spark, str(tmp_path))
    assert tmp_path.exists()
