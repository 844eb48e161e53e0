import pytest

from ledgerlens.session import run_concurrently
from ledgerlens.sources.outputs import Outputs
from ledgerlens.sources.storage import (
    TempWorkspace,
    glob_paths,
    materialize,
    new_scratch_path,
)


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path, monkeypatch):
    original_get = spark.conf.get
    overrides = {"spark.checkpoint.dir": str(tmp_path)}
    monkeypatch.setattr(
        spark.conf,
        "get",
        lambda key, *default: overrides.get(key) or original_get(key, *default),
    )
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(str(tmp_path) in file for file in files)


def test_cluster_without_checkpoint_dir_raises(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(spark)


def test_unknown_report_format_fails_fast(spark, tmp_path):
    with pytest.raises(ValueError, match="xlsx"):
        Outputs(spark, str(tmp_path), "xlsx")


def test_concurrent_actions_inherit_job_tags_for_cancellation(spark):
    sc = spark.sparkContext
    sc.addJobTag("close")
    try:
        assert run_concurrently(spark, lambda: set(sc.getJobTags()), lambda: 2) == [
            {"close"},
            2,
        ]
    finally:
        sc.removeJobTag("close")


def test_workspace_removes_only_its_own_tables_even_after_an_error(spark):
    with pytest.raises(OSError, match="stopped"), TempWorkspace(spark) as workspace:
        workspace_df = workspace.store(spark.range(3))
        external_df, (workspace_file, *_) = (
            materialize(workspace_df),
            workspace_df.inputFiles(),
        )
        raise OSError("stopped")
    assert external_df.count() == 3 and not glob_paths(spark, workspace_file)


def test_fixed_setting_keeps_first_persisted_value(spark, tmp_path):
    assert [
        Outputs(spark, str(tmp_path)).fixed_setting("buckets", value)
        for value in (4, 9)
    ] == [4, 4]
