"""Tests for checkpoint directories, session config, audit output and serialization of executor code."""

import logging
import subprocess
import sys
from contextlib import ExitStack
from unittest import mock

import pytest
from pyspark import cloudpickle

from herdline.jobs.reporting import reporting
from herdline.operators.components import _find_batch_roots
from herdline.operators.spatial.medians import _make_estimate_updater
from herdline.runtime import workspace
from herdline.runtime.session import (
    default_setting,
    limited_setting,
    session,
    tune_for_small_files,
)
from herdline.sources.trade_reports import _write_files


def make_session_without_checkpoint_dir(master: str, conf: dict):
    spark = mock.Mock(conf=conf)
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_local_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(make_session_without_checkpoint_dir(master, {}))


def test_uses_configured_checkpoint_dir():
    spark = make_session_without_checkpoint_dir(
        "yarn", {"spark.checkpoint.dir": "hdfs:///scratch"}
    )
    workspace.get_checkpoint_dir(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///scratch")


def test_materialized_tables_are_written_under_checkpoint_dir(spark):
    files = workspace.materialize_as_parquet(spark.range(3)).inputFiles()
    assert files and all(
        workspace.get_checkpoint_dir(spark).removeprefix("file:") in file
        for file in files
    )


def test_executor_code_unpickles_without_package_installed(tmp_path):
    pickled = cloudpickle.dumps(
        [_find_batch_roots, _make_estimate_updater(0.1, 1.0), _write_files]
    )
    script = "import pickle, sys; sys.modules['herdline'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=pickled,
        cwd=tmp_path,
        check=True,
        timeout=120,
    )


def test_small_file_tuning_respects_user_config(spark):
    key = "spark.sql.files.openCostInBytes"
    default_session = spark.newSession()
    custom_session = spark.newSession()
    custom_session.conf.set(key, "9m")
    assert [
        tune_for_small_files(s).conf.get(key) for s in (default_session, custom_session)
    ] == ["1m", "9m"]


def test_default_setting_respects_user_config_and_reverts_on_failure(spark):
    key = "spark.sql.files.maxPartitionBytes"
    observed = []
    default_session = spark.newSession()
    custom_session = spark.newSession()
    custom_session.conf.set(key, "9m")
    for test_session in (default_session, custom_session):
        with pytest.raises(OSError), default_setting(test_session, key, "1m"):
            observed.append(test_session.conf.get(key))
            raise OSError
        observed.append(test_session.conf.get(key, None))
    assert observed == ["1m", None, "9m", "9m"]


@pytest.mark.parametrize(
    ("chosen", "inside"), [(None, "1048576"), ("256MB", "1048576"), ("64k", "64k")]
)
def test_limited_setting_caps_only_larger_sizes_and_reverts_on_failure(
    spark, chosen, inside
):
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    test_session = spark.newSession()
    if chosen:
        test_session.conf.set(key, chosen)
    with pytest.raises(OSError), limited_setting(test_session, key, 2**20):
        assert test_session.conf.get(key) == inside
        raise OSError
    assert test_session.conf.get(key, None) == chosen


@pytest.mark.parametrize(
    ("step", "value"), [(default_setting, "1024"), (limited_setting, 1024)]
)
def test_setting_persists_until_last_overlapping_context_exits(spark, step, value):
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    test_session = spark.newSession()
    with ExitStack() as outer_stack:
        outer_stack.enter_context(step(test_session, key, value))
        with step(test_session, key, value):
            outer_stack.close()
            assert test_session.conf.get(key, None) == "1024"
    assert test_session.conf.get(key, None) is None


def test_existing_session_config_is_not_modified(spark):
    original_conf = spark.conf.getAll
    assert session().conf.getAll == original_conf


def test_audits_are_written_in_full_when_logging_is_suppressed(spark, tmp_path, caplog):
    with caplog.at_level(logging.ERROR, "herdline"), reporting(
        str(tmp_path), warn_of=["late"]
    ) as submit_audits:
        submit_audits({"early": spark.range(30)})
        submit_audits({"late": spark.range(3)})
    assert [
        spark.read.json(str(tmp_path / name)).count() for name in ("early", "late")
    ] == [30, 3]
    assert not caplog.records


def test_background_audit_failure_fails_job(spark, tmp_path):
    with pytest.raises(FileExistsError), reporting(str(tmp_path)) as submit_audits:
        (tmp_path / "taken").write_text("not an audit")
        submit_audits({"taken": spark.range(1)})
