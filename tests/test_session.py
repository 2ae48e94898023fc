"""Tests for resolving the checkpoint directory and temporary paths."""

from unittest.mock import Mock

import pytest

from shorecount.session import CHECKPOINT_SETTING, new_temp_path, get_shared_folder


def session_without_checkpoint_dir(master):
    spark = Mock()
    spark.conf.get.return_value = spark.sparkContext.getCheckpointDir.return_value = (
        None
    )
    spark.sparkContext.master = master
    return spark


def test_temp_paths_are_unique_and_use_configured_dir(spark):
    first = new_temp_path(spark, "job")
    second = new_temp_path(spark, "job")
    assert first != second
    assert first.startswith(spark.conf.get(CHECKPOINT_SETTING))


def test_cluster_requires_shared_checkpoint_dir():
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        get_shared_folder(session_without_checkpoint_dir("yarn"))


def test_local_mode_falls_back_to_temp_dir(monkeypatch, tmp_path):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    spark = session_without_checkpoint_dir("local[2]")
    checkpoint_dir = get_shared_folder(spark)
    assert checkpoint_dir.startswith(str(tmp_path))
    spark.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)
