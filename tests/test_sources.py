"""Tests for scratch paths and shared folder configuration."""

from dataclasses import replace
from types import SimpleNamespace

import pytest

from periodgrid.errors import MissingSettingError
from periodgrid.storage import create_scratch_path, get_shared_folder


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = create_scratch_path(spark, "job")
    second_path = create_scratch_path(spark, "job")
    assert first_path != second_path
    assert first_path.startswith(spark.conf.get("spark.checkpoint.dir"))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(MissingSettingError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)
