"""Where jobs keep working data: the session's shared checkpoint folder."""

from __future__ import annotations

import pytest

from innsight.session import checkpoint_root, new_work_dir, table_path


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master):
        self.master = master
        self.dir = None

    def getCheckpointDir(self):
        return self.dir

    def setCheckpointDir(self, path):
        self.dir = f"file:{path}/run"


class _Session:
    """Stands in for a session: only the settings the helpers read."""

    def __init__(self, master, values):
        self.conf = _Conf(values)
        self.sparkContext = _Context(master)


def test_named_folder_is_used():
    s = _Session("yarn", {"spark.checkpoint.dir": "hdfs://nn/shared/ckpt/"})
    assert checkpoint_root(s) == "hdfs://nn/shared/ckpt"
    assert new_work_dir(s, "job").startswith("hdfs://nn/shared/ckpt/innsight/job-")


def test_cluster_without_shared_folder_refuses():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(_Session("yarn", {}))


def test_local_master_falls_back_to_a_temporary_folder():
    s = _Session("local[4]", {})
    root = checkpoint_root(s)
    assert root.startswith("file:") and s.sparkContext.getCheckpointDir() == root


def test_each_work_dir_is_new():
    s = _Session("yarn", {"spark.checkpoint.dir": "/shared"})
    assert new_work_dir(s, "a") != new_work_dir(s, "a")
    assert table_path("/data/", "bookings") == "/data/bookings.parquet"
