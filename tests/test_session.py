"""Where intermediate tables go when no shared folder is set."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from adlens.session import checkpoint_root


def _session(master, folder=None):
    """A stand-in for a session on ``master``; no cluster is started."""
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None)
    settings = {"spark.checkpoint.dir": folder, "spark.sql.warehouse.dir": "file:/warehouse"}
    return SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default=None: settings[key] or default))


def test_a_cluster_needs_a_shared_folder():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(_session("yarn"))
    assert checkpoint_root(_session("yarn", "hdfs:/scratch/")) == "hdfs:/scratch"
    assert checkpoint_root(_session("local[2]")) == "file:/warehouse/_checkpoints"
