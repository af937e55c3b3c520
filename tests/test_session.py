"""Choice of the shared scratch folder."""

import os

import pytest

from loanlens.session import scratch_path, shared_root


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        raise AssertionError("the checkpoint setting cannot change on a running session")


class _Context:
    def __init__(self, master):
        self.dir, self.master = None, master

    def getCheckpointDir(self):
        return self.dir

    def setCheckpointDir(self, path):
        self.dir = os.path.join(path, "ctx")


class _Session:
    """Stands in for a session, so both settings can be controlled."""

    def __init__(self, values, master="local[2]"):
        self.conf = _Conf(values)
        self.sparkContext = _Context(master)


def test_named_folder_is_used_and_registered():
    s = _Session({"spark.checkpoint.dir": "/shared/ckpt/"})
    assert shared_root(s) == "/shared/ckpt"
    assert s.sparkContext.dir == "/shared/ckpt/ctx"
    assert scratch_path(s, "clean").startswith("/shared/ckpt/loanlens/clean-")


def test_unset_folder_falls_back_to_one_context_folder():
    s = _Session({})
    first = shared_root(s)
    assert first == s.sparkContext.dir and os.path.isdir(os.path.dirname(first))
    assert shared_root(s) == first
    assert scratch_path(s, "a") != scratch_path(s, "a")


def test_a_cluster_needs_a_shared_folder():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(_Session({}, master="spark://host:7077"))
    assert shared_root(_Session({"spark.checkpoint.dir": "/shared"}, master="yarn")) == "/shared"
