"""Where jobs put their tables: the session's checkpoint folder."""

import pytest

from tickwise.session import checkpoint_root, run_folder


class Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" else default


class Context:
    def __init__(self, folder):
        self.folder = folder

    def getCheckpointDir(self):
        return self.folder


class Session:
    def __init__(self, conf_value, context_folder):
        self.conf = Conf(conf_value)
        self.sparkContext = Context(context_folder)


def test_setting_wins_over_context_folder():
    assert checkpoint_root(Session("/shared/ck/", "file:/other")) == "/shared/ck"


def test_context_folder_when_setting_is_absent():
    assert checkpoint_root(Session(None, "file:/tmp/x/uuid")) == "file:/tmp/x/uuid"


def test_no_folder_is_an_error():
    with pytest.raises(RuntimeError):
        checkpoint_root(Session(None, None))


def test_run_folders_are_fresh():
    s = Session("/shared/ck", None)
    a, b = run_folder(s, "job"), run_folder(s, "job")
    assert a != b and a.startswith("/shared/ck/tickwise/job/run-")
