import os

import pytest
from inflow.sinks.paths import relative_to


def put(path, text=""):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)


def test_relative_to():
    assert relative_to("file:/tmp/x", "file:///tmp/x/a/b.csv") == "a/b.csv"
    with pytest.raises(ValueError):
        relative_to("/tmp/x", "/tmp/y/a.csv")
