import pytest

from inflow.streaming.triggers import trigger_options


def test_names():
    assert trigger_options("availableNow") == {"availableNow": True}
    assert trigger_options("available-now") == {"availableNow": True}
    assert trigger_options("10 seconds") == {"processingTime": "10 seconds"}
    assert trigger_options("processingTime=1 minute") == {"processingTime": "1 minute"}


@pytest.mark.parametrize("name", ["once", "continuous", "", "soon", None])
def test_unknown_raises(name):
    with pytest.raises(ValueError):
        trigger_options(name)
