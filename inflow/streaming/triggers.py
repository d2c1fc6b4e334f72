"""Stream cadence chosen by name."""

from __future__ import annotations

import re

from pyspark.sql.streaming import DataStreamWriter

_AVAILABLE_NOW = {"availablenow", "available_now", "available-now"}
_INTERVAL = re.compile(r"^\s*\d+(\.\d+)?\s*(milliseconds?|ms|seconds?|s|minutes?|m|hours?|h)\s*$", re.I)


def trigger_options(trigger: str) -> dict:
    """Keyword arguments of ``DataStreamWriter.trigger`` for a trigger name.

    ``availableNow`` processes everything present and stops. A processing
    interval is given as ``processingTime=<interval>`` or just ``<interval>``
    (``10 seconds``). Any other name raises ``ValueError``.
    """
    if trigger is None:
        raise ValueError("no trigger given; expected 'availableNow' or a processing interval")
    t = trigger.strip()
    if t.lower() in _AVAILABLE_NOW:
        return {"availableNow": True}
    m = re.match(r"^(?i:processingtime)\s*[=:]\s*(.+)$", t)
    interval = m.group(1) if m else t
    if _INTERVAL.match(interval):
        return {"processingTime": interval.strip()}
    raise ValueError(f"unknown trigger {trigger!r}; expected 'availableNow' or a processing interval such as '10 seconds'")


def apply_trigger(writer: DataStreamWriter, trigger: str) -> DataStreamWriter:
    """Set the cadence of ``writer`` from a trigger name."""
    return writer.trigger(**trigger_options(trigger))
