"""Fault injection for simulating a job crash between two writes."""

from contextlib import contextmanager

import pytest


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stopping(table, after_write: bool = False):
    """Crash the job just before the next write to ``table``, or just after if ``after_write``."""
    original_write = table._write

    def crash_on_write(*args, **kwargs):
        if after_write:
            original_write(*args, **kwargs)
        raise SimulatedCrash("the job was stopped")

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(table, "_write", crash_on_write)
        with pytest.raises(Exception, match="the job was stopped"):
            yield
