"""Fault injection for simulating a job crash during table writes."""

from __future__ import annotations

from contextlib import contextmanager

import pytest

from hourbook.sources.tables import Table


@contextmanager
def crash_at(table: Table, *, committed: bool):
    """Inject and expect a crash on the next write to `table`: after the commit if `committed`, otherwise before it."""
    original_write = Table._write

    def write_and_crash(self, rows, tag):
        if self.path != table.path or committed:
            original_write(self, rows, tag)
        if self.path == table.path:
            raise RuntimeError("simulated crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(Table, "_write", write_and_crash)
        yield
