"""Fault injection: interrupt a job after a table's data is written but before it is committed."""

from contextlib import contextmanager

import pytest

from drawhouse.sources.filesystem import HadoopPath


@contextmanager
def stopped_before_commit_of(table_name: str):
    """Make commits to `table_name` raise InterruptedError and assert that the wrapped job fails with it."""
    original_publish = HadoopPath.publish_text

    def publish_or_raise(path, text, draft):
        if f"/{table_name}/" in draft:
            raise InterruptedError("stopped by the test")
        original_publish(path, text, draft)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(HadoopPath, "publish_text", publish_or_raise)
        yield
