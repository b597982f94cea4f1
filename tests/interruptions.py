"""Fault injection helpers that simulate an application crash at a chosen point in a job."""

from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest


class SimulatedFailure(Exception):
    pass


@contextmanager
def stopped_at(owner, name: str, call: int = 1, after: bool = False):
    """Inject a failure into the ``call``-th call to ``owner.name`` and expect the block to raise."""
    original = getattr(owner, name)
    call_counter = count(1)

    def failing_wrapper(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise SimulatedFailure("stopped for the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="for the test"
    ):
        patch.setattr(owner, name, failing_wrapper)
        yield


def list_data_files(folder) -> set[Path]:
    """List Parquet files recursively. Spark names each file uniquely, so rewrites are detectable."""
    return set(Path(folder).rglob("*.parquet"))
