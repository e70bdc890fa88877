"""Fault injection: fail a job at a chosen write to simulate a cluster crash."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from aerotally.sources.store import Transaction


@contextmanager
def stopped_after_writing(table: str, times: int = 1) -> Iterator[None]:
    """Inject a failure after ``times`` writes to ``table``, and assert that the block raises it."""
    original_write = Transaction._write
    write_counter = count(1)

    def write_and_fail(txn: Transaction, name: str, *args: object) -> str:
        folder = original_write(txn, name, *args)
        if name == table and next(write_counter) == times:
            raise RuntimeError("stopped on purpose")
        return folder

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(Transaction, "_write", write_and_fail)
        yield
