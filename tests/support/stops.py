"""Fault injection for interrupting a job at a chosen function call."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest import mock

import pytest


@contextmanager
def stopped_at(owner: object, function: str, after_calls: int = 0) -> Iterator[None]:
    """Patch ``function`` to raise after ``after_calls`` calls and assert that the block fails."""
    original = getattr(owner, function)
    call_counter = count()

    def inject_failure(*args, **kwargs):
        if next(call_counter) >= after_calls:
            raise InterruptedError("stopped on purpose")
        return original(*args, **kwargs)

    with mock.patch.object(owner, function, inject_failure), pytest.raises(
        Exception, match="on purpose"
    ):
        yield
