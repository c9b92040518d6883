"""Fault injection for failing a job at a chosen point."""

import itertools
from collections.abc import Iterator
from contextlib import contextmanager

import pytest


@contextmanager
def failing(owner: type, method: str, after_call: int) -> Iterator[None]:
    """Inject an error right after the nth call to a method, and assert that the block raises it."""
    original = getattr(owner, method)
    call_counter = itertools.count(1)

    def inject_fault(*args, **kwargs):
        result = original(*args, **kwargs)
        if next(call_counter) == after_call:
            raise OSError("made-up outage")
        return result

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="made-up outage"
    ):
        patch.setattr(owner, method, inject_fault)
        yield
