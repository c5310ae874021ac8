"""Fault injection helpers for interrupting a job at a specific point."""

import itertools
from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock


class Stopped(Exception):
    """Raised to simulate the application being killed."""


@contextmanager
def stop_at(owner: type, method: str, call: int = 1) -> Iterator[None]:
    """Patch a method to raise ``Stopped`` instead of running on invocation number ``call`` (1-based)."""
    original = getattr(owner, method)
    call_counter = itertools.count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) == call:
            raise Stopped
        return original(*args, **kwargs)

    with mock.patch.object(owner, method, wrapper):
        yield
