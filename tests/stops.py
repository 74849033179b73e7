"""Inject a failure at a chosen point in a job to simulate a process crash."""

from __future__ import annotations

from contextlib import contextmanager

import pytest


class InjectedFailure(Exception):
    """Raised by tests to simulate a job failure."""


@contextmanager
def stopping(owner, method: str, when: str = "before", at_call: int = 1):
    """Inject `InjectedFailure` 'before' or 'after' a method call and assert the block raises it."""
    original, calls = getattr(owner, method), []

    def inject_failure(*args, **kwargs):
        calls.append(method)
        if len(calls) != at_call:
            return original(*args, **kwargs)
        if when == "after":
            original(*args, **kwargs)
        raise InjectedFailure

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(owner, method, inject_failure)
        yield
