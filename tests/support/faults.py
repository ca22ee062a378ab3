"""Fault injection helpers that interrupt a job at a chosen step."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch


class SimulatedCrash(Exception):
    """Raised to simulate a killed process."""


@contextmanager
def stop_at(
    owner: object, name: str, call: int = 1, after: bool = False
) -> Iterator[None]:
    """Patch a callable to raise ``SimulatedCrash`` on the nth call, before or ``after`` it runs."""
    original = getattr(owner, name)
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash

    with patch.object(owner, name, wrapper):
        yield
