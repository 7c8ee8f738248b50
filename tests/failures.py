"""Fault injection that simulates a process crash between two steps of a job."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch


class Interrupted(Exception):
    pass


@contextmanager
def interrupted_after(
    target: object, method_name: str, call_number: int = 1
) -> Iterator[None]:
    """Patch a method to run normally but raise `Interrupted` after call `call_number` completes."""
    original = getattr(target, method_name)
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        result = original(*args, **kwargs)
        if next(call_counter) == call_number:
            raise Interrupted
        return result

    with patch.object(target, method_name, wrapper):
        yield
