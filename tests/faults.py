"""Fault injection for simulating job crashes at commit boundaries."""

from contextlib import contextmanager
from itertools import count
from unittest import mock

from reelbase.storage.warehouse import Warehouse


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stopping_at_commit(number: int, *, published: bool = False):
    """Crash every commit from ``number`` onwards, after its data files have been written.

    The crash occurs just before publishing, or just after if ``published`` is true.
    """
    original_publish = Warehouse._publish
    commit_counter = count(1)

    def publish_with_crash(warehouse, *args):
        should_crash = next(commit_counter) >= number
        if published or not should_crash:
            original_publish(warehouse, *args)
        if should_crash:
            raise SimulatedCrash

    with mock.patch.object(Warehouse, "_publish", publish_with_crash):
        yield
