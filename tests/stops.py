"""Fault injection helpers for verifying that restarted jobs neither lose nor duplicate data."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import TypeVar
from unittest.mock import patch

from pyspark.errors import StreamingQueryException

from tillhouse.sources import files

Result = TypeVar("Result")

CRASH_MESSAGE = "stopped by the test"


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stopping_at_every_commit() -> Iterator[None]:
    """Crash each commit twice: first with its data written but unpublished, then right after it is published."""
    original_publish = files.publish_text
    attempted_paths = set()

    def publish_and_crash(spark, location, text):
        if location in attempted_paths:
            original_publish(spark, location, text)
        attempted_paths.add(location)
        raise SimulatedCrash(CRASH_MESSAGE)

    with patch.object(files, "publish_text", publish_and_crash):
        yield


def restarted_until_done(job: Callable[[], Result], max_starts: int = 60) -> Result:
    """Restart the job after each simulated crash and return its result. The job must crash at least once."""
    for restarts in range(max_starts):
        try:
            result = job()
        except (SimulatedCrash, StreamingQueryException) as error:
            if CRASH_MESSAGE not in str(error):
                raise
        else:
            assert restarts > 0
            return result
    raise AssertionError("The job makes no progress between stops")
