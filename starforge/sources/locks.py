"""One writer at a time, for loads that run in different sessions or threads.

A lock is a folder of numbered turns. A load takes its turn by creating the file with the
next number, which only one of several loads can do, and marks the turn as done at its end.
A turn that is neither done nor older than its lease keeps the others waiting. A load that
died leaves its turn open; the next load starts when the lease is over.

The storage must refuse to create a file that exists, as local disks and HDFS do.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

DONE = "-done"


class TurnLost(RuntimeError):
    """The lease ran out and another load took over."""


def _create(spark: SparkSession, path: str) -> bool:
    """Create an empty file; False if it exists."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.getUri().getScheme() == "file":
        # Hadoop's local file system looks first and creates afterwards, which is not atomic.
        fs.mkdirs(target.getParent())
        try:
            open(target.toUri().getPath(), "x").close()
            return True
        except FileExistsError:
            return False
    try:
        fs.create(target, False).close()
        return True
    except Py4JJavaError:
        if fs.exists(target):
            return False
        raise


def _turns(spark: SparkSession, folder: str) -> dict[str, float]:
    """File names of the lock with their times in seconds."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return {}
    return {s.getPath().getName(): s.getModificationTime() / 1000 for s in fs.listStatus(path)}


def _latest(names: dict[str, float]) -> int:
    return max((int(n.removesuffix(DONE)) for n in names), default=0)


@contextmanager
def one_at_a_time(
    spark: SparkSession, folder: str, *, lease_seconds: float = 3600, wait_seconds: float = 7200, poll_seconds: float = 0.5
) -> Iterator[Callable[[], None]]:
    """Hold the lock below `folder` for a block of work.

    Yields a function to call right before results become visible: it raises `TurnLost` if the
    work took longer than its lease and another load has taken over. `TimeoutError` is raised
    when no turn comes within `wait_seconds`.
    """
    give_up = time.time() + wait_seconds
    while True:
        names = _turns(spark, folder)
        last = _latest(names)
        held = last and f"{last}{DONE}" not in names and time.time() - names[str(last)] < lease_seconds
        if not held and _create(spark, f"{folder}/{last + 1}"):
            turn = last + 1
            break
        if time.time() > give_up:
            raise TimeoutError(f"turn {last} of {folder} is still open")
        time.sleep(poll_seconds)

    def check() -> None:
        if _latest(_turns(spark, folder)) != turn:
            raise TurnLost(f"turn {turn} of {folder} outlasted its lease")

    try:
        yield check
    finally:
        _create(spark, f"{folder}/{turn}{DONE}")
