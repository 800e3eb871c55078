"""Versioned outputs that are replaced atomically, without deleting data.

Each version is written to its own subfolder and committed by a sequentially numbered pointer file.
Readers use the highest number, found by binary search to avoid listing an ever-growing folder. An
interrupted job therefore leaves the previous version current, and a mistyped output path cannot
destroy data. Only one writer per folder is supported at a time.
"""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from pitchframe.sources import files


class Version(NamedTuple):
    """A committed version of an output."""

    number: int
    path: str


def _pointer_path(folder: str, number: int) -> str:
    return f"{folder}/_versions/{number}"


def get_next_version_number(spark: SparkSession, folder: str) -> int:
    """Return the next version number, starting at 0."""

    def is_unused(number: int) -> bool:
        return not files.exists(spark, _pointer_path(folder, number))

    upper_bound = 0
    while not is_unused(upper_bound):
        upper_bound = 2 * upper_bound + 1
    return bisect_left(
        range(upper_bound), True, lo=(upper_bound + 1) // 2, key=is_unused
    )


def get_version(spark: SparkSession, folder: str, number: int) -> Version:
    """Look up an existing version by number."""
    return Version(
        number,
        f"{folder}/{files.read_bytes(spark, _pointer_path(folder, number)).decode()}",
    )


def iter_versions_desc(spark: SparkSession, folder: str) -> Iterator[Version]:
    """Yield the committed versions in ``folder``, newest first."""
    for number in reversed(range(get_next_version_number(spark, folder))):
        yield get_version(spark, folder, number)


def get_current_version(spark: SparkSession, folder: str) -> Version | None:
    """Return the latest committed version, or ``None`` if there is none."""
    return next(iter_versions_desc(spark, folder), None)


def get_current_path(spark: SparkSession, folder: str) -> str:
    """Return the data path of the latest committed version."""
    version = get_current_version(spark, folder)
    if version is None:
        raise FileNotFoundError(f"nothing has been completely written to {folder}")
    return version.path


@contextmanager
def new_version(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the path for a new version, and commit it if the ``with`` block succeeds."""
    number = get_next_version_number(spark, folder)
    name = f"v{number:010d}-{uuid.uuid4().hex[:8]}"
    yield f"{folder}/{name}"
    temp_pointer = f"{_pointer_path(folder, number)}.{name}"
    files.write_bytes(spark, temp_pointer, name.encode())
    files.move(spark, temp_pointer, _pointer_path(folder, number))
