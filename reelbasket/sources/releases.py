"""Atomic, versioned publishing of job output.

Each run writes a new numbered release under the job's output directory and commits it as its last
step. Readers use the latest complete release, so a rerun supersedes earlier output, a failed run is
never visible, and a job can read the directory it publishes to. Nothing is overwritten or deleted.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from reelbasket.runtime.reporting import report
from reelbasket.sources import files
from reelbasket.sources.journal import Journal

_REPORT_FILE = "_report.json"
_COMPLETE_MARKER = "_COMPLETE"


@dataclass(frozen=True)
class Release:
    """The output directory and report of a single run."""

    folder: str
    report: dict[str, Any]

    def path(self, *parts: str) -> str:
        return "/".join((self.folder, *parts))

    def quarantine_path(self, name: str) -> str:
        return self.path("quarantine", name)


@contextmanager
def new_release(spark: SparkSession, output_dir: str, job: str) -> Iterator[Release]:
    """Yield a new release to write to, and publish it with its report if the block succeeds."""
    journal = _journal(spark, output_dir)
    name = f"release-{len(journal) + 1:06d}-{uuid.uuid4().hex[:8]}"
    release = Release(f"{output_dir}/{name}", {})
    yield release
    report_json = json.dumps(release.report, ensure_ascii=False, indent=2)
    files.create_file(spark, release.path(_REPORT_FILE), report_json)
    files.create_file(spark, release.path(_COMPLETE_MARKER))
    journal.append({"release": name})
    report(job, {"release": release.folder, **release.report})


class PublishedOutput:
    """A snapshot of the published releases in an output directory or a single release directory."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._journal = _journal(spark, folder)
        self._n_releases = len(self._journal)

    def current(self) -> Release | None:
        """Return the latest complete release, or None if there is none."""
        folder = next(self._complete(), None)
        if folder is None:
            return None
        return Release(
            folder, json.loads(files.read_file(self._spark, f"{folder}/{_REPORT_FILE}"))
        )

    def find(self, *names: str) -> str | None:
        """Return the most recently published path for any of ``names``, or None.

        A release contains only the outputs it changed, so older releases are searched too.
        """
        paths = (f"{folder}/{name}" for folder in self._complete() for name in names)
        return next((path for path in paths if files.exists(self._spark, path)), None)

    def _complete(self) -> Iterator[str]:
        for entry in self._journal.newest_first(self._n_releases):
            yield f"{self._folder}/{entry['release']}"
        if files.exists(self._spark, f"{self._folder}/{_COMPLETE_MARKER}"):
            yield self._folder


def _journal(spark: SparkSession, folder: str) -> Journal:
    return Journal(spark, f"{folder}/_published")
