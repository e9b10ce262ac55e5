"""Atomic replacement of an output that consists of several Spark writes.

A run writes to a new folder and then publishes it with a single small commit record:

    <root>/v00000002-5f3a9c1e/...        the run's data files
    <root>/_published/00000002.json      commit record, created once the data files are complete

Readers use the highest-numbered commit record. A run that fails before committing leaves the
current version unchanged and is safe to retry. Cleanup of superseded folders is left to the
owner's retention policy.
"""

import json
import logging
import re
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import SparkSession

from ratebook.storage.files import StoragePath

log = logging.getLogger(__name__)

_VERSION_FOLDER_PATTERN = re.compile(r"v(?P<number>\d{8})-[0-9a-f]{8}")


@dataclass(frozen=True)
class Version:
    """Metadata for one run's output.

    `builds_on` lists the folders of earlier versions whose files it still references, and `details`
    holds arbitrary metadata recorded by the writer.
    """

    number: int
    folder: str
    builds_on: Sequence[str] = ()
    details: dict[str, Any] = field(default_factory=dict)


class VersionedFolder:
    """Versioned job output under one root path. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self.root = str(root).rstrip("/")

    def path(self, version: Version) -> str:
        """Return the data path of a version."""
        return f"{self.root}/{version.folder}"

    def version(self, number: int) -> Version:
        """Load a published version from its commit record."""
        return Version(**json.loads(self._record(number).read_text()))

    def latest(self) -> Version | None:
        """Return the latest published version, if any.

        Version numbers are contiguous, so a binary search avoids listing the directory.
        """
        upper_bound = 1
        while self._record(upper_bound).exists():
            upper_bound *= 2
        count = bisect_left(
            range(1, upper_bound), True, key=lambda n: not self._record(n).exists()
        )
        return self.version(count) if count else None

    def current_path(self) -> str:
        """Return the data path of the latest published version."""
        latest = self.latest()
        if latest is None:
            raise FileNotFoundError(f"nothing has been published in {self.root}")
        return self.path(latest)

    @contextmanager
    def next_version(self) -> Iterator[str]:
        """Yield a new version's output path and publish it if the block exits without an error."""
        draft = self.draft(after=self.latest())
        yield self.path(draft)
        self.publish(draft)

    @staticmethod
    def draft(after: Version | None) -> Version:
        """Return an unpublished version that follows `after`, with a unique folder name."""
        number = after.number + 1 if after else 1
        return Version(number, f"v{number:08d}-{uuid.uuid4().hex[:8]}")

    def publish(
        self, draft: Version, builds_on: Iterable[str] = (), **details: Any
    ) -> Version:
        """Commit a draft. Raises `FileExistsError` if its version number is already published."""
        version = replace(draft, builds_on=sorted(builds_on), details=details)
        self._record(version.number).create_text(json.dumps(vars(version)))
        log.info("published %s", self.path(version))
        return version

    def superseded(self, keep: int = 1) -> list[str]:
        """List the folders that the last `keep` versions do not reference and that can be deleted.

        Includes orphaned folders from failed runs, but not drafts that could still be published.
        """
        if keep < 1:
            raise ValueError("the version in force must be kept")
        latest = self.latest()
        if latest is None:
            return []
        retained = map(self.version, range(1, latest.number + 1)[-keep:])
        referenced = {
            folder
            for version in retained
            for folder in (version.folder, *version.builds_on)
        }
        matches = filter(
            None,
            map(
                _VERSION_FOLDER_PATTERN.fullmatch,
                StoragePath(self._spark, self.root).children(),
            ),
        )
        candidates = {
            match.string for match in matches if int(match["number"]) <= latest.number
        }
        return [f"{self.root}/{folder}" for folder in sorted(candidates - referenced)]

    def _record(self, number: int) -> StoragePath:
        return StoragePath(self._spark, f"{self.root}/_published/{number:08d}.json")
