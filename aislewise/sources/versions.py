"""A directory of numbered, immutable versions, each committed atomically."""

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from aislewise.sources import storage

_VERSION_NAME = re.compile(r"v(\d{8})-(.+)")


@dataclass(frozen=True)
class Version:
    """A single version, stored in a directory labelled ``<kind>`` or ``<kind>-<detail>``."""

    number: int
    kind: str
    detail: str
    location: str


class VersionedDirectory:
    """Writes each update as a new version, so an interrupted job cannot corrupt existing output.

    Readers of older versions are unaffected. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._removers: dict[Version, Callable[[], None]] = {}

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        matches = map(
            _VERSION_NAME.fullmatch,
            storage.list_visible_names(self.spark, self.location),
        )
        return [self._version(int(match[1]), match[2]) for match in matches if match]

    def next_number(self) -> int:
        """Return the next version number."""
        return max((version.number for version in self.versions()), default=0) + 1

    def commit(self, label: str, write_fn: Callable[[str], None]) -> Version:
        """Commit a new version, calling ``write_fn`` with the directory to write to."""
        version = self._version(self.next_number(), label)
        self._removers[version] = storage.write_new_folder(
            self.spark, version.location, write_fn
        )
        return version

    def remove_own(self, versions: Iterable[Version]) -> None:
        """Delete the given versions, skipping any that this instance did not commit."""
        for version in versions:
            if version in self._removers:
                self._removers.pop(version)()

    def _version(self, number: int, label: str) -> Version:
        kind, _, detail = label.partition("-")
        return Version(number, kind, detail, f"{self.location}/v{number:08d}-{label}")
