"""Versioned Parquet tables supporting overwrite, append and upsert without a table format library.

    <location>/v00000001-full/rows/       full snapshot
    <location>/v00000002-append/rows/     rows added by one load
    <location>/v00000003-upsert/rows/     only the keys affected by one upsert
    <location>/v00000035-folded-3/rows/   versions 3 to 34, compacted

A table consists of its latest full snapshot plus subsequent deltas. Each commit is atomic, and its
cost scales with the size of the change rather than the size of the table.
"""

import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from aislewise.sources import storage
from aislewise.sources.versions import Version, VersionedDirectory

MAX_VERSIONS = 32

_FULL = "full"
_APPEND = "append"
_UPSERT = "upsert"
_FOLDED = "folded"
_COMBINE_RULE_FILE = "combine.json"

CombineFn = Callable[[DataFrame], DataFrame]


def combine_rule(rule: CombineFn) -> CombineFn:
    """Mark a library function as a combine rule that readers can resolve from table metadata."""
    rule.stored_name = f"{rule.__module__.removeprefix('aislewise.')}:{rule.__name__}"
    return rule


class StoredTable:
    """A versioned, merge-on-read Parquet table at ``location``.

    ``combine_fn`` is required only for upserts. It merges existing and incoming rows into one row
    per key, for example by summing counts, and must be associative and commutative.
    Readers may omit it if it is decorated with ``combine_rule``.

    Once there are ``max_versions`` active versions, the next upsert compacts the newest into one.
    Superseded versions written by this instance are retained until the following compaction,
    which gives in-flight readers time to finish.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        combine_fn: CombineFn | None = None,
        max_versions: int = MAX_VERSIONS,
    ):
        self.spark = spark
        self.location = location
        self._combine = combine_fn
        self._max_versions = max_versions
        self._folder = VersionedDirectory(spark, location)

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self._folder.versions())

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits are not visible in the returned DataFrame."""
        active_versions = _get_active_versions(self._folder.versions())
        if not active_versions:
            raise FileNotFoundError(f"no table has been stored at {self.location}")
        return self._rows(active_versions)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the committed snapshot."""
        version = self._commit(_FULL, df, None)
        return self.spark.read.schema(df.schema).parquet(f"{version.location}/rows")

    def publish_as(self, name: str) -> None:
        """Point the catalog view ``name`` at the snapshot just written by ``replace``."""
        (version,) = _get_active_versions(self._folder.versions())
        escaped_path = storage.qualify_path(
            self.spark, f"{version.location}/rows"
        ).replace("`", "``")
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{escaped_path}`"
        )

    def append(self, df: DataFrame, ledger: DataFrame | None = None) -> None:
        """Append ``df``. ``ledger`` is a small provenance table written in the same commit."""
        self._commit(_APPEND, df, ledger)

    def upsert(
        self, df: DataFrame, ledger: DataFrame | None = None, name: str = ""
    ) -> None:
        """Upsert ``df``, which must have unique keys. ``ledger`` works as in ``append``.

        Repeating the latest upsert with the same ``name`` is a no-op, so retries are idempotent.
        """
        if name in self.upsert_names():
            return
        versions = self._folder.versions()
        active_versions = _get_active_versions(versions)
        if len(active_versions) >= self._max_versions:
            self._fold(active_versions)
            self._folder.remove_own(
                version for version in versions if version not in active_versions
            )
        self._commit(f"{_UPSERT}-{name}" if name else _UPSERT, df, ledger)

    def upsert_names(self) -> list[str]:
        """Return the names of the upserts since the last overwrite or compaction."""
        active_versions = _get_active_versions(self._folder.versions())
        return [
            version.detail
            for version in active_versions
            if version.kind == _UPSERT and version.detail
        ]

    def ledger(self) -> DataFrame | None:
        """Return the ledger rows of all commits since the last overwrite, if any."""
        return self._ledger(_get_active_versions(self._folder.versions()))

    def superseded(self) -> list[str]:
        """Return the directories of inactive versions, for a retention policy to delete."""
        versions = self._folder.versions()
        return sorted(
            version.location
            for version in set(versions) - set(_get_active_versions(versions))
        )

    def _rows(self, versions: list[Version]) -> DataFrame:
        df = self.spark.read.parquet(
            *(f"{version.location}/rows" for version in versions)
        )
        if all(version.kind == _APPEND for version in versions[1:]):
            return df
        return (self._combine or self._noted_rule(versions[-1]))(df)

    def _noted_rule(self, version: Version) -> CombineFn:
        rule_path = f"{version.location}/{_COMBINE_RULE_FILE}"
        if storage.exists(self.spark, rule_path):
            name = storage.read_json(self.spark, rule_path)
            rule = pkgutil.resolve_name(f"aislewise.{name}")
            if getattr(rule, "stored_name", None) == name:
                return rule
        raise ValueError(
            f"{self.location} holds upserts; open it with its combine rule"
        )

    def _ledger(self, versions: list[Version]) -> DataFrame | None:
        locations = (f"{version.location}/ledger" for version in versions)
        existing_paths = [
            location for location in locations if storage.exists(self.spark, location)
        ]
        return self.spark.read.parquet(*existing_paths) if existing_paths else None

    def _fold(self, active_versions: list[Version]) -> None:
        """Compact versions, skipping leading ones that are larger than all later ones combined."""
        sizes = [
            storage.size_in_bytes(self.spark, version.location)
            for version in active_versions
        ]
        num_skipped = 0
        while num_skipped < len(active_versions) - 2 and sizes[num_skipped] > sum(
            sizes[num_skipped + 1 :]
        ):
            num_skipped += 1
        # The label also covers the ranges of earlier compactions, as those may be deleted later.
        start_version = (
            active_versions[num_skipped - 1].number + 1 if num_skipped else 1
        )
        to_compact = active_versions[num_skipped:]
        self._commit(
            f"{_FOLDED}-{start_version}",
            self._rows(to_compact),
            self._ledger(to_compact),
        )

    def _commit(self, label: str, df: DataFrame, ledger: DataFrame | None) -> Version:
        def write_version(folder: str) -> None:
            df.write.parquet(f"{folder}/rows")
            if ledger is not None:
                ledger.write.parquet(f"{folder}/ledger")
            if hasattr(self._combine, "stored_name"):
                storage.write_json(
                    self.spark,
                    f"{folder}/{_COMBINE_RULE_FILE}",
                    self._combine.stored_name,
                )

        return self._folder.commit(label, write_version)


def _get_active_versions(versions: list[Version]) -> list[Version]:
    """Return the versions not superseded by a later overwrite or compaction."""
    active_versions = []
    for version in versions:
        if version.kind in (_FULL, _FOLDED):
            active_versions = [
                older
                for older in active_versions
                if older.number < int(version.detail or 0)
            ]
        active_versions.append(version)
    return active_versions
