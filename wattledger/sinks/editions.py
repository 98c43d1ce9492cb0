"""Track the current version of each table in an output directory, using one manifest per commit.

Manifests are numbered consecutively, and the highest is current. A run opens the latest manifest, stages new table
versions on top of it, and commits them atomically by creating the next one. Concurrency control is optimistic: only one
run can create a given manifest number, so concurrent runs detect conflicts without locking, and an aborted run leaves
nothing that other runs must wait for or clean up.
"""

import json
from bisect import bisect_left
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import SparkSession

from wattledger.errors import ConflictError
from wattledger.session import configure
from wattledger.sinks.files import HadoopFiles

MANIFEST_FOLDER = "manifests"
MAX_PUBLISH_ATTEMPTS = 5

Result = TypeVar("Result")


class Edition:
    """A snapshot of the tables in an output directory, plus any versions staged since it was opened.

    ``number`` is the number of commits so far, and ``terms`` holds the settings they recorded. Pass ``number`` to
    open the tables as of that commit (time travel).
    """

    def __init__(self, spark: SparkSession, root: str, number: int | None = None):
        self.spark = configure(spark)
        self.root = str(root).rstrip("/")
        self.files = HadoopFiles(spark, self.root)
        if number and not self.files.exists(self._manifest_path(number)):
            raise FileNotFoundError(f"{self.root} has no publication {number}")
        self.number = self._latest_number(0) if number is None else number
        self._published, self.terms = self._manifest(self.number)
        self._staged: dict[str, str] = {}
        self._relied_on: set[str] = set()

    def version(self, table: str) -> str | None:
        """Return a table's version, if any, and track the read for conflict detection at publish time."""
        self._relied_on.add(table)
        return self._staged.get(table, self._published.get(table))

    def stage(self, table: str, version: str) -> None:
        """Stage an already written table version. It is visible only to this edition until published."""
        self._relied_on.add(table)
        self._staged[table] = version

    def publish(self, **settings: int | str) -> None:
        """Atomically commit all staged versions, making them visible to readers.

        Raises ``ConflictError`` if a concurrent run has published a table that this edition read or staged.
        Concurrent commits to other tables are preserved.
        """
        while self._staged:
            latest_number = self._latest_number(self.number)
            versions, manifest_settings = self._manifest(latest_number)
            if conflicts := sorted(
                table
                for table in self._relied_on
                if versions.get(table) != self._published.get(table)
            ):
                raise ConflictError(
                    f"Another run has published {', '.join(conflicts)} in {self.root} meanwhile"
                )
            versions, manifest_settings = (
                versions | self._staged,
                manifest_settings | settings,
            )
            manifest = json.dumps(
                {"versions": versions, "terms": manifest_settings},
                indent=1,
                sort_keys=True,
            )
            if self.files.claim(self._manifest_path(latest_number + 1), manifest):
                self.number, self._published, self.terms, self._staged = (
                    latest_number + 1,
                    versions,
                    manifest_settings,
                    {},
                )
            elif not self.files.exists(self._manifest_path(latest_number + 1)):
                raise OSError(
                    f"The file system refuses to create {self._manifest_path(latest_number + 1)}"
                )

    def _latest_number(self, lower_bound: int) -> int:
        """Find the latest manifest number by exponential search, to avoid listing a long history."""

        def is_missing(number: int) -> bool:
            return not self.files.exists(self._manifest_path(number))

        step = 1
        while not is_missing(lower_bound + step):
            lower_bound, step = lower_bound + step, 2 * step
        return lower_bound + bisect_left(
            range(lower_bound + 1, lower_bound + step), True, key=is_missing
        )

    def _manifest(self, number: int) -> tuple[dict[str, str], dict[str, int | str]]:
        manifest = (
            json.loads(self.files.read(self._manifest_path(number))) if number else {}
        )
        return manifest.get("versions", {}), manifest.get("terms", {})

    def _manifest_path(self, number: int) -> str:
        return f"{self.root}/{MANIFEST_FOLDER}/{number:08d}.json"


def retry_on_conflict(
    operation: Callable[[], Result], max_attempts: int = MAX_PUBLISH_ATTEMPTS
) -> Result:
    """Run an operation that opens and publishes an edition, retrying on conflict for up to ``max_attempts`` attempts."""
    try:
        return operation()
    except ConflictError:
        if max_attempts <= 1:
            raise
    return retry_on_conflict(operation, max_attempts - 1)
