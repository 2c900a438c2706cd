"""Write-then-publish commit protocol that makes tables, models and job progress crash-safe.

Every write goes to a new ``version=N`` directory and becomes visible only once a manifest is
written next to its data. Nothing is overwritten or deleted, so readers see the last complete
version even if the writer fails. Concurrent writers to the same root are not supported.
"""

from __future__ import annotations

from typing import Any, NamedTuple

from desklens.sources.files import Location

VERSION = "version"
_MANIFEST_FILE = "_published.json"


class Version(NamedTuple):
    """A published version number and the contents of its manifest."""

    number: int
    record: dict[str, Any]


class VersionedFolder:
    """A directory of numbered versions."""

    def __init__(self, root: Location) -> None:
        self.root = root

    def location(self, number: int) -> Location:
        """Return the directory for the given version."""
        return self.root / f"{VERSION}={number}"

    def numbers(self) -> list[int]:
        """List all version numbers in ascending order, including unpublished ones."""
        name_parts = (name.partition("=") for name in self.root.names())
        return sorted(
            int(number) for prefix, _, number in name_parts if prefix == VERSION
        )

    def next_number(self) -> int:
        """Return the next version number, never reusing one from an interrupted write."""
        return max(self.numbers(), default=0) + 1

    def publish(self, number: int, manifest: dict[str, Any]) -> None:
        """Write the manifest for a fully written version, making it visible to readers."""
        (self.location(number) / _MANIFEST_FILE).create_json(manifest)

    def latest(self) -> Version | None:
        """Return the latest published version, or ``None`` if there is none."""
        for number in reversed(self.numbers()):
            manifest_file = self.location(number) / _MANIFEST_FILE
            if manifest_file.exists():
                return Version(number, manifest_file.read_json())
        return None
