"""Track whether a job's logs are still consistent with the derived table it maintains."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from lakewarden.sources import files
from lakewarden.sources.versioned import VersionedTable

_UPDATE_STARTED = "begun"


@dataclass(frozen=True)
class UpdateMarker:
    """A marker file that records the status of a job's last update to a table.

    It stores the table's fingerprint, the logs' bucket count (`buckets`) and the upstream state
    they depend on (`basis`), such as the set of withdrawn loads. If any of these changes, the logs
    must be rebuilt.
    """

    table: VersionedTable
    path: str
    basis: Callable[[], str]
    buckets: int

    def was_stopped(self) -> bool:
        """Return whether an update was interrupted, in which case the table may lag the logs."""
        return self._noted() == self._state(_UPDATE_STARTED)

    def is_outdated(self) -> bool:
        """Return whether the logs are out of sync with the table, or were never in sync."""
        if recorded_state := self._noted():
            return (
                recorded_state != self._state(self.table.fingerprint())
                and not self.was_stopped()
            )
        return bool(self.basis()) or not self.table.is_blank()

    @contextmanager
    def updating(self) -> Iterator[bool]:
        """Mark an update's start and end, yielding whether it can be applied incrementally."""
        can_update_incrementally = (
            self._noted() == self._state(self.table.fingerprint())
            and not self.table.is_blank()
        )
        files.write_text(self.table.spark, self.path, self._state(_UPDATE_STARTED))
        yield can_update_incrementally
        files.write_text(
            self.table.spark, self.path, self._state(self.table.fingerprint())
        )

    def _noted(self) -> str:
        return files.read_text(self.table.spark, self.path, default="")

    def _state(self, status: str) -> str:
        return f"{status}/{self.buckets}/{self.basis()}"
