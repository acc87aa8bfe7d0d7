"""Lake-wide releases. Each is a consistent snapshot that pins one version of every dataset."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession

from lakewarden.sources import files


@dataclass(frozen=True)
class ReleaseLog:
    """An append-only log with one small file per release, numbered from 1."""

    spark: SparkSession
    path: str

    def numbers(self) -> list[int]:
        """Return all release numbers, oldest first."""
        return list(
            range(1, files.find_last_sequence_number(self.spark, self.path) + 1)
        )

    def versions(self, release_number: int) -> dict[str, int]:
        """Return the version of each dataset in a release."""
        if not (
            text := files.read_text(
                self.spark, f"{self.path}/{release_number:d}", default=""
            )
        ):
            raise LookupError(f"the lake has no release {release_number}")
        return json.loads(text)

    def add(self, versions: Mapping[str, int]) -> None:
        """Record the versions as a new release, unless they match the latest release."""
        latest_release = files.find_last_sequence_number(self.spark, self.path)
        if not latest_release or self.versions(latest_release) != versions:
            files.publish_text(
                self.spark, f"{self.path}/{latest_release + 1}", json.dumps(versions)
            )
