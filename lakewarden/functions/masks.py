"""PII masking rules. Each rule can mask a column and check stored values for unmasked data."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, substring


@dataclass(frozen=True)
class Redact:
    """Replace every value with a fixed token, so that even nulls are indistinguishable."""

    token: str = "REDACTED"

    def apply(self, column: str) -> Column:
        """Return the masked value."""
        return lit(self.token)

    def exposes(self, column: str) -> Column:
        """Return true where the column reveals more than this mask allows."""
        return ~col(column).isin("", self.token)


@dataclass(frozen=True)
class KeepPrefix:
    """Keep only the first `length` characters, enough to identify a region but not an address."""

    length: int

    def apply(self, column: str) -> Column:
        """Return the masked value, preserving nulls."""
        return substring(column, 1, self.length)

    def exposes(self, column: str) -> Column:
        """Return true where the column reveals more than this mask allows."""
        return F.length(column) > self.length


Mask = Redact | KeepPrefix
