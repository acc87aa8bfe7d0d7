"""Role-based, column-level access control. Access is denied by default.

A policy only restricts the data served to a role. It does not prevent direct access to the
underlying files, which must be controlled with storage-level permissions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lakewarden.commerce import CUSTOMER_ORDERS_SUMMARY, SALES_METRICS
from lakewarden.model import CURATED, PROCESSED, RAW, REPORTING, Dataset

READ_PERMISSIONS = frozenset({"SELECT", "ALL"})

# Policies are configuration held in driver memory, so larger grant tables are rejected.
MAX_GRANTS = 100_000


class AccessDenied(PermissionError):
    """Raised when a role requests a table or column it has not been granted."""


@dataclass(frozen=True)
class Grant:
    """Permissions granted to a role. `None` for `table_name` or `column_names` is a wildcard."""

    principal: str
    layer: str
    table_name: str | None = None
    column_names: Sequence[str | None] | None = None
    permissions: Sequence[str | None] = ("SELECT",)

    def lets_read(self, role: str, dataset: Dataset, column: str) -> bool:
        """Return whether this grant allows the role to read the column. Names match exactly."""
        return (
            self.principal == role
            and self.layer == dataset.layer
            and self.table_name in (None, dataset.name)
            and (self.column_names is None or column in self.column_names)
            and not READ_PERMISSIONS.isdisjoint(self.permissions)
        )


@dataclass(frozen=True)
class Policy:
    """An access policy made up of additive grants."""

    grants: Sequence[Grant]

    @classmethod
    def from_table(cls, grants_df: DataFrame) -> Policy:
        """Load a policy from a DataFrame whose columns match the fields of `Grant`."""
        rows = grants_df.distinct().take(MAX_GRANTS + 1)
        if len(rows) > MAX_GRANTS:
            raise ValueError(f"a policy may hold at most {MAX_GRANTS} different grants")
        return cls([Grant(**row.asDict()) for row in rows])

    @property
    def roles(self) -> list[str]:
        """The distinct roles in the policy, sorted by name."""
        return sorted({grant.principal for grant in self.grants})

    def granted_columns(self, role: str, dataset: Dataset) -> list[str]:
        """Return the columns of the dataset that the role can read, in schema order."""
        return [
            column
            for column in dataset.grantable_columns
            if any(grant.lets_read(role, dataset, column) for grant in self.grants)
        ]

    def grants_every_column(self, role: str, dataset: Dataset) -> bool:
        """Return whether the role has a column wildcard, which also covers columns added later."""
        wildcard_grants = (grant for grant in self.grants if grant.column_names is None)
        return any(grant.lets_read(role, dataset, "*") for grant in wildcard_grants)

    def authorize(
        self, role: str, dataset: Dataset, columns: Sequence[str] = ()
    ) -> list[str]:
        """Return the requested columns (default: all granted ones), or raise `AccessDenied`."""
        allowed_columns = self.granted_columns(role, dataset)
        if not allowed_columns:
            raise AccessDenied(
                f"{role} may not read {dataset.layer} table {dataset.name}"
            )
        if denied_columns := [
            column for column in columns if column not in allowed_columns
        ]:
            raise AccessDenied(
                f"{role} may not read {', '.join(denied_columns)} of {dataset.name}"
            )
        return list(columns) or allowed_columns

    def restrict(self, df: DataFrame, role: str, dataset: Dataset) -> DataFrame:
        """Select only the columns of the dataset that the role can read."""
        return df.select(*self.authorize(role, dataset))


ENGINEER = "engineer"
ANALYST = "analyst"

DEFAULT_POLICY = Policy(
    [
        *(
            Grant(ENGINEER, layer, permissions=("ALL",))
            for layer in (RAW, PROCESSED, CURATED, REPORTING)
        ),
        Grant(
            ANALYST,
            CURATED,
            CUSTOMER_ORDERS_SUMMARY.name,
            ("customer_id", "total_orders"),
        ),
        Grant(ANALYST, CURATED, SALES_METRICS.name),
    ]
)
