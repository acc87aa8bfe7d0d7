"""Table definitions that drive every job: schemas, cleaning rules and storage layout."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace

from lakewarden.functions.masks import Mask

RAW = "raw"
PROCESSED = "processed"
CURATED = "curated"
REPORTING = "reporting"

LAYER_CLASSIFICATION = {
    RAW: "confidential",
    PROCESSED: "internal",
    CURATED: "public",
    REPORTING: "internal",
}

LOAD_DATE = "ingestion_date"
MONTH_KEYS = ("order_year", "order_month")
MONTH_COLUMNS = {"order_year": "int", "order_month": "int"}

# Metadata columns hidden from readers: a row's write version, key bucket and raw load date.
VERSION, BUCKET, SOURCE_LOAD = RESERVED = ("table_version", "key_bucket", "source_load")


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True, eq=False)
class Dataset:
    """A stored table.

    Attributes:
        columns: Spark type per column, in the order returned to readers.
        partition_by: The partition columns.
        stamped: Whether the last partition column is constant within a write, such as the run
            date, so that the write need not repartition by it.
        hidden: Columns that are stored but excluded from the catalog.
        classification: The table's sensitivity level, if it differs from the layer default.
        versioned: Whether writes publish new versions instead of modifying files in place.
        bucket_by: The id column used to hash-bucket the partitions of a versioned table.
        internal: Additional stored columns that only updates read.
    """

    name: str
    layer: str
    columns: Mapping[str, str]
    partition_by: tuple[str, ...] = ()
    stamped: bool = False
    hidden: tuple[str, ...] = ()
    classification: str | None = None
    versioned: bool = False
    bucket_by: str | None = None
    internal: Mapping[str, str] = field(default_factory=dict)

    @property
    def stamp(self) -> str | None:
        """The partition column that is constant within a write, if any."""
        return self.partition_by[-1] if self.stamped else None

    @property
    def stored_columns(self) -> dict[str, str]:
        """The declared columns plus the internal ones."""
        return {**self.columns, **self.internal}

    @property
    def visible_columns(self) -> dict[str, str]:
        """The columns exposed in the catalog."""
        return {
            name: data_type
            for name, data_type in self.columns.items()
            if name not in self.hidden
        }

    @property
    def grantable_columns(self) -> list[str]:
        """The visible columns except `stamp`, which the catalog uses only to locate partitions."""
        return [name for name in self.visible_columns if name != self.stamp]

    def with_columns(self, names: Iterable[str]) -> Dataset:
        """Return an entity's raw or processed dataset with newly declared string columns added."""
        if not (
            new_columns := [
                (name, "string") for name in names if name not in self.columns
            ]
        ):
            return self
        columns = list(self.columns.items())
        insert_at = list(self.columns).index(LOAD_DATE)
        return replace(
            self, columns=dict(columns[:insert_at] + new_columns + columns[insert_at:])
        )


@dataclass(frozen=True, eq=False)
class Entity:
    """A business table ingested from dated CSV loads, with its cleaning rules.

    Attributes:
        columns: Spark type per source column, in file order. The order also breaks ties between
            rows with the same key.
        key: The primary key columns. Key comparison is null-safe.
        required: String columns that must have a value, or the row is rejected.
        classification: The processed table's sensitivity level, shown in the catalog.
        amounts: Numeric columns that must be parseable and non-negative.
        masks: The mask applied to each PII column before it leaves the raw layer.
        restricted: Columns that may be aggregated but never exposed in the curated layer.
        month_of: The timestamp column used to partition the processed table by month. If unset,
            the table is partitioned by run date.
        hidden: Columns of the processed table that are excluded from the catalog.
        single_line: Whether values never contain line breaks. Only then can Spark split a large
            CSV file across tasks.
        version: The schema version, starting at 1 and incremented for each added column.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    required: tuple[str, ...]
    classification: str
    amounts: tuple[str, ...] = ()
    masks: Mapping[str, Mask] = field(default_factory=dict)
    restricted: tuple[str, ...] = ()
    month_of: str | None = None
    hidden: tuple[str, ...] = ()
    single_line: bool = False
    version: int = 1

    @property
    def job_name(self) -> str:
        """The name of this table's cleaning job, as reported in job events."""
        return f"{self.name.replace('_', '-')}-etl"

    @property
    def attributes(self) -> list[str]:
        """The non-key source columns."""
        return [name for name in self.columns if name not in self.key]

    @property
    def typed_columns(self) -> dict[str, str]:
        """The source columns with their declared types, plus the load date."""
        return {**self.columns, LOAD_DATE: "date"}

    @property
    def raw(self) -> Dataset:
        """The raw dataset for this schema version: string columns, partitioned by load date."""
        columns = {**dict.fromkeys(self.columns, "string"), LOAD_DATE: "date"}
        name = self.name if self.version == 1 else f"{self.name}_v{self.version}"
        return Dataset(name, RAW, columns, (LOAD_DATE,))

    @property
    def processed(self) -> Dataset:
        """The cleaned dataset in the processed layer."""
        return Dataset(
            self.name,
            PROCESSED,
            {**self.typed_columns, **(MONTH_COLUMNS if self.month_of else {})},
            partition_by=MONTH_KEYS if self.month_of else (LOAD_DATE,),
            stamped=not self.month_of,
            hidden=self.hidden,
            classification=self.classification,
            versioned=True,
            bucket_by=self.key[0],
            internal={} if self.month_of else {SOURCE_LOAD: "date"},
        )

    def with_column(self, name: str) -> Entity:
        """Return the next schema version, with a string column appended as the last tiebreaker."""
        used_names = {column.lower() for column in (*self.processed.columns, *RESERVED)}
        if name in used_names or not re.fullmatch(r"[a-z][a-z0-9_]*", name):
            raise ValueError(
                f"{name!r} must be a new name of lower-case letters, digits and '_'"
            )
        return replace(
            self, columns={**self.columns, name: "string"}, version=self.version + 1
        )

    def through(self, column: str) -> Entity:
        """Return this entity with trailing columns after `column` pruned, unless cleaning needs them.

        Ties are broken in column order, so later columns never affect which values deduplication
        keeps in earlier ones. A job that needs only the leading columns can skip reading and
        parsing the rest.
        """
        names = list(self.columns)
        needed = {column, self.month_of, *self.key, *self.required, *self.amounts}
        selected = names[: 1 + max(i for i, name in enumerate(names) if name in needed)]
        return replace(
            self,
            columns={name: self.columns[name] for name in selected},
            masks={name: mask for name, mask in self.masks.items() if name in selected},
        )
