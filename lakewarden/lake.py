"""Storage locations and catalog databases for the four layers of a data lake."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from lakewarden.commerce import ENTITIES, get_entity
from lakewarden.model import CURATED, PROCESSED, RAW, REPORTING, Dataset, Entity
from lakewarden.sources import catalog
from lakewarden.sources.buckets import bucket_count
from lakewarden.sources.history import RawHistory
from lakewarden.sources.raw import RawLoads
from lakewarden.sources.releases import ReleaseLog
from lakewarden.sources.runs import RunLog
from lakewarden.sources.tables import Table
from lakewarden.sources.trail import ACCESS_TRAIL, AccessTrail
from lakewarden.sources.versioned import VersionedTable


@dataclass(frozen=True)
class Lake:
    """A data lake with one storage location per layer. Layers may live in different buckets.

    `name` is the prefix of each layer's database name, as in `lake_curated`.
    """

    spark: SparkSession
    raw: str
    processed: str
    curated: str
    reporting: str
    name: str = "lake"

    @classmethod
    def at(cls, spark: SparkSession, root: str, name: str = "lake") -> Lake:
        """Create a lake whose layers are subdirectories of `root`."""
        layer_paths = (
            f"{root.rstrip('/')}/{layer}"
            for layer in (RAW, PROCESSED, CURATED, REPORTING)
        )
        return cls(spark, *layer_paths, name=name)

    def location(self, layer: str) -> str:
        """Return the base directory of a layer's tables."""
        locations = {
            RAW: self.raw,
            PROCESSED: self.processed,
            CURATED: self.curated,
            REPORTING: self.reporting,
        }
        return locations[layer].rstrip("/")

    def loads(self, entity: Entity) -> RawLoads:
        """Return an entity's raw CSV loads."""
        return RawLoads(self.spark, entity, self.raw)

    def history(self, entity: Entity) -> RawHistory:
        """Return an entity's load history across all versions, including withdrawals and repairs."""
        return RawHistory(self.spark, get_entity(entity.name), self.raw)

    def declared(self, dataset: Dataset) -> Dataset:
        """Return the dataset extended with any columns added to its entity's schema in this lake."""
        entity = _find_entity(dataset)
        return (
            dataset.with_columns(self.history(entity).added_columns)
            if entity
            else dataset
        )

    def table(self, dataset: Dataset) -> Table | VersionedTable:
        """Return a dataset's table in its layer, using the latest declared schema."""
        table_cls = VersionedTable if dataset.versioned else Table
        return table_cls.under(
            self.spark, self.location(dataset.layer), self.declared(dataset)
        )

    def bucket_count(self) -> int:
        """Return the number of key-hash buckets that tables will use on their next full write."""
        return bucket_count(self.spark, self.raw)

    @property
    def trail(self) -> AccessTrail:
        """The audit trail of allowed and denied read requests."""
        table_name = catalog.quoted(f"{self.name}_{REPORTING}", ACCESS_TRAIL.name)
        return AccessTrail(self.spark, self.table(ACCESS_TRAIL).path, table_name)

    @property
    def runs(self) -> RunLog:
        """The log of batch job runs on this lake."""
        return RunLog(self.spark, self.work_folder(REPORTING, "run_log"))

    @property
    def releases(self) -> ReleaseLog:
        """The log of all dataset versions after each successful refresh."""
        return ReleaseLog(self.spark, self.work_folder(REPORTING, "releases"))

    def work_folder(self, layer: str, job: str) -> str:
        """Return the directory for a job's state between runs. It shares the layer's permissions."""
        return f"{self.location(layer)}/_work/{job}"

    def database(self, layer: str) -> str:
        """Return a layer's database name, creating the database if it does not exist."""
        name = f"{self.name}_{layer}"
        if not self.spark.catalog.databaseExists(catalog.quoted(name)):
            catalog.create_database(
                self.spark, name, self.work_folder(layer, "catalog")
            )
        return name

    def register(self, dataset: Dataset) -> str:
        """Register a stored dataset in its layer's database and return its qualified name.

        For an entity's raw dataset, the registered name covers the loads of all its versions.
        """
        database = self.database(dataset.layer)
        if dataset.versioned:
            return self.table(dataset).register(database)
        if entity := _find_entity(dataset):
            return catalog.register_history(self.history(entity), database)
        return catalog.register_table(self.table(dataset), database)

    def register_trail(self) -> str:
        """Register the audit trail in the reporting database and return its qualified name."""
        self.database(REPORTING)
        return self.trail.register()

    def follow(self, dataset: Dataset) -> None:
        """Refresh a dataset's catalog entry, if it has one, to pick up the latest files and schema."""
        table_name = catalog.quoted(f"{self.name}_{dataset.layer}", dataset.name)
        if not self.spark.catalog.tableExists(table_name):
            return
        if dataset.versioned:
            self.table(dataset).refresh_names()
        else:
            self.register(dataset)


def _find_entity(dataset: Dataset) -> Entity | None:
    matches = (entity for entity in ENTITIES if entity.name == dataset.name)
    return next(matches, None) if dataset.layer in (RAW, PROCESSED) else None
