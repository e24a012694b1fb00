"""Input sources and loaders for the refresh jobs."""

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wearline import schemas
from wearline.operators.projections import select_by_position
from wearline.sources.catalog import CatalogTable
from wearline.sources.files import FileSource, Schema, table_path
from wearline.sources.inputs import Source, open_source

# Relational columns are selected by position, so their names in the source database do not matter.
VEHICLE_COLUMNS = {0: "vehicle_id", 1: "slug", 6: "user_id", 10: "updated_at"}
COMPONENT_COLUMNS = {
    0: "component_type_vehicle_id",
    1: "component_type_id",
    2: "vehicle_id",
}

# The schema and bucketing keys of each input's catalog table.
_PUBLISHED_TABLES = {
    "vehicles": (schemas.VEHICLES, ["vehicle_id"]),
    "components": (schemas.COMPONENTS, ["vehicle_id"]),
    "documents": (schemas.DOCUMENTS, ["component_type_vehicle_id"]),
    "history": (schemas.HISTORY, schemas.SERIES_KEY),
    "requests": (schemas.REQUESTS, []),
}


@dataclass(frozen=True)
class FleetSources:
    """The source of each input, given as a location or a DataFrame."""

    vehicles: Source
    components: Source
    documents: Source
    history: Source
    requests: Source

    @classmethod
    def in_folder(cls, folder: str) -> "FleetSources":
        """Return sources for the Parquet tables in ``folder``."""
        return cls(
            vehicles=FileSource(table_path(folder, "vehicles")),
            components=FileSource(table_path(folder, "component_type_vehicle")),
            documents=FileSource(table_path(folder, "component_damages")),
            history=FileSource(table_path(folder, "prognosis_history")),
            requests=FileSource(table_path(folder, "requests")),
        )

    @classmethod
    def in_catalog(cls, prefix: str) -> "FleetSources":
        """Return sources for the catalog tables that ``publish`` created with ``prefix``."""
        return cls(
            **{name: CatalogTable(f"{prefix}_{name}") for name in _PUBLISHED_TABLES}
        )

    def publish(
        self, spark: SparkSession, prefix: str, folder: str, buckets: int | None = None
    ) -> "FleetSources":
        """Copy the inputs to catalog tables bucketed by their join keys.

        Selecting due series then avoids shuffling these tables; only the narrow intermediate rows
        between joins are shuffled.
        """
        published = self.in_catalog(prefix)
        for name, (schema, keys) in _PUBLISHED_TABLES.items():
            df = open_source(spark, getattr(self, name), schema)
            getattr(published, name).save(
                df, f"{folder}/{name}", keys, buckets, "replace"
            )
        return published

    def load(self, spark: SparkSession, user_id: int | None = None) -> "Fleet":
        """Return the fleet for ``user_id``, or for all users by default."""
        return Fleet(spark, self, user_id)


@dataclass(frozen=True)
class Fleet:
    """A fleet's tables, loaded lazily with their declared schemas."""

    spark: SparkSession
    sources: FleetSources
    user_id: int | None = None

    @cached_property
    def vehicles(self) -> DataFrame:
        """The vehicles, filtered by ``user_id`` if set."""
        df = self._open(self.sources.vehicles, schemas.VEHICLES)
        vehicles = select_by_position(df, VEHICLE_COLUMNS)
        if self.user_id is None:
            return vehicles
        return vehicles.filter(col("user_id") == self.user_id)

    @cached_property
    def components(self) -> DataFrame:
        """The components of all vehicles."""
        df = self._open(self.sources.components, schemas.COMPONENTS)
        return select_by_position(df, COMPONENT_COLUMNS)

    @cached_property
    def documents(self) -> DataFrame:
        """The damage documents, without error bounds or audit timestamps."""
        df = self._open(self.sources.documents, schemas.DOCUMENT_CURVES)
        return df.drop("created_at", "updated_at")

    @cached_property
    def history(self) -> DataFrame:
        """The prognosis history."""
        return self._open(self.sources.history, schemas.HISTORY)

    @cached_property
    def requests(self) -> DataFrame:
        """The log of earlier submissions."""
        return self._open(self.sources.requests, schemas.REQUESTS)

    def fitted_components(self) -> DataFrame:
        """Inner join components to their vehicles.

        Adaptive query execution handles skewed vehicle keys here, and component keys in the next join.
        """
        return self.components.join(self.vehicles, "vehicle_id")

    def reading(self, **overrides: Source) -> "Fleet":
        """Return a copy of this fleet with the given sources overridden."""
        return replace(self, sources=replace(self.sources, **overrides))

    def _open(self, source: Source, schema: Schema) -> DataFrame:
        return open_source(self.spark, source, schema)
