"""Warehouse of Parquet tables and views, with one catalog namespace per layer."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.functions.sql import identifier, literal
from tallyhouse.runtime import (
    CODEGEN_CONF,
    run_concurrently,
    create_scratch_folder,
    session_settings,
)
from tallyhouse.sources.files import Location, VersionLog
from tallyhouse.sources.partitions import overwrite_all

LAYERS = ("raw", "silver", "gold", "mart")

# Every stage fully rewrites its tables, and two versions are retained. Parquet v2 falls back to
# delta encoding for IDs and timestamps whose cardinality is too high for dictionary encoding.
_PARQUET_WRITE_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


@dataclass(frozen=True)
class Warehouse:
    """Tables stored in ``<location>/<layer>/<table>``, registered as ``<prefix><layer>.<table>``.

    Table versions alternate between the ``odd`` and ``even`` directories. A version is committed
    to the version log only after its write completes, so a failed write causes no data loss.
    Warehouses that share a catalog need different prefixes.
    """

    spark: SparkSession
    location: str
    prefix: str = ""

    @classmethod
    @contextmanager
    def temporary(cls, spark: SparkSession) -> Iterator[Self]:
        """Yield an empty warehouse in shared scratch space for a trial run.

        Its namespaces are dropped on exit. DataFrames read from it remain usable.
        """
        warehouse = cls(
            spark,
            create_scratch_folder(spark, "warehouse"),
            f"trial_{uuid4().hex[:12]}_",
        )
        try:
            yield warehouse
        finally:
            for layer in LAYERS:
                spark.sql(f"DROP SCHEMA IF EXISTS {warehouse.namespace(layer)} CASCADE")

    def namespace(self, layer: str) -> str:
        if layer not in LAYERS:
            raise ValueError(
                f"Unknown layer {layer!r}; expected one of {', '.join(LAYERS)}"
            )
        return identifier(self.prefix + layer)

    def name(self, layer: str, table: str) -> str:
        """Return the qualified SQL name of a table or view."""
        return f"{self.namespace(layer)}.{identifier(table)}"

    def path(self, layer: str, table: str) -> str:
        """Return the Parquet directory of a table's current version."""
        return self._version_path(layer, table, self._log(layer, table).latest())

    def create_namespaces(self, *layers: str) -> None:
        """Create any missing namespaces for the given layers (all layers by default).

        Tables are stored outside the namespace directories, so dropping one deletes no data.
        """
        for layer in layers or LAYERS:
            namespace_location = literal(
                self._folder("namespaces", self.prefix + layer)
            )
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {self.namespace(layer)} LOCATION {namespace_location}"
            )

    def holds(self, layer: str, table: str) -> bool:
        """Return whether the table has a committed version. Partial writes are ignored."""
        return self._log(layer, table).latest() > 0

    def tables(self, layer: str) -> list[str]:
        """List the names of the committed tables in a layer."""
        names = Location(self.spark, self._folder(layer)).names()
        return [name for name in names if self.holds(layer, name)]

    def note(self, layer: str, table: str) -> str:
        """Return the commit note of the table's current version."""
        log = self._log(layer, table)
        return log.text(log.latest())

    def table(self, layer: str, table: str) -> DataFrame:
        """Read a table or view by name.

        A version written by another session is first registered in this session's catalog, so the
        warehouse also works without a metastore.
        """
        name = self.name(layer, table)
        catalog = self.spark.catalog
        version = self._log(layer, table).latest()
        is_registered = catalog.tableExists(name)
        if not version and not is_registered:
            raise FileNotFoundError(
                f"{layer}.{table} has not been built in {self.location}"
            )
        if version and not (
            is_registered and catalog.getTable(name).description == self._label(version)
        ):
            self.create_namespaces(layer)
            self._register(layer, table, version)
        return self.spark.table(name)

    def attach_stored_tables(self) -> None:
        """Register every stored table in this session's catalog."""
        for layer in LAYERS:
            for table in self.tables(layer):
                self.table(layer, table)

    def replace_all(
        self, layer: str, tables: Mapping[str, DataFrame], note: str = ""
    ) -> dict[str, DataFrame]:
        """Overwrite the tables' data and schemas and return them. If a write fails, none change."""
        self.create_namespaces(layer)

        def write_next_version(table: str) -> None:
            next_version_path = self._version_path(
                layer, table, self._log(layer, table).latest() + 1
            )
            overwrite_all(tables[table], next_version_path, **_PARQUET_WRITE_OPTIONS)

        def commit_version(table: str) -> DataFrame:
            self._register(
                layer, table, self._log(layer, table).append(note), tables[table].schema
            )
            return self.spark.table(self.name(layer, table))

        with session_settings(self.spark, CODEGEN_CONF):
            run_concurrently(self.spark, tables, write_next_version)
        return run_concurrently(self.spark, tables, commit_version)

    def replace(
        self, layer: str, table: str, df: DataFrame, note: str = ""
    ) -> DataFrame:
        """Overwrite a table's data and schema, and return the stored table."""
        return self.replace_all(layer, {table: df}, note)[table]

    def refill(
        self, layer: str, table: str, df: DataFrame, note: str = ""
    ) -> DataFrame:
        """Overwrite an existing table's data, preserving its schema, and return the stored table.

        Columns are matched by name, and those missing from ``df`` are filled with nulls.
        """
        schema = self.table(layer, table).schema
        unknown_columns = sorted(set(df.columns) - set(schema.names))
        if unknown_columns:
            raise ValueError(
                f"{layer}.{table} has no column(s): {', '.join(unknown_columns)}"
            )
        return self.replace(layer, table, df.to(schema), note)

    def publish_view(self, view: str, query: str) -> DataFrame:
        """Create or replace a view in the mart layer, and return it."""
        self.create_namespaces("mart")
        name = self.name("mart", view)
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
        return self.spark.table(name)

    def _register(
        self, layer: str, table: str, version: int, schema: StructType | None = None
    ) -> None:
        """Register a version in the catalog. The table is external, so its files are untouched."""
        name = self.name(layer, table)
        path = self._version_path(layer, table, version)
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.spark.catalog.createTable(
            name, path, "parquet", schema, self._label(version)
        )

    def _label(self, version: int) -> str:
        return f"version {version} in {self.location}"

    def _folder(self, *parts: str) -> str:
        return "/".join([Location(self.spark, self.location).uri(), *parts])

    def _version_path(self, layer: str, table: str, version: int) -> str:
        return self._folder(layer, table, "odd" if version % 2 else "even")

    def _log(self, layer: str, table: str) -> VersionLog:
        return VersionLog(self.spark, f"{self.location}/{layer}/{table}/versions")
