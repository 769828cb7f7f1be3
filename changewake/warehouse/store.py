"""Access to the warehouse tables stored under one root directory."""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from changewake.schemas import Feed
from changewake.session import configure, new_temp_path
from changewake.sources.files import Folder
from changewake.sources.table import Table, TableSpec
from changewake.sources.topics import FolderTopic, Offsets
from changewake.warehouse import catalog
from changewake.warehouse.tables import ALL_TABLES, ANALYTICS, CORE_TABLES

_REGISTRATION_MARKER_PREFIX = "prefix-"


class Warehouse:
    """The tables under ``root``, accessed by spec, e.g. ``warehouse[SILVER_USERS]``.

    Jobs need only the root directory; the catalog is for SQL access. When several warehouses share
    a catalog, ``catalog_prefix`` prevents namespace collisions.
    """

    def __init__(self, spark: SparkSession, root: str, catalog_prefix: str = ""):
        self.spark = configure(spark)
        self.root = root.rstrip("/")
        self.catalog_prefix = catalog_prefix
        self._folder = Folder(spark, root)
        self._tables: dict[str, Table] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the session's shared checkpoint directory."""
        return cls(
            spark,
            new_temp_path(spark, "warehouse"),
            f"scratch_{uuid.uuid4().hex[:12]}_",
        )

    def __getitem__(self, spec: TableSpec) -> Table:
        location = f"{self.root}/{spec.namespace}/{spec.name}"
        if location not in self._tables:
            table = Table(self.spark, spec, location)
            table.after_commit = self._update_catalog
            table.archive = spec.archive and self[spec.archive]
            self._tables.setdefault(location, table)
        return self._tables[location]

    def checkpoint_of(self, stream_name: str) -> str:
        """Return the default checkpoint location for a stream that writes to this warehouse."""
        return f"{self.root}/checkpoints/{stream_name}"

    def topic_for(self, feed: Feed) -> FolderTopic:
        """Return a file-backed topic inside the warehouse, for running without a broker."""
        return FolderTopic(f"{self.root}/topics/{feed.topic}")

    def start_position(self, feed: Feed) -> Offsets:
        """Return the offsets up to which the feed was loaded before any stream started."""
        path = f"positions/{feed.name}.json"
        return (
            dict(json.loads(self._folder.read_text(path)))
            if self._folder.exists(path)
            else {}
        )

    def set_start_position(self, feed: Feed, offsets: Offsets) -> None:
        """Make all ingestion of the feed start after ``offsets``. Can only be set once."""
        self._folder.publish_text(
            f"positions/{feed.name}.json", json.dumps([*offsets.items()])
        )

    def setup(self) -> None:
        """Create any missing namespaces, tables and views. Rerunning does not modify data.

        The catalog prefix is persisted, so every writer that shares the catalog syncs it on each
        subsequent commit.
        """
        Folder(
            self.spark,
            f"{self.root}/catalogs/{_REGISTRATION_MARKER_PREFIX}{self.catalog_prefix}",
        ).create()
        for spec in ALL_TABLES:
            table = self[spec]
            if spec in CORE_TABLES or table.latest_commit().number:
                catalog.register_table(
                    table, self.catalog_prefix, f"{self.root}/{spec.namespace}"
                )
        catalog.register_views(self.spark, self.catalog_prefix)

    def sql(self, query: str, args: Mapping[str, Any] | None = None) -> DataFrame:
        """Run SQL against the latest table state; unqualified names resolve to ``analytics``."""
        self.setup()
        previous_database = self.spark.catalog.currentDatabase()
        self.spark.catalog.setCurrentDatabase(f"{self.catalog_prefix}{ANALYTICS}")
        try:
            return self.spark.sql(query, args=dict(args or {}))
        finally:
            self.spark.catalog.setCurrentDatabase(previous_database)

    def _update_catalog(self, table: Table) -> None:
        for marker in self._folder.names(f"catalogs/{_REGISTRATION_MARKER_PREFIX}*"):
            if catalog.is_registered(
                table, prefix := marker.removeprefix(_REGISTRATION_MARKER_PREFIX)
            ):
                catalog.sync_partitions(table, prefix)
