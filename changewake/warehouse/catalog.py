"""Register warehouse tables and deduplicating views in the Spark SQL catalog."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession

from changewake.functions.text import quoted
from changewake.schemas import SOURCE_USER_SCHEMA, to_ddl
from changewake.sources.files import Folder
from changewake.sources.table import LOAD_COLUMN, Table, TableSpec
from changewake.warehouse.tables import ANALYTICS, GOLD_USER_ACTIVITY, SILVER_USERS

_USER_VIEW_COLUMNS = (
    *SOURCE_USER_SCHEMA,
    "is_deleted",
    "last_cdc_operation",
    "last_cdc_timestamp",
    "_version",
    "_updated_at",
)


def qualified_name(spec: TableSpec, prefix: str) -> str:
    """Return the table's namespace-qualified SQL name."""
    return f"{prefix}{spec.namespace}.{spec.name}"


def register_table(table: Table, prefix: str, namespace_location: str) -> None:
    """Create the table's namespace and catalog entry if missing, then sync the entry."""
    spark, spec = table.spark, table.spec
    name = qualified_name(spec, prefix)
    namespace = f"{prefix}{spec.namespace}"
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {quoted(namespace_location)}"
    )
    if not spark.catalog.tableExists(name):
        Folder(spark, table.data_location).create()
        spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {name} ({to_ddl({**spec.columns, LOAD_COLUMN: "string"})})
            USING parquet
            PARTITIONED BY ({", ".join(_partition_columns(spec))})
            LOCATION {quoted(table.data_location)}
            TBLPROPERTIES ('changewake.data' = {quoted(table.data_location)})
            """)
    elif not is_registered(table, prefix):
        raise ValueError(
            f"{name} belongs to another warehouse; choose a catalog prefix"
        )
    if table.latest_commit().number:
        sync_partitions(table, prefix)


def is_registered(table: Table, prefix: str) -> bool:
    """Return whether the session's catalog has an entry with this table's name and location."""
    spark = table.spark
    name = qualified_name(table.spec, prefix)
    location_sql = f"SHOW TBLPROPERTIES {name} ('changewake.data')"
    return (
        spark.catalog.tableExists(name)
        and spark.sql(location_sql).first()[1] == table.data_location
    )


def sync_partitions(table: Table, prefix: str) -> None:
    """Sync the catalog's columns and partitions with the table's latest commit.

    The table is external, so dropping a partition does not delete its files. Keyed tables add new
    partitions before dropping old ones: their views deduplicate by key, so no day is ever missing
    or duplicated. Other tables drop first, since adding first would expose duplicate rows.
    """
    spark, spec = table.spark, table.spec
    name = qualified_name(spec, prefix)
    commit = table.latest_commit()
    for column, data_type in table.added_columns(commit).items():
        if column not in spark.table(name).columns:
            spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({column} {data_type})")
    columns = _partition_columns(spec)
    committed_partitions = {
        (partition, load) if spec.partition else (load,)
        for partition, loads in commit.loads.items()
        for load in loads
    }
    catalog_partitions = {
        tuple(part.partition("=")[2] for part in row.partition.split("/"))
        for row in spark.sql(f"SHOW PARTITIONS {name}").collect()
    }

    def build_partition_clause(values: tuple[str, ...]) -> str:
        pairs = (
            f"{column} = {quoted(value)}" for column, value in zip(columns, values)
        )
        return f"PARTITION ({', '.join(pairs)})"

    alter_clauses = []
    if stale_partitions := catalog_partitions - committed_partitions:
        alter_clauses.append(
            f"DROP IF EXISTS {', '.join(map(build_partition_clause, stale_partitions))}"
        )
    if new_partitions := committed_partitions - catalog_partitions:
        add_clauses = (
            f"{build_partition_clause(values)} LOCATION {quoted(table.folder_of(values[-1], values[0]))}"
            for values in new_partitions
        )
        alter_clauses.append(f"ADD IF NOT EXISTS {' '.join(add_clauses)}")
    for alter_clause in reversed(alter_clauses) if spec.key else alter_clauses:
        spark.sql(f"ALTER TABLE {name} {alter_clause}")


def register_views(spark: SparkSession, prefix: str) -> None:
    """Create or replace the deduplicated user and daily activity views."""
    views = {
        "v_silver_users_all": _latest_versions_sql(
            SILVER_USERS, _USER_VIEW_COLUMNS, prefix
        ),
        "v_silver_users_current": (
            f"SELECT * FROM {prefix}{ANALYTICS}.v_silver_users_all WHERE is_deleted = 0"
        ),
        "v_gold_user_activity": _latest_versions_sql(
            GOLD_USER_ACTIVITY, GOLD_USER_ACTIVITY.columns, prefix
        ),
    }
    for name, query in views.items():
        spark.sql(f"CREATE OR REPLACE VIEW {prefix}{ANALYTICS}.{name} AS {query}")


def _partition_columns(spec: TableSpec) -> tuple[str, ...]:
    return (spec.partition, LOAD_COLUMN) if spec.partition else (LOAD_COLUMN,)


def _latest_versions_sql(spec: TableSpec, columns: Iterable[str], prefix: str) -> str:
    """Build a query that selects the latest version of each key.

    A rank filter allows column pruning, and Spark also applies it before the shuffle.
    """
    order_by = ", ".join(f"{column} DESC" for column in spec.version)
    return f"""
        SELECT {", ".join(columns)}
        FROM (
            SELECT *,
                row_number() OVER (PARTITION BY {", ".join(spec.key)} ORDER BY {order_by}) age
            FROM {qualified_name(spec, prefix)}
        )
        WHERE age = 1"""
