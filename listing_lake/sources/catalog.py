"""Catalog tables: namespaces, partitioned tables and safe replacement.

A published table name is a view over an immutable version table.  A
replacement writes a new version under a new name and then repoints the
view, so readers never see a half-written table and a failed write leaves
the previous version readable.  The schema may change between versions,
and partition pruning works through the view.  Old versions are left in
place for readers that are still running, until ``drop_old_versions``.
"""

from __future__ import annotations

import datetime as dt
import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from listing_lake.functions.schemas import SILVER_SCHEMA

SILVER = "silver"
GOLD = "gold"
PRODUCTS = "products"
# View property that names the published version.
VERSION = "listing_lake.version"


def create_namespaces(spark: SparkSession, names: list[str], warehouse: str) -> list[str]:
    """Creates each namespace under ``warehouse`` if absent; returns the
    namespaces the catalog lists afterwards."""
    for name in names:
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS `{name}` LOCATION '{warehouse.rstrip('/')}/{name}.db'"
        )
    listed = {r[0] for r in spark.sql("SHOW SCHEMAS").collect()}
    return [n for n in names if n in listed]


def new_version_name(table: str) -> str:
    return f"{table}__v{int(time.time() * 1000)}_{uuid.uuid4().hex[:8]}"


def _exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def publish(spark: SparkSession, name: str, version: str, properties: dict[str, str] | None = None) -> None:
    """Points ``name`` at ``version`` in one step, with properties to go with it."""
    listed = ", ".join(f"'{k}' = '{v}'" for k, v in {VERSION: version, **(properties or {})}.items())
    spark.sql(f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ({listed}) AS SELECT * FROM {version}")


def view_property(spark: SparkSession, name: str, key: str) -> str:
    return spark.sql(f"SHOW TBLPROPERTIES {name} ('{key}')").first()["value"]


def drop_old_versions(spark: SparkSession, name: str, older_than: dt.timedelta, now: dt.datetime | None = None) -> list[str]:
    """Drops the replaced versions of ``name`` written more than ``older_than``
    before ``now``, with their data, never the published one.  Returns their
    names.  Choose an age beyond the longest query."""
    namespace, _, table = name.rpartition(".")
    published = view_property(spark, name, VERSION).rpartition(".")[2]
    limit = ((now or dt.datetime.now(dt.timezone.utc)) - older_than).timestamp() * 1000
    version = re.compile(re.escape(table) + r"__v(\d+)_[0-9a-f]{8}")
    dropped = []
    for row in spark.sql(f"SHOW TABLES IN {namespace}").collect():
        found = version.fullmatch(row["tableName"])
        if found and row["tableName"] != published and int(found[1]) < limit:
            spark.sql(f"DROP TABLE {namespace}.{row['tableName']}")
            dropped.append(f"{namespace}.{row['tableName']}")
    return sorted(dropped)


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_partitioned_table(
    spark: SparkSession,
    name: str,
    schema: StructType = SILVER_SCHEMA,
    partition_by: tuple[str, ...] = ("ingestion_date",),
) -> str:
    """Prepares ``name`` (``namespace.table``) if absent: an empty first
    version partitioned by ``partition_by``, published under ``name``.
    Returns the version the name points to when it was created."""
    if _exists(spark, name):
        return name
    version = new_version_name(name)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {version} ({_ddl(schema)}) USING parquet "
        f"PARTITIONED BY ({', '.join(partition_by)})"
    )
    publish(spark, name, version)
    return version


def replace_table(
    df: DataFrame,
    name: str,
    partition_by: tuple[str, ...] = (),
    catalog_replace: bool = False,
) -> str:
    """Replaces the rows and schema of ``name`` with ``df``.

    Writes a new version table, then repoints the published view.  If the
    write fails, the name still shows the previous version.  Returns the
    new version's name.  With ``catalog_replace`` the table is replaced in
    one step by ``DataFrameWriterV2.createOrReplace`` instead, for catalogs
    whose table format supports atomic replacement; ``name`` is then a table.
    """
    spark = df.sparkSession
    if catalog_replace:
        writer = df.writeTo(name)
        if partition_by:
            writer = writer.partitionedBy(*[F.col(c) for c in partition_by])
        writer.createOrReplace()
        return name
    version = new_version_name(name)
    writer = df.write.format("parquet").mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(version)
    publish(spark, name, version)
    return version


def scan_source(spark: SparkSession, name: str) -> DataFrame:
    """Resolves a published name and scans it."""
    return spark.table(name)


def materialize_models(
    spark: SparkSession, source: str, models: dict, namespace: str = GOLD
) -> dict[str, str]:
    """Rebuilds every model ``{name: silver -> DataFrame}`` as a full
    replacement of ``namespace.name``.  Returns the published names."""
    silver = scan_source(spark, source)
    published = {}
    for model, build in models.items():
        target = f"{namespace}.{model}"
        replace_table(build(silver), target)
        published[model] = target
    return published
