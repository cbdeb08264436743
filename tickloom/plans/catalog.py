"""Register the lakehouse tables and views in the session catalog for SQL access."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom import layouts
from tickloom.models.messages import bronze_view_sql
from tickloom.models.staging import staging_view_sql
from tickloom.plans.build import Lakehouse, ModelResult, refresh
from tickloom.plans.incremental import GOLD_MODELS
from tickloom.settings import Settings
from tickloom.sources import filesystem
from tickloom.sources.bronze import scan_options, sql_text

TABLES = (layouts.QUARANTINE, layouts.SILVER, *(model.layout for model in GOLD_MODELS))
OBJECTS = ("bronze", "staging", *(layout.name for layout in TABLES))

_EXTERNAL_FILES = "tickloom.externalFiles"


def sql_name(*parts: str) -> str:
    """Return a qualified SQL identifier with each part quoted."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _location_sql(spark: SparkSession, path: str) -> str:
    return f"LOCATION {sql_text(filesystem.qualify_path(spark, path))}"


def object_kinds(spark: SparkSession, database: str) -> dict[str, str]:
    """Map each of the ``OBJECTS`` that exists in the database to its object type.

    EXTERNAL reads externally written files, VIEW stores no data, and TABLE is materialized.
    """
    if not spark.catalog.databaseExists(sql_name(database)):
        return {}

    def get_kind(name: str) -> str:
        if spark.catalog.getTable(name).tableType != "VIEW":
            return "TABLE"
        properties = dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect())
        return "EXTERNAL" if _EXTERNAL_FILES in properties else "VIEW"

    full_names = {name: sql_name(database, name) for name in OBJECTS}
    return {
        name: get_kind(full_name)
        for name, full_name in full_names.items()
        if spark.catalog.tableExists(full_name)
    }


def register_sources(
    lake: Lakehouse, database: str, settings: Settings = Settings()
) -> None:
    """Create the database and the bronze and staging views if missing. No files are copied.

    Bronze is a view over its directory path, which Spark relists on every query. A catalog table
    would cache its first file listing for the whole session and treat malformed lines as rows.
    """
    spark = lake.spark
    bronze = sql_name(database, "bronze")
    staging = sql_name(database, "staging")
    location = _location_sql(spark, lake.tables_dir)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {sql_name(database)} {location}")
    filesystem.make_folder(spark, lake.bronze_dir)
    bronze_path = filesystem.qualify_path(spark, lake.bronze_dir)
    options = scan_options(settings.bronze.file_pattern).items()
    source_sql = f"""{sql_name("text", filesystem.escape_glob(bronze_path))}
                WITH ({", ".join(f"{name} = {sql_text(value)}" for name, value in options)})"""
    spark.sql(f"""CREATE VIEW IF NOT EXISTS {bronze}
            TBLPROPERTIES ('{_EXTERNAL_FILES}' = {sql_text(bronze_path)})
            AS {bronze_view_sql(f"(SELECT value AS line FROM {source_sql})")}""")
    spark.sql(f"CREATE VIEW IF NOT EXISTS {staging} AS {staging_view_sql(bronze)}")


def register_tables(lake: Lakehouse, database: str) -> None:
    """Register any built tables missing from the catalog, and discover new partitions."""
    spark = lake.spark
    for layout in TABLES:
        name = sql_name(database, layout.name)
        path = lake.table(layout).path
        spark.sql(f"""CREATE TABLE IF NOT EXISTS {name} ({layout.schema}) USING parquet
                PARTITIONED BY ({layout.partition_by}) {_location_sql(spark, path)}""")
        spark.catalog.recoverPartitions(name)


def bootstrap(
    lake: Lakehouse,
    database: str,
    settings: Settings = Settings(),
    listed_pairs: DataFrame | None = None,
) -> list[ModelResult]:
    """Create missing catalog objects and run a full refresh. Idempotent; build errors propagate."""
    register_sources(lake, database, settings)
    results = refresh(lake, settings, listed_pairs, full_refresh=True)
    register_tables(lake, database)
    return results
