"""Publishing to catalog tables.

Readers of a published table should see all rows of a publication or none, and
a job that stops halfway and runs again should leave no second copy. Parquet
tables have no transactions, but the catalog changes one entry at a time. So
every writer here first writes the rows to a folder of their own, where nobody
reads, and then makes them visible with a single change in the catalog:

* ``publish_partition`` points one partition at the new folder. The partition
  names the publication, so running it again replaces it.
* ``replace_table`` points the whole table at the new folder.

Folders that are no longer in use stay, so that queries which already read them
can finish; clearing them is left to the owner of the storage. One writer for
each table is assumed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def open_database(spark: SparkSession, name: str, folder: str) -> str:
    """Create the database with its tables under ``folder``, unless it exists; returns its name."""
    if not spark.catalog.databaseExists(name):
        spark.sql(f"CREATE DATABASE `{name}` LOCATION '{folder}'")
    return name


def _new_folder(spark: SparkSession, table: str) -> str:
    """A folder that nothing uses yet, in the database of the table."""
    database, name = table.split(".")
    root = spark.sql(f"DESCRIBE DATABASE `{database}`").filter("info_name = 'Location'").first()["info_value"]
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def create_table(rows: DataFrame, table: str, partition_by: list[str] | None = None) -> None:
    """Create ``database.table`` from the rows, unless it exists."""
    spark = rows.sparkSession
    if not spark.catalog.tableExists(table):
        writer = rows.write.format("parquet").option("path", _new_folder(spark, table))
        (writer.partitionBy(*partition_by) if partition_by else writer).saveAsTable(table)


def append(rows: DataFrame, table: str) -> None:
    """Append rows by column name. Complete at once only if they fit one file, like a log entry."""
    spark = rows.sparkSession
    rows.select(*spark.table(table).columns).coalesce(1).write.insertInto(table)


def publish_partition(rows: DataFrame, table: str, partition: dict[str, int]) -> None:
    """Make the rows the content of one partition, whose values they need not hold themselves."""
    spark = rows.sparkSession
    folder = _new_folder(spark, table)
    columns = [F.col(f.name).cast(f.dataType) for f in spark.table(table).schema if f.name not in partition]
    rows.select(*columns).write.parquet(folder)
    spec = ", ".join(f"`{name}` = {value}" for name, value in partition.items())
    known = spark.sql(f"SHOW PARTITIONS {table} PARTITION ({spec})").count()
    spark.sql(f"ALTER TABLE {table} PARTITION ({spec}) SET LOCATION '{folder}'" if known
              else f"ALTER TABLE {table} ADD PARTITION ({spec}) LOCATION '{folder}'")
    spark.catalog.refreshTable(table)


def replace_table(rows: DataFrame, table: str) -> None:
    """Make the rows the whole content of an unpartitioned table, creating it if needed."""
    spark = rows.sparkSession
    if not spark.catalog.tableExists(table):
        return create_table(rows, table)
    folder = _new_folder(spark, table)
    columns = [F.col(f.name).cast(f.dataType) for f in spark.table(table).schema]
    rows.select(*columns).write.parquet(folder)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(table)
