"""Reading the operational tables.

Tables are Parquet folders or files named ``<name>.parquet`` under a base
path, a catalog table, or a JDBC query. Reads are lazy: filters and column
selections applied later reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def read_source(spark: SparkSession, source: str, query: str | None = None,
                fmt: str = "parquet", **options: str) -> DataFrame:
    """Load a whole table or a query result.

    ``fmt="parquet"`` reads a path, ``fmt="table"`` a catalog table and
    ``fmt="jdbc"`` a database table (``source`` is the URL; ``query`` or the
    ``dbtable`` option selects the rows, and ``partitionColumn``,
    ``lowerBound``, ``upperBound`` and ``numPartitions`` split the read).
    """
    if fmt == "table":
        return spark.table(source)
    if fmt == "jdbc":
        reader = spark.read.format("jdbc").option("url", source)
        if query is not None:  # as a table, which Spark can split; the query option cannot be
            reader = reader.option("dbtable", f"({query}) q")
        return reader.options(**options).load()
    return spark.read.format(fmt).options(**options).load(source)


RAW_SERIES_SCHEMA = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("period", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

CSV_SERIES_SCHEMA = T.StructType([
    T.StructField("period", T.StringType()),
    T.StructField("value", T.DoubleType()),
])


def read_series_csv(spark: SparkSession, path: str, series_id: str | None = None) -> DataFrame:
    """Read headed two-column CSV files of ``period,value`` rows as raw series rows.

    The schema is explicit, so caption and blank rows load as rows with a
    NULL or unparseable value instead of failing the read; the ingest step
    drops them. ``series_id`` names the series; by default it is the file name.
    """
    raw = spark.read.csv(path, schema=CSV_SERIES_SCHEMA, header=True, mode="PERMISSIVE")
    sid = F.lit(series_id) if series_id is not None else F.regexp_extract(
        F.input_file_name(), r"([^/]+?)(\.[^./]*)?$", 1)
    return raw.select(sid.alias("series_id"), "period", "value")


def read_raw_series(spark: SparkSession, path: str) -> DataFrame:
    """Read keyed raw series rows (``series_id, period, value``) with an explicit schema."""
    return spark.read.schema(RAW_SERIES_SCHEMA).parquet(path)
