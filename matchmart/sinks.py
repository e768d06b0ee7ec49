"""Writers: raw appends, JDBC appends, published views and rebuilt tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchmart.operators.flatten import conform_columns


def append_raw(df: DataFrame, path: str, schema: T.StructType) -> int:
    """Append a batch to the raw table stored at ``path``; return the rows written.

    Columns are matched by name and laid out as ``schema`` (never by
    position).  Nothing is deduplicated: appending a batch twice doubles its
    rows and staging hides the copies.  An empty batch writes nothing.  The
    count is taken by an observation of the write itself, not a second job.
    """
    batch = conform_columns(df, schema)
    if batch.isEmpty():
        return 0
    seen = Observation("appended")
    batch.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(path)
    return int(seen.get["rows"])


def append_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    batch_size: int = 1000,
    properties: dict[str, str] | None = None,
) -> int:
    """Append a batch to a table of an external SQL database; return the rows sent.

    Rows go out as parameterised inserts in batches of ``batch_size``; each
    partition commits its own transaction, so the load is at-least-once and
    staging's latest-row rule absorbs a retried partition.  An empty batch
    opens no connection.  A failing write raises.
    """
    if batch_size < 1:
        raise ValueError("batch_size must be positive")
    if df.isEmpty():
        return 0
    seen = Observation("sent")
    props = dict(properties or {})
    (
        df.observe(seen, F.count(F.lit(1)).alias("rows"))
        .write.option("batchsize", str(batch_size))
        .jdbc(url, table, mode="append", properties=props)
    )
    return int(seen.get["rows"])


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    key: str | None = None,
    tasks: int = 8,
) -> DataFrame:
    """Read a JDBC table back, with zone-less timestamps.

    With an integer ``key`` column, each of ``tasks`` tasks reads a range of its
    values; rows without a key go with the first range.
    """
    reader = spark.read.option("preferTimestampNTZ", "true")
    properties = dict(properties or {})
    if key:
        bounds = f"(SELECT MIN({key}) AS LEAST_KEY, MAX({key}) AS GREATEST_KEY FROM {table}) BOUNDS"
        least, greatest = reader.jdbc(url, bounds, properties=properties).first()
        if least is not None and greatest > least:
            return reader.jdbc(url, table, key, int(least), int(greatest) + 1, tasks, properties=properties)
    return reader.jdbc(url, table, properties=properties)


def publish_view(spark: SparkSession, name: str, sql: str) -> DataFrame:
    """Publish ``sql`` as the view ``name`` in the catalog, replacing any earlier definition.

    The view stores its query, not data: each read, in any session, re-resolves
    the tables it names, so rows appended to them later appear in the next read.
    """
    spark.catalog.dropTempView(name)  # one of that name would hide the view
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {sql}")
    return spark.table(name)


def publish_dataframe_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a DataFrame's plan as the temporary view ``name`` (replacing it)."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def write_table_version(df: DataFrame, table: str, location: str) -> str:
    """Write ``df`` as a new, complete version of ``table`` under ``location``; return its folder.

    Nothing reads the folder until :func:`point_table_at` switches the table
    to it, so versions of several tables can be written concurrently.
    """
    target = f"{location.rstrip('/')}/{table.replace('.', '/')}/build={uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(target)
    return target


def point_table_at(spark: SparkSession, table: str, target: str, location: str) -> DataFrame:
    """Switch ``table`` to the version stored at ``target`` in one catalog update."""
    if "." in table:
        database = table.split(".")[0]
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location.rstrip('/')}/{database}'")
    columns = spark.read.parquet(target).dtypes
    if spark.catalog.tableExists(table) and spark.table(table).dtypes != columns:
        spark.sql(f"DROP TABLE {table}")  # the catalog keeps no files of its own
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{target}'")
        spark.sql(f"REFRESH TABLE {table}")
    else:
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{target}'")
    return spark.table(table)


def materialize_table(df: DataFrame, table: str, location: str) -> DataFrame:
    """Rebuild ``table`` in full from ``df`` and return a read of it.

    The rows are written to a new directory under ``location``; only after the
    write succeeds is the table pointed at it, in one catalog update.  A failed
    rebuild therefore leaves the previous contents visible, never a mix, and a
    rebuild never appends.
    """
    target = write_table_version(df, table, location)
    return point_table_at(df.sparkSession, table, target, location)


def materialize_tables(tables: dict[str, DataFrame], location: str) -> dict[str, DataFrame]:
    """Rebuild several independent tables; their writes run as concurrent Spark jobs.

    Each table is written as a new version from its own driver thread (Spark
    schedules jobs from several threads side by side), then all tables are
    switched one after another.  If any write fails, no table is switched.
    """
    from concurrent.futures import ThreadPoolExecutor

    if not tables:
        return {}
    spark = next(iter(tables.values())).sparkSession
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        futures = {name: pool.submit(write_table_version, df, name, location) for name, df in tables.items()}
        targets = {name: f.result() for name, f in futures.items()}
    return {name: point_table_at(spark, name, target, location) for name, target in targets.items()}
