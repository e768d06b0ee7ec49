"""Raw tables: declared schemas, explicit-column reads and creation."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyarrow.parquet import read_schema
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from matchmart.schemas import RAW_TABLES, RawTable


class MissingColumnError(ValueError):
    """A stored table lacks a column its declaration requires."""


def raw_spec(name: str) -> RawTable:
    try:
        return RAW_TABLES[name]
    except KeyError:
        raise ValueError(f"unknown raw table {name!r}; expected one of {sorted(RAW_TABLES)}") from None


def _check_columns(found: T.StructType, declared: T.StructType, where: str) -> None:
    have = {f.name: f.dataType for f in found.fields}
    missing = [f.name for f in declared.fields if f.name not in have]
    if missing:
        raise MissingColumnError(f"{where} lacks declared columns {missing}")
    wrong = [
        f"{f.name}: {have[f.name].simpleString()} (declared {f.dataType.simpleString()})"
        for f in declared.fields
        if have[f.name] != f.dataType
    ]
    if wrong:
        raise MissingColumnError(f"{where} has columns of another type: {wrong}")


def _incomplete_files(spark: SparkSession, files: list[str], columns: list[str]) -> list[str]:
    """Which of the Parquet files lack one of the columns; a Spark job reads their footers."""

    def incomplete(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lacking = []
            for uri in batch["file"]:
                store, path = fs.FileSystem.from_uri(uri)
                if not set(columns) <= set(read_schema(path, filesystem=store).names):
                    lacking.append(uri)
            yield pd.DataFrame({"file": lacking}, dtype=object)

    tasks = min(len(files), spark.sparkContext.defaultParallelism)
    listed = spark.createDataFrame([(file,) for file in files], "file string").repartition(tasks)
    return [row.file for row in listed.mapInPandas(incomplete, "file string").limit(10).collect()]


def scan_raw(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the raw table ``name`` stored at ``path`` with its declared column list.

    The declared schema is applied to the scan, so nothing is inferred from
    the files beyond a check of their footers.  Spark reads a column that a
    file lacks as NULL; here, one that any file lacks raises instead.
    """
    spec = raw_spec(name)
    found = spark.read.parquet(path)
    _check_columns(found.schema, spec.schema, path)
    files = found.inputFiles()
    if len(files) > 1:
        incomplete = _incomplete_files(spark, files, spec.columns)
        if incomplete:
            raise MissingColumnError(f"{path} has files that lack declared columns, among them {sorted(incomplete)}")
    return spark.read.schema(spec.schema).parquet(path).select(*spec.columns)


def create_raw_tables(
    spark: SparkSession,
    location: str,
    database: str = "raw",
    analytics_database: str | None = None,
) -> list[str]:
    """Create the raw namespace and its five typed, empty Parquet tables; safe to repeat.

    With ``analytics_database`` the namespace the refresh publishes into is
    created as well, next to the raw one.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    if analytics_database:
        parent = location.rstrip("/").rsplit("/", 1)[0]
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {analytics_database} LOCATION '{parent}/{analytics_database}'"
        )
    names = []
    for name, spec in RAW_TABLES.items():
        cols = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in spec.schema.fields)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {database}.{name} ({cols}) USING parquet "
            f"LOCATION '{location}/{name}'"
        )
        names.append(f"{database}.{name}")
    return names
