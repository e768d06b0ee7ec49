"""Current state without rescanning history, and the state as of a past time."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.functions import timestamp_ntz_literal
from matchmart.operators.latest import latest_per_key
from matchmart.schemas import RAW_TABLES
from matchmart.session import child_names, path_exists


def _ts(value: dt.datetime | str):
    return timestamp_ntz_literal(value)


def matches_as_of(raw_matches: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """The match fact as a run at ``as_of`` saw it: latest row per match among rows loaded by then.

    The load-time filter is pushed into the Parquet scan.
    """
    spec = RAW_TABLES["matches"]
    loaded = raw_matches.select(*spec.columns).where(F.col("ingested_at") <= _ts(as_of))
    return latest_per_key(loaded, spec.keys).select(*spec.model_columns)


class LatestState:
    """The latest row per key of a raw table, stored and kept up to date by merges.

    Each merge writes the whole table anew, in a folder of its own.  Readers take the
    newest one that was written to the end, so a merge that failed leaves the table as it
    was.  One writer at a time; older folders may be deleted when no reader uses them.
    """

    def __init__(self, spark: SparkSession, path: str, table: str = "matches"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.spec = RAW_TABLES[table]

    def read(self) -> DataFrame:
        """The current row of each key, with all raw columns; no rows before the first merge."""
        for name in sorted(child_names(self.spark, self.path), reverse=True):
            if path_exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                return self.spark.read.schema(self.spec.schema).parquet(f"{self.path}/{name}")
        return self.spark.createDataFrame([], self.spec.schema)

    def merge(self, batch: DataFrame) -> None:
        """Merge a batch of raw rows: each key in it keeps its latest row, stored or new.

        An older late row never replaces a newer stored one, and a batch merged again
        changes nothing.
        """
        rows = self.read().unionByName(batch.select(*self.spec.columns))
        number = len(child_names(self.spark, self.path))
        latest_per_key(rows, self.spec.keys).write.parquet(f"{self.path}/{number:08}-{uuid.uuid4().hex}")


def upsert_latest_state(
    spark: SparkSession, raw_matches: DataFrame, path: str, cutoff: dt.datetime | str
) -> DataFrame:
    """Store the state of rows loaded before ``cutoff``, merge the rest as a batch, read it back."""
    state = LatestState(spark, path)
    state.merge(raw_matches.where(F.col("ingested_at") < _ts(cutoff)))
    state.merge(raw_matches.where(F.col("ingested_at") >= _ts(cutoff)))
    return state.read()
