"""Live current state of matches, and live per-tournament counts, from raw rows as a stream.

Rows may arrive in any order and any number of times.  Each micro-batch is merged
into a stored table with the latest row per match, so the answer is the latest row
by load order, not the last to arrive.  The stream's checkpoint records which files
were read; a batch that runs again after a failure changes nothing.  The counts are
taken from the same table, in which a match stands once, with its current status.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.plans.history import LatestState
from matchmart.schemas import FINISHED, NOT_STARTED, RAW_MATCHES, RAW_TABLES
from matchmart.session import stream_table

MATCHES = RAW_TABLES["matches"]


def read_raw_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw match rows of the table at ``source``, a file or a folder of part files."""
    reader = spark.readStream.schema(RAW_MATCHES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return stream_table(reader, spark, source)


def start_latest_matches(stream: DataFrame, state_root: str, checkpoint: str, available_now: bool = True):
    """Keep the latest row per match in the table at ``state_root``."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        LatestState(batch.sparkSession, state_root).merge(batch)

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _consume(
    spark: SparkSession, source: str, state_root: str, checkpoint: str, max_files_per_trigger: int | None
) -> DataFrame:
    """Merge all rows not yet read, then return the state table."""
    query = start_latest_matches(read_raw_stream(spark, source, max_files_per_trigger), state_root, checkpoint)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return LatestState(spark, state_root).read()


def stream_latest_matches(
    spark: SparkSession, source: str, state_root: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Consume all available raw match rows, then return the current row per match."""
    current = _consume(spark, source, state_root, checkpoint, max_files_per_trigger)
    return current.select(*MATCHES.staging_columns)


def counts_by_tournament(current: DataFrame) -> DataFrame:
    """Total, finished and upcoming matches of each tournament that a current match row names.

    The row without a match id names its tournament but isn't counted.
    """
    known = F.col("match_id").isNotNull()
    return current.groupBy("tournament_id").agg(
        F.count("match_id").alias("total_matches"),
        F.count_if(known & (F.col("match_status") == FINISHED)).alias("finished_matches"),
        F.count_if(known & (F.col("match_status") == NOT_STARTED)).alias("upcoming_matches"),
    )


def stream_match_counts(
    spark: SparkSession, source: str, state_root: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Consume all available raw match rows, then return the per-tournament counts."""
    return counts_by_tournament(_consume(spark, source, state_root, checkpoint, max_files_per_trigger))
