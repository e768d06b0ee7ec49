"""Recurring loads: landed pages read as a stream feed the five raw tables.

The page files are a file stream source with an explicit schema; the
checkpoint records which files each micro-batch took, so a restart neither
skips nor repeats a page.  Each micro-batch runs the same five loads as the
batch jobs and writes them with :func:`write_batch`, which makes the sink
exactly-once.  The stream is stateless: staging applies the latest-row rule
when the raw tables are read.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.operators.flatten import flatten_pages, with_rejection
from matchmart.schemas import API_PAGES, RAW_TABLES
from matchmart.session import path_exists, stream_table
from matchmart.streaming.sinks import write_batch

QUARANTINE = "_quarantine"


def _load_batch(raw_root: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            parts = {table: flatten_pages(batch, table, ids=False) for table in RAW_TABLES}
            parts[QUARANTINE] = with_rejection(batch, batch.columns)
            with ThreadPoolExecutor(max_workers=len(parts)) as pool:  # separate tables, concurrent jobs
                written = [pool.submit(write_batch, rows, f"{raw_root}/{name}", batch_id) for name, rows in parts.items()]
            for one in written:
                one.result()
        finally:
            batch.unpersist()

    return run


def start_page_stream(
    spark: SparkSession,
    source: str,
    raw_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the stream from the page table at ``source`` into raw tables under ``raw_root``.

    ``source`` is a file or a folder that part files are added to.
    """
    reader = spark.readStream.schema(API_PAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    pages = stream_table(reader, spark, source)
    writer = pages.writeStream.foreachBatch(_load_batch(raw_root.rstrip("/"))).option(
        "checkpointLocation", checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_stream_raw(spark: SparkSession, raw_root: str, table: str) -> DataFrame:
    """A raw table written by the stream: the union of its committed micro-batches."""
    spec = RAW_TABLES[table]
    path = f"{raw_root.rstrip('/')}/{table}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], spec.schema)
    return spark.read.schema(spec.schema).parquet(path).select(*spec.columns)


def stream_load_report(spark: SparkSession, raw_root: str) -> DataFrame:
    """(table_name, row_count, rejected_pages) over everything the stream has loaded."""
    root = raw_root.rstrip("/")
    quarantined = f"{root}/{QUARANTINE}"
    pages = (
        spark.read.schema(API_PAGES).parquet(quarantined)
        if path_exists(spark, quarantined)
        else spark.createDataFrame([], API_PAGES)
    )
    refused = (
        pages.groupBy("entity")
        .agg(F.count_distinct("page_id").alias("rejected_pages"))
    )
    rows = None
    for table in RAW_TABLES:
        part = read_stream_raw(spark, root, table).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(table).alias("table_name"), "row_count"
        )
        rows = part if rows is None else rows.unionByName(part)
    sources = spark.createDataFrame(
        [(t, spec.source_entity) for t, spec in RAW_TABLES.items()], "table_name string, entity string"
    )
    return (
        rows.join(sources, "table_name")
        .join(refused, "entity", "left")
        .select("table_name", "row_count", F.coalesce("rejected_pages", F.lit(0)).alias("rejected_pages"))
    )


def ingest_recurring(
    spark: SparkSession,
    source: str,
    raw_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Consume every landed page not yet loaded, then report the raw tables' totals."""
    query = start_page_stream(
        spark, source, raw_root, checkpoint, max_files_per_trigger, True
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return stream_load_report(spark, raw_root)
