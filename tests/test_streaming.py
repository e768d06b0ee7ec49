"""Streams fed in several runs, stopped and restarted from their checkpoints."""

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Window
from pyspark.sql import functions as F

from matchmart import jobs
from matchmart.operators.flatten import flatten_pages
from matchmart.schemas import API_PAGES, RAW_TABLES
from matchmart.sources.pages import read_pages
from matchmart.streaming.ingest import ingest_recurring, read_stream_raw
from matchmart.streaming.state import stream_latest_matches, stream_match_counts
from tests.conftest import assert_same_rows, data_dir


def _land(df, folder, name):
    """Land one file, as a loader drops files into the watched folder."""
    os.makedirs(folder, exist_ok=True)
    table = pa.Table.from_pylist([r.asDict() for r in df.collect()], schema=_arrow_schema(df))
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


def _arrow_schema(df):
    types = {"bigint": pa.int64(), "string": pa.string(), "timestamp_ntz": pa.timestamp("us")}
    return pa.schema([(f.name, types[f.dataType.simpleString()]) for f in df.schema.fields])


def _split(df, order_col, parts):
    ranked = df.withColumn("_r", F.ntile(parts).over(Window.orderBy(order_col)))
    return [ranked.where(F.col("_r") == i + 1).drop("_r") for i in range(parts)]


def test_page_stream_restarts_load_each_page_once(spark, scratch_dir):
    pages = read_pages(spark, f"{data_dir('sf0.01')}/api_pages.parquet")
    # Made-up dirty pages, so the quarantine has work.
    dirty = spark.createDataFrame(
        [
            (900001, "teams", 1, 50, dt.datetime(2025, 1, 1), '{"error": "Too many requests"}'),
            (900002, "matches", 1, 50, dt.datetime(2025, 1, 1), json.dumps([{"id": "x"}])),
            (900003, "series", 1, 50, dt.datetime(2025, 1, 1), "[]"),
        ],
        API_PAGES,
    )
    landing = f"{scratch_dir}/landing"
    raw_root = f"{scratch_dir}/raw"
    ckpt = f"{scratch_dir}/ckpt"
    parts = _split(pages, "page_id", 3)
    _land(parts[0], landing, "part0")
    ingest_recurring(spark, landing, raw_root, ckpt, max_files_per_trigger=1)
    _land(parts[1], landing, "part1")
    _land(dirty, landing, "part2")
    ingest_recurring(spark, landing, raw_root, ckpt, max_files_per_trigger=1)
    _land(parts[2], landing, "part3")
    ingest_recurring(spark, landing, raw_root, ckpt, max_files_per_trigger=1)
    report = ingest_recurring(spark, landing, raw_root, ckpt)
    everything = pages.unionByName(dirty)
    for table in RAW_TABLES:
        assert_same_rows(read_stream_raw(spark, raw_root, table), flatten_pages(everything, table, ids=False).collect())
    rep = {r.table_name: (r.row_count, r.rejected_pages) for r in report.collect()}
    assert rep["teams"][1] == 1 and rep["matches"][1] == 1


def test_jobs_read_a_table_from_one_file_or_many(spark, scratch_dir):
    tables = data_dir("sf0.001")
    for name in ("api_pages", "raw_matches"):
        spark.read.parquet(f"{tables}/{name}.parquet").repartition(3).write.parquet(f"{scratch_dir}/{name}.parquet")
    for job in (jobs.ingest_recurring, jobs.stream_latest_matches, jobs.stream_match_counts):
        expected = job(spark, tables).collect()
        assert expected
        assert_same_rows(job(spark, scratch_dir), expected)
