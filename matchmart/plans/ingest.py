"""Loads: landed pages into the raw tables, with refused pages quarantined.

A load (scan pages, decode, validate, explode, write) needs no shuffle, so it
scales with the number of executors, and never passes records through the driver.
Decoded pages are kept until both their rows and the refused ones are written.  Raw tables only ever grow: nothing is deduplicated here,
and staging's latest-row rule hides repeated loads.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from matchmart.operators.flatten import decode, flatten_decoded, refused_of_decoded, with_rejection
from matchmart.schemas import ENTITIES, RAW_TABLES
from matchmart.session import path_exists
from matchmart.sinks import append_raw
from matchmart.sources.pages import known_entity
from matchmart.sources.raw import scan_raw

log = logging.getLogger(__name__)

QUARANTINE_COLUMNS = ["page_id", "entity", "page", "per_page", "fetched_at", "reason", "body"]
PAGE_COLUMNS = [c for c in QUARANTINE_COLUMNS if c != "reason"]


@dataclass(frozen=True)
class LoadResult:
    table: str
    rows_appended: int
    pages_rejected: int


class RawStore:
    """Raw tables kept as Parquet folders under ``root``, one per table.

    ``base`` optionally gives the path of an existing history per table (for
    instance a snapshot kept elsewhere); reads return the base rows followed by
    every batch appended under ``root``.
    """

    def __init__(self, spark: SparkSession, root: str, base: Mapping[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = dict(base or {})
        self._written: set[str] = set()

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def quarantine_path(self) -> str:
        return f"{self.root}/_quarantine"

    def append(self, table: str, rows: DataFrame) -> int:
        n = append_raw(rows, self.path(table), RAW_TABLES[table].schema)
        if n:
            self._written.add(table)
        return n

    def read(self, table: str) -> DataFrame:
        spec = RAW_TABLES[table]
        parts = []
        if table in self.base:
            parts.append(scan_raw(self.spark, self.base[table], table))
        if table in self._written or path_exists(self.spark, self.path(table)):
            parts.append(scan_raw(self.spark, self.path(table), table))
        if not parts:
            return self.spark.createDataFrame([], spec.schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def relation(self, table: str) -> str:
        """The table as a relation for Spark SQL, which lists the files anew on every read."""
        if not path_exists(self.spark, self.path(table)):
            self.spark.createDataFrame([], RAW_TABLES[table].schema).write.parquet(self.path(table))
        columns = ", ".join(RAW_TABLES[table].columns)
        paths = [self.base[table]] if table in self.base else []
        parts = [f"SELECT {columns} FROM parquet.`{path}`" for path in (*paths, self.path(table))]
        return f"({' UNION ALL '.join(parts)})"

    def read_all(self) -> dict[str, DataFrame]:
        return {t: self.read(t) for t in RAW_TABLES}


def write_refused(refused: DataFrame, path: str) -> dict[str, int]:
    """Append refused pages to the quarantine; return how many there are per endpoint.

    Pages of endpoints no load handles are counted under ``"unknown"``.
    """
    seen = Observation("refused")
    metrics = [F.count_if(F.col("entity") == e).alias(e) for e in ENTITIES]
    metrics.append(F.count_if(~known_entity()).alias("unknown"))
    refused.select(*QUARANTINE_COLUMNS).observe(seen, *metrics).write.mode("append").parquet(path)
    return {name: int(n) for name, n in seen.get.items()}


def quarantine_by_entity(pages: DataFrame, path: str) -> dict[str, int]:
    """Quarantine the refused ones among the pages; return how many there are per endpoint."""
    return write_refused(with_rejection(pages, PAGE_COLUMNS), path)


@contextmanager
def decoded_pages(pages: DataFrame, entity: str) -> Iterator[DataFrame]:
    """The entity's pages with their bodies read, kept for all steps that need them."""
    decoded = decode(pages, entity, PAGE_COLUMNS).persist()
    try:
        yield decoded
    finally:
        decoded.unpersist()


def ingest_entity(pages: DataFrame, table: str, store: RawStore) -> LoadResult:
    """Load one raw table from the landed pages: append the accepted rows, report the count.

    Refused pages of the table's source endpoint are written to the store's
    quarantine with their reason.  Each body is read once, for both.
    """
    entity = RAW_TABLES[table].source_entity
    with decoded_pages(pages, entity) as decoded:
        appended = store.append(table, flatten_decoded(decoded, table, ids=False))
        refused = write_refused(refused_of_decoded(decoded, entity, PAGE_COLUMNS), store.quarantine_path())[entity]
    log.info("%s: %d rows appended, %d pages refused", table, appended, refused)
    return LoadResult(table, appended, refused)


def ingest_all(pages: DataFrame, store: RawStore) -> list[LoadResult]:
    """The five loads, each independent: a refused page only withholds its own rows.

    The tables are written as concurrent Spark jobs, then all refused pages at once,
    including those of endpoints that no load handles.  Each body is read once.
    """
    with ExitStack() as kept:
        decoded = {entity: kept.enter_context(decoded_pages(pages, entity)) for entity in ENTITIES}

        def load(table: str) -> int:
            return store.append(table, flatten_decoded(decoded[RAW_TABLES[table].source_entity], table, ids=False))

        with ThreadPoolExecutor(max_workers=len(RAW_TABLES)) as pool:
            appended = dict(zip(RAW_TABLES, pool.map(load, RAW_TABLES), strict=True))
        unknown = pages.where(~known_entity()).select(*PAGE_COLUMNS, F.lit("unknown_entity").alias("reason"))
        refused = [refused_of_decoded(frame, entity, PAGE_COLUMNS) for entity, frame in decoded.items()]
        counts = write_refused(reduce(DataFrame.union, [*refused, unknown]), store.quarantine_path())
    results = [LoadResult(table, appended[table], counts[spec.source_entity]) for table, spec in RAW_TABLES.items()]
    for result in results:
        log.info("%s: %d rows appended, %d pages refused", result.table, result.rows_appended, result.pages_rejected)
    return results


def load_report(spark: SparkSession, results: Iterable[LoadResult]) -> DataFrame:
    """(table_name, row_count, rejected_pages) per load, as a small DataFrame."""
    return spark.createDataFrame(
        [(r.table, r.rows_appended, r.pages_rejected) for r in results],
        "table_name string, row_count bigint, rejected_pages bigint",
    )
