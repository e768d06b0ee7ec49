"""The warehouse refresh and the daily run.

Order: staging views, the side view, then the seven tables (dimensions and
facts before the marts that read them), then the 23 checks on what was
published.  Checks never hold back a table; a run can be asked to raise after
publishing when one fails.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.functions import timestamp_ntz_literal
from matchmart.operators.sides import int_match_opponents_sql
from matchmart.operators.quality import check_suite, raise_on_failures
from matchmart.plans.ingest import RawStore, ingest_all
from matchmart.plans.models import DIMENSIONS, MARTS, STAGING, Models, staging_view_sql
from matchmart.schemas import RAW_TABLES
from matchmart.sinks import materialize_tables, publish_dataframe_view, publish_view



def publish_models(
    spark: SparkSession,
    raw: Mapping[str, DataFrame],
    warehouse_root: str,
    database: str = "analytics",
    view_sources: Mapping[str, str] | None = None,
) -> dict[str, DataFrame]:
    """Rebuild every model from ``raw``; return reads of the published views and tables.

    Staging and the side view are published as views; dimensions,
    facts and marts are rebuilt in full as tables of ``database`` stored under
    ``warehouse_root``.  Each table is written once and later models read the
    written table.  The five dimensions and facts are independent and are written
    as concurrent jobs, then the two marts, which read them.

    ``view_sources`` names each raw table as a relation Spark SQL resolves (a
    catalog table, ``parquet.`path``` or a subquery); the staging views are then
    SQL text over it, kept in the catalog, and see rows appended after the refresh.
    Without it they are temporary views of the ``raw`` DataFrames of this run.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{warehouse_root.rstrip('/')}/{database}'")
    models = Models(raw)
    for view, name in STAGING.items():
        if view_sources and name in view_sources:
            publish_view(spark, view, staging_view_sql(name, view_sources[name]))
        else:
            publish_dataframe_view(models[view], view)
    for stage in (tuple(DIMENSIONS), MARTS):
        built = materialize_tables({f"{database}.{t}": models[t] for t in stage}, warehouse_root)
        for t in stage:
            models.use(t, built[f"{database}.{t}"])
        if "fact_matches" in stage:
            publish_view(spark, "int_match_opponents", int_match_opponents_sql(f"{database}.fact_matches"))
    views = {view: spark.table(view) for view in (*STAGING, "int_match_opponents")}
    return views | {t: spark.table(f"{database}.{t}") for t in (*DIMENSIONS, *MARTS)}


def refresh_warehouse(
    spark: SparkSession,
    raw: Mapping[str, DataFrame],
    warehouse_root: str,
    database: str = "analytics",
    fail_on_check: bool = False,
    view_sources: Mapping[str, str] | None = None,
) -> DataFrame:
    """Publish every model, then return the report of the checks on what was published.

    With ``fail_on_check`` a failing check raises; the tables stay published.
    """
    report = check_suite(publish_models(spark, raw, warehouse_root, database, view_sources))
    if fail_on_check:
        raise_on_failures(report.collect())
    return report


def daily_run(
    spark: SparkSession,
    pages: DataFrame,
    store: RawStore,
    warehouse_root: str,
    database: str = "analytics",
    fail_on_check: bool = False,
    fetched_since=None,
) -> DataFrame:
    """Append the five loads of the landed pages to the raw tables, then refresh.

    Missed days are not replayed: the run loads exactly the pages it is given,
    or with ``fetched_since`` only those fetched at or after that time (a
    filter the Parquet scan applies).  Because staging keeps the latest row per
    key, running it twice on the same pages leaves the marts and the report
    unchanged.
    """
    if fetched_since is not None:
        pages = pages.where(F.col("fetched_at") >= timestamp_ntz_literal(fetched_since))
    ingest_all(pages, store)
    sources = {name: store.relation(name) for name in RAW_TABLES}
    return refresh_warehouse(spark, store.read_all(), warehouse_root, database, fail_on_check, sources)
