"""What the jobs leave in the catalog, and checks that look at it."""

import json
import os

import pytest

from matchmart import jobs, sinks
from matchmart.operators.quality import ChecksFailed, check_suite
from matchmart.plans import refresh, reports
from matchmart.schemas import API_PAGES
from tests.conftest import assert_same_rows, bag, data_dir

TABLES = data_dir("sf0.001")


@pytest.mark.parametrize("name", ["dim_teams", "fact_matches", "mart_tournament_activity", "dim_teams_history"])
def test_models_are_stored_once(spark, name):
    first = bag(getattr(jobs, name)(spark, TABLES).collect())
    assert bag(spark.table(f"analytics.{name}").collect()) == first
    getattr(jobs, name)(spark, TABLES)
    assert bag(spark.table(f"analytics.{name}").collect()) == first


def test_sides_are_a_view(spark):
    assert_same_rows(jobs.int_match_opponents(spark, TABLES), spark.table("int_match_opponents").collect())


def test_a_rebuild_may_change_the_columns(spark, scratch_dir):
    sinks.materialize_table(spark.range(3), "analytics.changing", scratch_dir)
    rebuilt = sinks.materialize_table(spark.range(2).selectExpr("id", "'x' AS more"), "analytics.changing", scratch_dir)
    assert [tuple(r) for r in rebuilt.orderBy("id").collect()] == [(0, "x"), (1, "x")]


def test_checks_and_counts_see_the_published_objects(spark, scratch_dir):
    raw = jobs.raw_tables(spark, TABLES)
    built = refresh.publish_models(spark, raw, scratch_dir, database="analytics_broken")
    failures = {(r.model, r.column_name, r.check_name): r.failures for r in check_suite(built).collect()}
    spark.table("stg_teams").union(spark.table("stg_teams")).createOrReplaceTempView("stg_teams")
    broken = check_suite(built | {"stg_teams": spark.table("stg_teams")}).collect()
    changed = {r.model for r in broken if r.failures != failures[r.model, r.column_name, r.check_name]}
    assert changed == {"stg_teams"}
    fewer = built | {"dim_teams": built["dim_teams"].limit(1)}
    counts = {name: rows.count() for layer, name, rows in reports.layer_tables(raw, fewer) if layer == "analytics"}
    assert counts["dim_teams"] == 1 and counts["fact_matches"] == built["fact_matches"].count()


def test_a_failing_check_can_stop_the_job(spark):
    failing = [r for r in jobs.check_suite(spark, TABLES).collect() if not r.passed]
    if failing:
        with pytest.raises(ChecksFailed):
            jobs.check_suite(spark, TABLES, fail_on_check=True)


def test_views_of_the_daily_run_show_later_rows(spark, scratch_dir):
    for name in os.listdir(TABLES):
        if name.startswith(("raw_", "api_")):
            spark.read.parquet(f"{TABLES}/{name}").write.parquet(f"{scratch_dir}/{name}")
    jobs.daily_run(spark, scratch_dir)
    before = spark.table("stg_teams").count()
    row = spark.read.parquet(f"{scratch_dir}/raw_teams.parquet").limit(1).selectExpr("* EXCEPT (team_id)", "987654321L AS team_id")
    row.write.mode("append").parquet(f"{scratch_dir}/raw_teams.parquet")
    assert spark.table("stg_teams").count() == before + 1


def test_scan_keeps_records_that_a_failed_refetch_hides(spark, scratch_dir):
    def page(number, entity, size, minute, body):
        return (number, entity, 1, size, f"2025-01-01 00:{minute:02}:00", body)

    rows = [
        page(1, "teams", 50, 1, json.dumps([{"id": 1}])),
        page(2, "teams", 50, 2, json.dumps([{"id": 1}, {"id": 2}])),
        page(3, "teams", 50, 3, '{"error": "made up"}'),
        page(4, "teams", 7, 1, json.dumps([{"id": 3}])),
    ]
    names = [f.name for f in API_PAGES.fields]
    pages = spark.createDataFrame(rows, names)
    pages.selectExpr(*[f"CAST({f.name} AS {f.dataType.simpleString()})" for f in API_PAGES.fields]).write.parquet(
        f"{scratch_dir}/api_pages.parquet"
    )
    found = jobs.scan_paged_api(spark, scratch_dir).collect()
    assert sorted((r.per_page, r.position, r.record_id) for r in found) == [(7, 0, 3), (50, 0, 1), (50, 1, 2)]
