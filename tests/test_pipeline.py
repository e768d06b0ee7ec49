"""The daily run end to end on small made-up pages and raw history."""

import datetime as dt
import json

from matchmart.plans.ingest import RawStore
from matchmart.plans.refresh import daily_run
from matchmart.schemas import API_PAGES
from tests.rows import LOAD_1, match, raw


def _pages(spark):
    fetched = dt.datetime(2024, 1, 5)
    rows = [
        (1, "teams", 1, 50, fetched, json.dumps([{"id": 10, "name": "A", "acronym": "AA"}, {"id": 20, "name": "B"}])),
        (2, "tournaments", 1, 50, fetched, json.dumps([{"id": 1, "name": "Cup", "teams": [{"id": 10}, {"id": 20}]}])),
        (3, "matches", 1, 50, fetched, json.dumps([
            {"id": 100, "status": "finished", "tournament": {"id": 1}, "winner": {"id": 10},
             "opponents": [{"opponent": {"id": 10, "name": "A"}}, {"opponent": {"id": 20, "name": "B"}}]},
        ])),
        (4, "leagues", 1, 50, fetched, json.dumps([{"id": 7, "name": "L"}])),
        (5, "matches", 2, 50, fetched, '{"error": "Too many requests"}'),
    ]
    return spark.createDataFrame(rows, API_PAGES)


def _stored(tables, folder):
    """Write each table and return its path."""
    for name, rows in tables.items():
        rows.write.parquet(f"{folder}/base/{name}")
    return {name: f"{folder}/base/{name}" for name in tables}


def test_failing_checks_raise_after_publishing(spark, scratch_dir):
    import pytest

    from matchmart.operators.quality import ChecksFailed

    base = {
        "leagues": raw(spark, "leagues", []),
        "tournaments": raw(spark, "tournaments", []),
        "teams": raw(spark, "teams", [{"team_id": None, "team_name": "no id", "ingested_at": LOAD_1, "_ingest_seq": 0}]),
        "tournament_rosters": raw(spark, "tournament_rosters", []),
        "matches": raw(spark, "matches", []),
    }
    store = RawStore(spark, f"{scratch_dir}/raw", _stored(base, scratch_dir))
    with pytest.raises(ChecksFailed):
        daily_run(spark, _pages(spark), store, f"{scratch_dir}/wh", database="analytics_fail", fail_on_check=True)
    assert spark.table("analytics_fail.dim_teams").count() == 3, "tables are published before the checks run"


def test_daily_run_loads_only_pages_fetched_since(spark, scratch_dir):
    base = {name: raw(spark, name, []) for name in ("leagues", "tournaments", "teams", "tournament_rosters", "matches")}
    store = RawStore(spark, f"{scratch_dir}/raw", _stored(base, scratch_dir))
    daily_run(spark, _pages(spark), store, f"{scratch_dir}/wh", database="analytics_since", fetched_since="2024-01-06 00:00:00")
    assert store.read("teams").count() == 0
    daily_run(spark, _pages(spark), store, f"{scratch_dir}/wh", database="analytics_since", fetched_since="2024-01-05 00:00:00")
    assert store.read("teams").count() == 2


def test_ingest_all_counts_refused_pages_per_endpoint(spark, scratch_dir):
    from matchmart.plans.ingest import ingest_all, quarantine_by_entity

    fetched = dt.datetime(2024, 1, 5)
    extra = spark.createDataFrame(
        [
            (6, "series", 1, 50, fetched, "[]"),
            (7, "tournaments", 1, 50, fetched, json.dumps([{"id": 1, "teams": [{"id": "x"}]}])),
        ],
        API_PAGES,
    )
    pages = _pages(spark).unionByName(extra)
    store = RawStore(spark, f"{scratch_dir}/raw")
    results = {r.table: (r.rows_appended, r.pages_rejected) for r in ingest_all(pages, store)}
    assert results["matches"] == (1, 1)
    assert results["tournaments"] == (2, 1), "the bad team id refuses the roster rows only"
    assert results["tournament_rosters"] == (2, 1)
    assert results["teams"] == (2, 0)
    counts = quarantine_by_entity(pages, f"{scratch_dir}/again")
    assert counts == {"leagues": 0, "tournaments": 1, "teams": 0, "matches": 1, "unknown": 1}


def test_bodies_are_decoded_once_for_rows_and_quarantine(spark):
    from matchmart.operators.flatten import flatten_decoded, refused_of_decoded
    from matchmart.plans.ingest import PAGE_COLUMNS, decoded_pages

    with decoded_pages(_pages(spark), "matches") as decoded:
        for rows in (flatten_decoded(decoded, "matches"), refused_of_decoded(decoded, "matches", PAGE_COLUMNS)):
            plan = rows._jdf.queryExecution().executedPlan().toString()
            read, cached = plan.split("InMemoryRelation", 1)
            assert "from_json" not in read and cached.count("from_json") == 1
