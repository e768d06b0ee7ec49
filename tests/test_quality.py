"""Data checks report exact counts on dirty models (values made up for the tests)."""

import pytest

from matchmart.operators.quality import (
    ModelChecks,
    check_not_empty,
    check_not_null,
    check_suite,
    check_unique,
    evaluate_model_checks,
    table_row_counts,
)
from matchmart.plans.reports import duplicate_load_report, raw_load_summary, stale_match_versions
from tests.rows import LOAD_1, LOAD_2, match, raw


def test_unique_and_not_null_counts(spark):
    df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (1, "c"), (2, None), (2, "x"), (3, ""), (None, "n"), (None, "m")],
        "k long, name string",
    )
    assert sorted(tuple(r) for r in check_unique(df, "k").collect()) == [(1, 3), (2, 2)]
    nulls = {r.column_name: r.null_rows for r in check_not_null(df).collect()}
    assert nulls == {"k": 2, "name": 1}
    report = {
        (r.column_name, r.check_name): (r.failures, r.passed)
        for r in evaluate_model_checks(df, ModelChecks("m", ("k",), ("k", "name"))).collect()
    }
    assert report == {("k", "unique"): (2, False), ("k", "not_null"): (2, False), ("name", "not_null"): (1, False)}


def test_not_empty_and_row_counts(spark):
    df = spark.createDataFrame([(1,), (1,)], "a long")
    empty = spark.createDataFrame([], "a long")
    tables = [("raw", "x", df), ("analytics", "y", empty)]
    assert {r.table_name: r.has_rows for r in check_not_empty(tables).collect()} == {"x": True, "y": False}
    assert {r.table_name: r.row_count for r in table_row_counts(tables).collect()} == {"x": 2, "y": 0}


def test_duplicate_load_report(spark):
    t = {
        "leagues": raw(spark, "leagues", [
            {"league_id": 1, "league_name": "a", "ingested_at": LOAD_1, "_ingest_seq": 0},
            {"league_id": 1, "league_name": "a", "ingested_at": LOAD_1, "_ingest_seq": 0},
            {"league_id": 1, "league_name": "b", "ingested_at": LOAD_2, "_ingest_seq": 0},
            {"league_id": None, "league_name": "n", "ingested_at": LOAD_2, "_ingest_seq": 1},
            {"league_id": None, "league_name": "n", "ingested_at": LOAD_2, "_ingest_seq": 1},
        ]),
    }
    for name in ("tournaments", "teams", "matches", "tournament_rosters"):
        t[name] = raw(spark, name, [])
    rep = {r.table_name: tuple(r)[1:] for r in duplicate_load_report(t).collect()}
    assert rep["raw_leagues"] == (5, 3, 2, 2, 1)
    assert rep["raw_matches"] == (0, 0, 0, 0, 0)
    summary = {(r.table_name, str(r.load_date)): tuple(r)[2:] for r in raw_load_summary(t).collect()}
    assert summary == {("raw_leagues", "2024-01-01"): (2, 1, 0), ("raw_leagues", "2024-01-02"): (3, 1, 2)}


def test_stale_versions(spark):
    import datetime as dt

    rows = raw(
        spark,
        "matches",
        [
            match(1, LOAD_1, 1, "finished", 1, 2, 1, modified_at=dt.datetime(2024, 5, 2)),
            match(1, LOAD_2, 1, "not_started", 1, 2, None, modified_at=dt.datetime(2024, 5, 1)),
            match(2, LOAD_1, 1, "finished", 1, 2, 1, modified_at=dt.datetime(2024, 5, 1)),
            match(2, LOAD_2, 1, "finished", 1, 2, 1, modified_at=dt.datetime(2024, 5, 3)),
            match(3, LOAD_2, 1, "finished", 1, 2, 1, modified_at=None),
            match(3, LOAD_1, 1, "finished", 1, 2, 1, modified_at=dt.datetime(2024, 5, 3)),
        ],
    )
    got = [tuple(r) for r in stale_match_versions(rows).collect()]
    assert got == [(1, 2, dt.datetime(2024, 5, 1), "not_started", dt.datetime(2024, 5, 2))]
