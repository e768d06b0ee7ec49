import datetime as dt

from pyspark.sql import functions as F

from matchmart.operators.latest import latest_per_key, latest_per_key_by_aggregate
from tests.conftest import assert_same_rows
from tests.rows import LOAD_1, LOAD_2, raw


def _history(spark):
    return raw(
        spark,
        "teams",
        [
            # A stale record loaded later wins (load order, not modified_at).
            {"team_id": 1, "team_name": "new", "modified_at": dt.datetime(2025, 1, 1), "ingested_at": LOAD_1, "_ingest_seq": 0},
            {"team_id": 1, "team_name": "old", "modified_at": dt.datetime(2020, 1, 1), "ingested_at": LOAD_2, "_ingest_seq": 0},
            # Same load: the later position wins.
            {"team_id": 2, "team_name": "first", "ingested_at": LOAD_2, "_ingest_seq": 1},
            {"team_id": 2, "team_name": "second", "ingested_at": LOAD_2, "_ingest_seq": 2},
            # Still tied: greatest remaining columns, NULL lowest.
            {"team_id": 3, "team_name": None, "team_acronym": "Z", "ingested_at": LOAD_2, "_ingest_seq": 5},
            {"team_id": 3, "team_name": "a", "team_acronym": None, "ingested_at": LOAD_2, "_ingest_seq": 5},
            # The latest row wins whole, NULLs included.
            {"team_id": 4, "team_name": "named", "team_location": "DE", "ingested_at": LOAD_1, "_ingest_seq": 0},
            {"team_id": 4, "team_name": None, "team_location": None, "ingested_at": LOAD_2, "_ingest_seq": 0},
            # NULL keys form one group.
            {"team_id": None, "team_name": "x", "ingested_at": LOAD_1, "_ingest_seq": 0},
            {"team_id": None, "team_name": "y", "ingested_at": LOAD_2, "_ingest_seq": 0},
            # Whole-row repeats.
            {"team_id": 5, "team_name": "dup", "ingested_at": LOAD_1, "_ingest_seq": 3},
            {"team_id": 5, "team_name": "dup", "ingested_at": LOAD_1, "_ingest_seq": 3},
        ],
    )


EXPECTED = {1: "old", 2: "second", 3: "a", 4: None, None: "y", 5: "dup"}


def test_latest_rules(spark):
    out = latest_per_key(_history(spark), ["team_id"])
    assert {r.team_id: r.team_name for r in out.collect()} == EXPECTED
    assert out.count() == 6


def test_aggregate_form_gives_the_same_rows(spark):
    h = _history(spark)
    assert_same_rows(latest_per_key_by_aggregate(h, ["team_id"]), latest_per_key(h, ["team_id"]).collect())


def test_idempotent_and_independent_of_partitioning(spark):
    h = _history(spark)
    once = latest_per_key(h, ["team_id"])
    assert_same_rows(latest_per_key(once, ["team_id"]), once.collect())
    shuffled = h.union(h.limit(0)).repartition(7, F.rand(seed=3))
    assert_same_rows(latest_per_key(shuffled, ["team_id"]), once.collect())
    assert_same_rows(latest_per_key(h.coalesce(1), ["team_id"]), once.collect())


def test_plan_limits_rows_before_the_shuffle(spark):
    plan = latest_per_key(_history(spark), ["team_id"])._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "Python" not in plan


def test_composite_key(spark):
    rows = raw(
        spark,
        "tournament_rosters",
        [
            {"tournament_id": 1, "team_id": 10, "team_name": "a", "ingested_at": LOAD_1, "_ingest_seq": 0},
            {"tournament_id": 1, "team_id": 10, "team_name": "b", "ingested_at": LOAD_2, "_ingest_seq": 0},
            {"tournament_id": 1, "team_id": 20, "team_name": "c", "ingested_at": LOAD_1, "_ingest_seq": 1},
            {"tournament_id": None, "team_id": None, "team_name": "n", "ingested_at": LOAD_1, "_ingest_seq": 1},
        ],
    )
    out = latest_per_key(rows, ["tournament_id", "team_id"])
    assert {(r.tournament_id, r.team_id): r.team_name for r in out.collect()} == {(1, 10): "b", (1, 20): "c", (None, None): "n"}
